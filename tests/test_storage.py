"""Publishing several tables together, and what a stopped run leaves behind."""

import threading

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import baskets
from bazaarflow.plans import storage
from bazaarflow.plans.storage import fresh_folder, publish, read_published


def _failing(spark):
    return spark.range(3).select(F.raise_error(F.lit("stopped for the test")).cast("long").alias("id"))


def test_a_stopped_run_leaves_the_last_version_whole(spark):
    root = fresh_folder(spark, "test-publish")
    publish(spark, root, {"a": spark.range(5), "b": spark.range(7)})
    with pytest.raises(Exception, match="stopped for the test"):
        publish(spark, root, {"a": spark.range(50), "b": _failing(spark)})
    assert {n: df.count() for n, df in read_published(spark, root).items()} == {"a": 5, "b": 7}
    publish(spark, root, {"a": spark.range(50), "b": spark.range(70)})
    assert {n: df.count() for n, df in read_published(spark, root).items()} == {"a": 50, "b": 70}


def test_added_rows_are_read_with_the_stored_ones(spark):
    root = fresh_folder(spark, "test-publish-added")
    paths = publish(spark, root, {"a": spark.range(5)})
    publish(spark, f"{root}/next", {"a": spark.range(5, 8)}, stored={"a": paths["a"]})
    assert sorted(r.id for r in read_published(spark, f"{root}/next")["a"].collect()) == list(range(8))


def test_nothing_published_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_published(spark, fresh_folder(spark, "test-publish-none"))


def test_pairs_of_wide_baskets_are_counted_directly(spark):
    lines = spark.range(5).select(F.col("id").alias("order_id"), F.explode(F.sequence(F.lit(1), F.lit(40))).alias("product_id"))
    pairs = baskets.product_co_purchase_pairs(lines)
    assert pairs.count() == 780 and pairs.filter("orders_together != 5").isEmpty()


def test_tables_are_published_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)  # each write waits for the other to begin
    monkeypatch.setattr(storage, "write_table", lambda *_: both.wait())
    paths = storage.publish(spark, storage.fresh_folder(spark, "test-side-by-side"), {"a": spark.range(1), "b": spark.range(1)})
    assert set(paths) == {"a", "b"}
