"""The rows of a task stay few however large the tables are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import integrity, warehouse
from bazaarflow.plans import parts
from bazaarflow.sources.reader import read_tables


def _most_parts(plan: str) -> int:
    dealt = re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", plan)
    return max(map(int, dealt), default=0)


@pytest.mark.parametrize(
    "name",
    [
        "orders_by_seller_country",
        "monthly_sales_by_category",
        "seller_dispatch_sla",
        "primary_key_violations",
        "timeline_anomalies",
        "foreign_key_violations",
        "basket_size_distribution",
        "seller_monthly_settlement",
    ],
)
def test_tables_are_dealt_into_more_parts_as_they_grow(spark, sf_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(parts, "PART_BYTES", 1_000)
    getattr(jobs, name)(spark, sf_dir).explain()
    assert _most_parts(capsys.readouterr().out) > 100


def test_the_joint_audit_deals_tables_into_more_parts_as_they_grow(spark, sf_dir, monkeypatch, capsys):
    monkeypatch.setattr(parts, "PART_BYTES", 1_000)
    integrity.audit_integrity(read_tables(spark, sf_dir)).explain()
    assert _most_parts(capsys.readouterr().out) > 100


def _columns_to_number(monkeypatch, build) -> list[str]:
    """Columns of the rows that ``build`` has numbered."""
    given = []
    monkeypatch.setattr(warehouse, "assign_dense_ids", lambda df, _, id_col, **__: given.extend(df.columns) or df.withColumn(id_col, F.lit(1)))
    build()
    return given


def test_sales_are_numbered_without_their_amount(spark, sf_dir, monkeypatch):
    columns = _columns_to_number(monkeypatch, lambda: warehouse.fact_sales(read_tables(spark, sf_dir)))
    assert "unit_price" in columns and "total_amount" not in columns


def test_shipments_are_numbered_without_tracking_numbers(spark, sf_dir, monkeypatch):
    columns = _columns_to_number(monkeypatch, lambda: warehouse.fact_shipment(read_tables(spark, sf_dir)))
    assert "shipped_at" in columns and "tracking_number" not in columns


def test_facts_are_written_without_moving_what_follows_from_other_columns(spark, sf_dir, capsys):
    fact = warehouse.fact_sales(read_tables(spark, sf_dir))
    warehouse.for_writing(fact).explain()
    dealt = re.search(r"rangepartitioning\((.*?)\), REPARTITION_BY_COL", capsys.readouterr().out)
    assert "date_id" in dealt[1] and warehouse.FACT_PARTITION not in dealt[1]


def test_dangling_references_are_found_without_moving_the_facts(spark, capsys):
    # Made-up facts; the last refers to no user.
    columns = "sales_id long, order_id long, product_id long, user_id long"
    sales = spark.createDataFrame([(i, i, 1, i % 50) for i in range(200)] + [(200, 200, 1, 7777), (201, 201, 1, None)], columns)
    tables = {"fact_sales": sales, "dim_user": spark.range(5000).toDF("user_id")}
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        found = warehouse.warehouse_integrity(tables)
        found.explain()
        assert [tuple(r) for r in found.collect()] == [("fact_sales", "foreign_key:user_id", "200,1")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in capsys.readouterr().out
