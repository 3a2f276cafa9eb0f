"""Review intake, raw loads, clustered layout and the SQL surface."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import catalog, integrity, loading, lookups, reports, reviews
from bazaarflow.plans.storage import fresh_folder, read_published
from bazaarflow.sources.reader import read_tables
from bazaarflow.sources.schemas import OPERATIONAL
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_review_intake_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    out = fresh_folder(spark, "test-ingest-reviews")
    got = jobs.ingest_reviews(spark, data_dir, out_dir=out)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, reviews.INGEST_REVIEWS_SQL))
    written = read_published(spark, out)
    # Accepted and quarantined rows split the distinct reviews; no product
    # table is written, so stored ratings stay as they were.
    assert set(written) == {"outcomes", "reviews", "quarantine"}
    accepted = {r[0] for r in got.filter("accepted").select("review_id").collect()}
    rejected = {r[0] for r in got.filter(~F.col("accepted")).select("review_id").collect()}
    assert {r[0] for r in written["reviews"].select("review_id").collect()} == accepted
    assert {r[0] for r in written["quarantine"].select("review_id").collect()} == rejected
    assert written["reviews"].count() == len(accepted)


def test_review_intake_can_refuse_whole_batch(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    with pytest.raises(reviews.ReviewsRejected):
        reviews.ingest_reviews(t, t.reviews, on_invalid="raise")


def _audited_tables(spark, data_dir):
    audit = integrity.audit_integrity(read_tables(spark, data_dir))
    return {r[0] for r in audit.select("table_name").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_load_rejects_exactly_the_audited_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = fresh_folder(spark, "test-load")
    summary = {r["table_name"]: r for r in jobs.load_operational_tables(spark, data_dir, out_dir=out).collect()}
    audited = _audited_tables(spark, data_dir)
    t, written = read_tables(spark, data_dir), read_published(spark, out)
    for spec in OPERATIONAL:
        row = summary[spec.name]
        assert row["input_rows"] == t[spec.name].count()
        assert row["loaded"] == (spec.name not in audited), spec.name
        assert row["loaded"] == (row["violating_rows"] == 0)
        if row["loaded"]:
            assert written[spec.name].schema == spec.schema
            assert_same_rows(rows_of_spark(written[spec.name]), rows_of_spark(t[spec.name].select(*spec.column_names)))
        else:
            assert spec.name not in written
            assert written[f"quarantine_{spec.name}"].count() == row["violating_rows"]


def test_load_counts_injected_bad_rows(spark, small_dir, tmp_path):
    # Two made-up reviews: one rates 9 stars, one names a product that does
    # not exist; both get fresh review ids so no key repeats.
    raw = str(tmp_path / "raw")
    t = read_tables(spark, small_dir)
    for spec in OPERATIONAL:
        t[spec.name].write.parquet(f"{raw}/{spec.name}.parquet")
    base = jobs.load_operational_tables(spark, raw, out_dir=str(tmp_path / "out"))
    before = {r["table_name"]: r["violating_rows"] for r in base.collect()}
    top = t.reviews.agg(F.max("review_id")).first()[0]
    some = t.reviews.filter(F.col("rating").between(1, 5)).orderBy("review_id").limit(1)
    bad = some.withColumn("review_id", F.lit(top + 1)).withColumn("rating", F.lit(9)).unionByName(
        some.withColumn("review_id", F.lit(top + 2)).withColumn("product_id", F.lit(-7).cast("long"))
    )
    t.reviews.unionByName(bad).write.mode("overwrite").parquet(f"{raw}/reviews2.parquet")
    spark.read.parquet(f"{raw}/reviews2.parquet").write.mode("overwrite").parquet(f"{raw}/reviews.parquet")
    after = {r["table_name"]: r for r in jobs.load_operational_tables(spark, raw, out_dir=str(tmp_path / "out")).collect()}
    assert after["reviews"]["violating_rows"] == before["reviews"] + 2
    assert not after["reviews"]["loaded"]
    assert after["reviews"]["input_rows"] == t.reviews.count() + 2


def test_defaults_fill_only_omitted_columns(spark):
    import datetime

    spec = next(s for s in OPERATIONAL if s.name == "products")
    now = datetime.datetime(2026, 1, 1)
    df = spark.createDataFrame([(1, "x", 2.5, 3, None)], "product_id long, name string, price double, seller_id long, stock_qty int")
    row = loading.conform_table(df, spec, now).collect()[0]
    assert row["stock_qty"] is None
    row = loading.conform_table(df.drop("stock_qty"), spec, now).collect()[0]
    assert row["stock_qty"] == 0


def test_clustered_tables_keep_rows_and_disjoint_key_ranges(spark, sf_dir):
    out = fresh_folder(spark, "test-clustered")
    summary = {r["table_name"]: r for r in jobs.write_clustered_tables(spark, sf_dir, out_dir=out).collect()}
    t = read_tables(spark, sf_dir)
    for name, key in loading.CLUSTER_KEYS.items():
        assert summary[name]["cluster_key"] == key
        written = spark.read.parquet(f"{out}/{name}")
        assert summary[name]["row_count"] == t[name].count()
        assert_same_rows(rows_of_spark(written), rows_of_spark(t[name]))
        ranges = []
        for path in sorted(glob.glob(f"{out}/{name}/*.parquet")):
            keys = pq.read_table(path, columns=[key]).column(key).to_pylist()
            if not keys:
                continue
            present = [k for k in keys if k is not None]
            nulls = len(keys) - len(present)
            # Nulls sort first; after them keys never go down within a file.
            assert all(k is None for k in keys[:nulls]) and present == sorted(present)
            if present:
                ranges.append((present[0], present[-1]))
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 <= lo2, (name, (lo1, hi1), (lo2, hi2))


def test_sql_surface_is_repeatable_and_agrees_with_the_jobs(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    catalog.register_sql_surface(spark, t)
    names = catalog.register_sql_surface(spark, t)
    assert {"v_sales_by_category", "products", "reviews"} <= set(names)
    assert_same_rows(
        rows_of_spark(spark.sql("SELECT * FROM v_sales_by_category")),
        rows_of_spark(reports.sales_by_category(t)),
    )
    via_sql = spark.sql("SELECT product_id, product_average_rating(product_id) AS avg_rating FROM products")
    assert_same_rows(rows_of_spark(via_sql), rows_of_spark(lookups.product_average_rating(t, t.products.select("product_id"))))
    names_sql = spark.sql("SELECT user_id, user_full_name(user_id) AS full_name FROM shoppers")
    assert_same_rows(rows_of_spark(names_sql), rows_of_spark(lookups.user_full_name(t, t.shoppers.select("user_id"))))
    history = spark.sql("SELECT * FROM user_orders(1)")
    assert_same_rows(rows_of_spark(history), rows_of_spark(reports.user_order_history(t, 1)))


def _orders_without_payment(t, n):
    free = t.shop_orders.join(t.payments.select("order_id"), "order_id", "left_anti")
    return [r["order_id"] for r in free.orderBy("order_id").limit(n).collect()]


def test_append_numbers_new_rows_and_fills_defaults(spark, sf_dir):
    import datetime

    t = read_tables(spark, sf_dir)
    a, b = _orders_without_payment(t, 2)
    # Two made-up payments; the status column is omitted, so it takes its default.
    rows = spark.createDataFrame([(b, "PayPal"), (a, "Card")], "order_id long, payment_type string")
    now = datetime.datetime(2026, 1, 1, 12, 0)
    grown, bad = loading.append_rows(t, "payments", rows, now, order_by=["order_id"])
    assert bad.count() == 0
    top = t.payments.agg(F.max("payment_id")).first()[0]
    new = grown.payments.filter(F.col("payment_id") > top).orderBy("payment_id").collect()
    assert [(r["payment_id"], r["order_id"]) for r in new] == [(top + 1, a), (top + 2, b)]
    assert all(r["payment_status"] == "Pending" and r["paid_at"] is None for r in new)
    assert grown.payments.count() == t.payments.count() + 2


def test_append_rejects_whole_batch_on_any_violation(spark, sf_dir):
    import datetime

    t = read_tables(spark, sf_dir)
    (free,) = _orders_without_payment(t, 1)
    taken = t.payments.orderBy("payment_id").first()["order_id"]
    # Made-up rows: one valid payment, one for an order that already has one,
    # and one for an order that does not exist.
    rows = spark.createDataFrame(
        [(free, "Card"), (taken, "Card"), (-5, "Card")], "order_id long, payment_type string"
    )
    now = datetime.datetime(2026, 1, 1)
    with pytest.raises(loading.BatchRejected):
        loading.append_rows(t, "payments", rows, now, order_by=["order_id"])
    same, bad = loading.append_rows(t, "payments", rows, now, order_by=["order_id"], on_invalid="return")
    assert same is t
    rules = {r["order_id"]: set(r["_rules"]) for r in bad.collect()}
    assert rules == {taken: {"unique:order_id"}, -5: {"foreign_key:order_id"}}


def test_append_checks_given_keys_against_stored_rows(spark, sf_dir):
    import datetime

    t = read_tables(spark, sf_dir)
    stored = t.reviews.filter(F.col("rating").between(1, 5)).orderBy("review_id").limit(1)
    top = t.reviews.agg(F.max("review_id")).first()[0]
    # Made-up reviews: a copy of a stored review (same id) and a fresh one rating 0.
    rows = stored.unionByName(stored.withColumn("review_id", F.lit(top + 1)).withColumn("rating", F.lit(0)))
    _, bad = loading.append_rows(t, "reviews", rows, datetime.datetime(2026, 1, 1), on_invalid="return")
    rules = {r["review_id"]: set(r["_rules"]) for r in bad.collect()}
    first_id = stored.first()["review_id"]
    assert "primary_key" in rules[first_id]
    assert "check:rating" in rules[top + 1]


def test_clustered_counts_match_sql(spark, sf_dir, duck):
    out = fresh_folder(spark, "test-clustered-counts")
    got = jobs.write_clustered_tables(spark, sf_dir, out_dir=out)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, loading.WRITE_CLUSTERED_TABLES_SQL))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_load_summary_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = jobs.load_operational_tables(spark, data_dir, out_dir=fresh_folder(spark, "test-load-sql"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, loading.LOAD_OPERATIONAL_TABLES_SQL))
