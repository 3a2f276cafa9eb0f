"""Warehouse tables agree with SQL; keys are gap-free and stable on append."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import warehouse
from bazaarflow.plans.storage import fresh_folder, read_published
from bazaarflow.sources.reader import read_tables
from bazaarflow.sources.warehouse_schemas import WAREHOUSE_SPECS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

ROWS_COLUMNS = warehouse.FACT_SALES_COLUMNS[1:]

SQL_CASES = [
    ("fact_payment", warehouse.FACT_PAYMENT_SQL),
    ("fact_shipment", warehouse.FACT_SHIPMENT_SQL),
    ("dim_user", warehouse.DIM_USER_SQL),
    ("dim_seller", warehouse.DIM_SELLER_SQL),
    ("dim_category", warehouse.DIM_CATEGORY_SQL),
    ("dim_product", warehouse.DIM_PRODUCT_SQL),
    ("dim_date", warehouse.DIM_DATE_SQL),
    ("dim_payment_type", warehouse.DIM_PAYMENT_TYPE_SQL),
    ("dim_payment_status", warehouse.DIM_PAYMENT_STATUS_SQL),
    ("dim_shipment_status", warehouse.DIM_SHIPMENT_STATUS_SQL),
]


@pytest.fixture(scope="module")
def built(spark, sf_dir):
    out = fresh_folder(spark, "test-warehouse")
    return {n: spark.read.parquet(p) for n, p in jobs.load_warehouse_tables(spark, sf_dir, out).items()}


@pytest.fixture(scope="module")
def built_odd(spark, odd_dir):
    out = fresh_folder(spark, "test-warehouse-odd")
    return {n: spark.read.parquet(p) for n, p in jobs.load_warehouse_tables(spark, odd_dir, out).items()}


def _frame_columns(name):
    return {
        "fact_payment": [
            "payment_fact_id", "payment_id", "order_id", "payment_type_id",
            "payment_status_id", "date_id", "paid_amount",
        ],
        "fact_shipment": [
            "shipment_fact_id", "shipment_id", "order_id", "shipment_status_id", "date_id", "delivery_days",
        ],
    }.get(name)


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_written_tables_match_sql(built, duck, name, sql):
    df = built[name]
    cols = _frame_columns(name)
    df = df.select(*cols) if cols else df
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql))


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_written_tables_match_sql_on_odd_rows(built_odd, duck_odd, name, sql):
    df = built_odd[name]
    cols = _frame_columns(name)
    df = df.select(*cols) if cols else df
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_odd, sql))


def _check_sales(fact, duck):
    assert_same_rows(rows_of_spark(fact.select(*ROWS_COLUMNS)), rows_of_duck(duck, warehouse.FACT_SALES_ROWS_SQL))
    rows = sorted(fact.select("sales_id", "order_id", "product_id").collect())
    assert [r["sales_id"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["order_id"], r["product_id"]) for r in rows]
    assert keys == sorted(keys)


def test_sales_fact_rows_and_keys(built, duck):
    _check_sales(built["fact_sales"], duck)


def test_sales_fact_rows_and_keys_on_odd_rows(built_odd, duck_odd):
    _check_sales(built_odd["fact_sales"], duck_odd)


def test_facts_lie_in_month_folders_sorted_by_day(spark, sf_dir):
    out = fresh_folder(spark, "test-warehouse-layout")
    jobs.load_warehouse(spark, sf_dir, out)
    assert spark.read.parquet(f"{out}/_reference_audit").columns
    for name in warehouse.FACTS:
        files = glob.glob(f"{out.removeprefix('file:')}/v1/{name}/date_month=2024*/*.parquet")
        assert files
        for path in files:
            days = pq.ParquetFile(path).read(["date_id"]).column(0).to_pylist()
            assert days == sorted(days)
            assert {d // 100 for d in days} == {int(os.path.dirname(path)[-6:])}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_integrity_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = jobs.warehouse_integrity(spark, data_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, warehouse.WAREHOUSE_INTEGRITY_SQL))


def test_load_counts_equal_written_rows(spark, sf_dir, duck):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_warehouse(spark, sf_dir).collect()}
    assert set(counts) == set(warehouse.WAREHOUSE_TABLES)
    assert counts["fact_sales"] == duck.execute(f"SELECT COUNT(*) FROM ({warehouse.FACT_SALES_ROWS_SQL})").fetchone()[0]
    assert counts["fact_payment"] == duck.execute("SELECT COUNT(*) FROM payments").fetchone()[0]
    assert counts["dim_date"] == duck.execute(f"SELECT COUNT(*) FROM ({warehouse.DIM_DATE_SQL})").fetchone()[0]


def test_incremental_append_continues_keys_and_reruns_as_no_op(spark, sf_dir, duck):
    out = fresh_folder(spark, "test-incremental")
    added = jobs.incremental_fact_sales(spark, sf_dir, out_dir=out)
    fact_path = f"{out}/fact_sales"
    stored = spark.read.parquet(fact_path)
    early_max = stored.join(added.select("order_id").distinct(), "order_id", "left_anti").agg({"sales_id": "max"}).first()[0]
    rows = sorted(added.select("sales_id", "order_id", "product_id").collect())
    assert [r["sales_id"] for r in rows] == list(range(early_max + 1, early_max + 1 + len(rows)))
    keys = [(r["order_id"], r["product_id"]) for r in rows]
    assert keys == sorted(keys)
    # Existing and appended rows together are the whole sales fact.
    assert_same_rows(rows_of_spark(stored.select(*ROWS_COLUMNS)), rows_of_duck(duck, warehouse.FACT_SALES_ROWS_SQL))
    before = rows_of_spark(stored.select(*warehouse.FACT_SALES_COLUMNS))
    t = read_tables(spark, sf_dir)
    late = t.shop_orders.filter(t.shop_orders["order_date"] >= jobs.INTAKE_CUTOFF)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{fact_path}/*/*.parquet")}
    jobs.incremental_fact_sales(spark, sf_dir, out_dir=out)
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{fact_path}/*/*.parquet")}
    after = rows_of_spark(spark.read.parquet(fact_path).select(*warehouse.FACT_SALES_COLUMNS))
    assert_same_rows(after, before)
    # A line made up for the test, of an order that the fact already has.
    line = t.order_lines.join(late, "order_id", "left_semi").limit(1).withColumn("quantity", F.lit(77))
    jobs.append_fact_sales(spark, t.replace(shop_orders=late, order_lines=line), fact_path)
    assert spark.read.parquet(fact_path).count() == len(before) + 1


@pytest.mark.parametrize("fact", warehouse.FACTS)
def test_fact_job_audits_its_references(spark, sf_dir, duck, fact):
    out = fresh_folder(spark, f"test-{fact}")
    getattr(jobs, fact)(spark, sf_dir, out_dir=out)
    written = read_published(spark, out)
    assert set(written) == set(warehouse.with_referenced(fact))
    audit = spark.read.parquet(f"{out}/_reference_audit")
    names = "', '".join(written)
    want = rows_of_duck(duck, f"SELECT * FROM ({warehouse.WAREHOUSE_INTEGRITY_SQL}) WHERE table_name IN ('{names}')")
    assert_same_rows(rows_of_spark(audit), want)


def test_load_counts_match_sql(spark, sf_dir, duck):
    assert_same_rows(rows_of_spark(jobs.load_warehouse(spark, sf_dir)), rows_of_duck(duck, warehouse.LOAD_WAREHOUSE_SQL))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_schema_check_matches_sql(spark, request, folder):
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = jobs.warehouse_schema_check(spark, request.getfixturevalue(folder))
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, warehouse.WAREHOUSE_SCHEMA_CHECK_SQL))


def test_schema_check_counts_long_text_and_missing_keys(spark):
    # Made-up sellers: an emoji counts twice, so the second name is one unit too long.
    rows = [(1, "x" * 150, None, None), (2, "x" * 149 + "😀", "BG", None), (None, "y", "BG", None)]
    sellers = spark.createDataFrame(rows, WAREHOUSE_SPECS["dim_seller"].schema)
    got = {r.column_name: (r.max_length, r.null_rows, r.violations) for r in warehouse.schema_check({"dim_seller": sellers}).collect()}
    assert got == {"seller_id": (None, 1, 1), "name": (150, 0, 1), "country": (100, 1, 0), "rating_avg": (None, 3, 0)}
