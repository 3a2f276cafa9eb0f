"""Audits agree with plain SQL and find injected faults."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import deletes, integrity, reviews
from bazaarflow.sources.reader import Tables
from bazaarflow.sources.schemas import SPECS, Reference
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (jobs.null_violations, integrity.NULL_VIOLATIONS_SQL),
    (jobs.check_violations, integrity.CHECK_VIOLATIONS_SQL),
    (jobs.foreign_key_violations, integrity.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.primary_key_violations, integrity.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.unique_violations, integrity.UNIQUE_VIOLATIONS_SQL),
    (jobs.type_bound_violations, integrity.TYPE_BOUND_VIOLATIONS_SQL),
    (jobs.audit_integrity, integrity.AUDIT_INTEGRITY_SQL),
    (jobs.duplicate_emails_ignoring_case, integrity.DUPLICATE_EMAILS_IGNORING_CASE_SQL),
    (jobs.unverified_reviews, reviews.UNVERIFIED_REVIEWS_SQL),
    (jobs.refresh_product_ratings, reviews.REFRESH_PRODUCT_RATINGS_SQL),
    (jobs.delete_blockers, deletes.DELETE_BLOCKERS_SQL),
    (jobs.delete_orders_cascade, deletes.DELETE_ORDERS_CASCADE_SQL),
    (jobs.delete_carts_cascade, deletes.DELETE_CARTS_CASCADE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_odd, sql))


def test_references_to_large_tables_are_judged_without_sorting(spark, monkeypatch, capsys):
    # Made-up rows: one shopper and one order have many, some refer to nothing, and parents repeat or lack their key.
    monkeypatch.setattr(integrity, "LARGE_BYTES", -1)
    rows = spark.createDataFrame([(i, 7 if i < 50 else i) for i in range(60)] + [(60, None), (61, 58)], "row_id long, key long")
    parents = spark.createDataFrame([(7,), (7,), (None,), *[(i,) for i in range(50, 57)]], "key long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for parent in ("shoppers", "shop_orders"):
            found = integrity.without_parent(rows, Reference("key", parent, "key"), parents)
            found.explain()
            assert sorted(tuple(r) for r in found.collect()) == [(57, 57), (58, 58), (59, 59), (61, 58)]
            missing = integrity.missing_parents(rows, Reference("key", parent, "key"), parents)
            assert sorted(r.key for r in missing.collect()) == [57, 58, 59]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "SortMergeJoin" not in plans


def test_audit_is_sum_of_audits(spark, sf_dir):
    t = Tables(spark, sf_dir)
    combined = sorted(rows_of_spark(jobs.audit_integrity(spark, sf_dir)))
    parts = []
    for df in (
        integrity.null_violations(t),
        integrity.check_violations(t),
        integrity.foreign_key_violations(t),
        integrity.type_bound_violations(t),
        integrity.primary_key_violations(t).select(*integrity.AUDIT_COLUMNS),
        integrity.unique_violations(t).select(*integrity.AUDIT_COLUMNS),
    ):
        parts += rows_of_spark(df)
    assert combined == sorted(parts)


def test_length_counts_utf16_units(spark):
    # Made-up shopper rows for the test: an emoji counts two units, a
    # decomposed accent counts two characters.
    rows = [
        (1, "a" * 50, "x", "e", "h", None, datetime.datetime(2024, 1, 1)),
        (2, "a" * 51, "x", "e", "h", None, datetime.datetime(2024, 1, 1)),
        (3, "a" * 49 + "\U0001F600", "x", "e", "h", None, datetime.datetime(2024, 1, 1)),
        (4, "a" * 48 + "é", "x", "e", "h", None, datetime.datetime(2024, 1, 1)),
        (5, "a" * 48 + "\U0001F600", "x", "e", "h", None, datetime.datetime(2024, 1, 1)),
    ]
    shoppers = spark.createDataFrame(
        rows,
        "user_id bigint, first_name string, last_name string, email string, password_hash string, phone string, registration_date timestamp_ntz",
    )
    spec = integrity.SPECS["shoppers"]
    hits = integrity.row_rule_hits(shoppers, spec, integrity.length_rules(spec)).collect()
    assert sorted(r.row_key for r in hits) == ["2", "3"]


def test_checks_pass_nulls_and_edges(spark):
    products = spark.createDataFrame(
        [(1, Decimal("0.00"), 0), (2, Decimal("-0.01"), 1), (3, None, -1)],
        "product_id bigint, price decimal(10,2), stock_qty int",
    )
    spec = integrity.SPECS["products"]
    hits = integrity.row_rule_hits(products, spec, integrity.check_rules(spec)).collect()
    assert sorted((r.row_key, r.rule) for r in hits) == [("2", "check:price"), ("3", "check:stock_qty")]


def test_delete_refused_when_blocked(spark, sf_dir):
    t = Tables(spark, sf_dir)
    with pytest.raises(deletes.DeleteBlocked):
        deletes.delete_cascade(t, "shop_orders", deletes.cancelled_orders(t))


def test_delete_cascade_removes_lines(spark, sf_dir):
    t = Tables(spark, sf_dir)
    targets = deletes.unblocked_cancelled_orders(t)
    changed, summary = deletes.delete_cascade(t, "shop_orders", targets)
    removed = t.order_lines.count() - changed["order_lines"].count()
    assert removed == summary.agg({"lines_deleted": "sum"}).first()[0]
    assert changed["shop_orders"].count() == t.shop_orders.count() - targets.count()


def test_duplicate_emails_ignore_case_and_trailing_blanks(spark):
    # Made-up addresses for the test.
    rows = [(1, "a@x.test"), (2, "A@X.test  "), (3, " a@x.test"), (4, None), (5, "b@x.test")]
    t = Tables(spark, None, {"shoppers": spark.createDataFrame(rows, "user_id bigint, email string")})
    out = integrity.duplicate_emails_ignoring_case(t).collect()
    assert [(r.email_key, r.shopper_count, r.user_ids) for r in out] == [("a@x.test", 2, [1, 2])]


def test_row_rules_are_judged_before_rows_are_joined(spark):
    schema = SPECS["shoppers"].schema
    shoppers = spark.createDataFrame([(None,) * len(schema)], schema)
    flags = integrity.row_violation_flags(Tables(spark, None, {"shoppers": shoppers}), "shoppers")
    counted = flags.agg(F.count(F.when(F.size("_rules") > 0, 1)))
    after_joins, join, _ = counted._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    assert join and "first_name" not in after_joins and "_row_rules" in after_joins
