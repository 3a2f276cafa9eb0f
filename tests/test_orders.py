"""Order placement, stock and line intake, checked against plain loops and SQL."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import orders
from bazaarflow.plans.storage import read_published
from bazaarflow.sources.reader import Tables
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

REASONS = ("product_not_found", "insufficient_stock", "unknown_user", "invalid_quantity", "missing_payment_type")


def sequential_placement(requests: pd.DataFrame, products: pd.DataFrame, shoppers: pd.DataFrame, deductions: int):
    """One request at a time, in (requested_at, request_id) order."""
    reqs = requests.drop_duplicates("request_id").sort_values(["requested_at", "request_id"])
    stock0 = dict(zip(products.product_id, products.stock_qty))
    users = set(shoppers.user_id)
    remaining = dict(stock0)
    out = {}
    for r in reqs.itertuples():
        q = r.quantity
        if r.product_id not in stock0:
            reason = "product_not_found"
        elif pd.notna(q) and stock0[r.product_id] < q:
            reason = "insufficient_stock"
        elif r.user_id not in users:
            reason = "unknown_user"
        elif pd.isna(q) or q <= 0:
            reason = "invalid_quantity"
        elif r.payment_type is None or (isinstance(r.payment_type, float) and pd.isna(r.payment_type)):
            reason = "missing_payment_type"
        elif remaining[r.product_id] >= q * deductions:
            remaining[r.product_id] -= q * deductions
            reason = None
        else:
            reason = "insufficient_stock"
        out[r.request_id] = reason
    return out, remaining


@pytest.mark.parametrize("deductions", [1, 2])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_orders_matches_sequential_loop(spark, folder, deductions):
    import os

    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = Tables(spark, data)
    placed = orders.place_orders(t, t.order_requests, deductions)
    got = {r.request_id: r for r in placed.outcomes.collect()}
    expected, remaining = sequential_placement(
        t.order_requests.toPandas(), t.products.toPandas(), t.shoppers.toPandas(), deductions
    )
    assert set(got) == set(expected)
    for rid, reason in expected.items():
        assert got[rid].reject_reason == reason, rid
        assert got[rid].accepted == (reason is None)
    # Accepted requests get gap-free order ids after the largest existing one.
    first = t.shop_orders.agg({"order_id": "max"}).first()[0] + 1
    accepted = sorted(
        (r for r in got.values() if r.accepted), key=lambda r: r.order_id
    )
    assert [r.order_id for r in accepted] == list(range(first, first + len(accepted)))
    stock = {r.product_id: r.stock_qty for r in placed.products.collect()}
    assert stock == remaining
    assert placed.new_orders.count() == placed.new_payments.count() == placed.new_shipments.count() == len(accepted)


def test_admission_prefers_later_smaller_requests(spark):
    # Stock 10; requests for 6, 7 and 4, in that order.
    from datetime import datetime

    cands = spark.createDataFrame(
        [(1, 5, datetime(2025, 1, 1), 6), (2, 5, datetime(2025, 1, 2), 7), (3, 5, datetime(2025, 1, 3), 4)],
        "request_id bigint, product_id bigint, requested_at timestamp_ntz, need bigint",
    )
    stock = spark.createDataFrame([(5, 10)], "product_id bigint, remaining bigint")
    acc, rej = orders.admit_against_stock(cands, stock)
    assert sorted(r.request_id for r in acc.collect()) == [1, 3]
    assert sorted(r.request_id for r in rej.collect()) == [2]


SQL_CASES = [
    (jobs.stock_shortfalls, orders.STOCK_SHORTFALLS_SQL),
    (jobs.deduct_stock, orders.DEDUCT_STOCK_SQL),
    (jobs.recompute_order_totals, orders.RECOMPUTE_ORDER_TOTALS_SQL),
    (jobs.validate_order_requests, orders.VALIDATE_ORDER_REQUESTS_SQL),
    (jobs.ingest_order_lines, orders.INGEST_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_odd, sql))


def test_ingest_lines_rejects_whole_batch_on_shortfall(spark):
    t = Tables(
        spark,
        None,
        {
            "products": spark.createDataFrame(
                [(1, "a", None, 1.0, 5, None, 1, None)],
                "product_id bigint, name string, description string, price double, stock_qty int, rating_avg double, seller_id bigint, category_id bigint",
            ),
            "order_lines": spark.createDataFrame([], "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int"),
            "shop_orders": spark.createDataFrame(
                [(7, 1, None, "Pending", 0)],
                "order_id bigint, user_id bigint, order_date timestamp_ntz, order_status string, total_amount int",
            ),
        },
    )
    from decimal import Decimal

    batch = spark.createDataFrame(
        [(7, 1, Decimal("2.00"), 3), (8, 1, Decimal("2.00"), 3)],
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int",
    )
    result = orders.ingest_order_lines(t, batch)
    assert not result.accepted
    assert [r.stock_after for r in result.report.collect()] == [5]
    ok = orders.ingest_order_lines(t, batch.limit(1))
    assert ok.accepted
    assert [r.stock_qty for r in ok.products.collect()] == [2]
    assert [float(r.total_amount) for r in ok.shop_orders.collect()] == [6.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_by_hour_match_sequential_loop(spark, folder):
    import os
    from collections import Counter

    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = Tables(spark, data)
    got = {
        (r.request_hour, r.accepted, r.reject_reason): r.requests
        for r in jobs.order_request_outcomes_by_hour(spark, data).collect()
    }
    reqs = t.order_requests.toPandas()
    expected, _ = sequential_placement(reqs, t.products.toPandas(), t.shoppers.toPandas(), 2)
    first = reqs.drop_duplicates("request_id")
    want = Counter(
        (pd.Timestamp(at).floor("h").to_pydatetime(), expected[rid] is None, expected[rid])
        for rid, at in zip(first.request_id, first.requested_at)
    )
    assert got == dict(want)


def test_admission_with_one_hot_product_matches_a_fold(spark):
    # Made-up requests: product 1 takes a third of them, so its requests span
    # several range chunks; stock is set so that admission needs many rounds.
    import random
    from datetime import datetime, timedelta

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        product = 1 if i % 3 == 0 else rnd.randint(2, 60)
        at = datetime(2025, 1, 1) + timedelta(minutes=rnd.randint(0, 5000))
        rows.append((i, product, at, rnd.randint(1, 12)))
    stock_of = {p: rnd.randint(0, 120) for p in range(2, 61)}
    stock_of[1] = 3000
    cands = spark.createDataFrame(rows, "request_id bigint, product_id bigint, requested_at timestamp_ntz, need bigint")
    stock = spark.createDataFrame(sorted(stock_of.items()), "product_id bigint, remaining bigint")
    acc, rej = orders.admit_against_stock(cands, stock)
    remaining = dict(stock_of)
    want = set()
    for rid, product, _, need in sorted(rows, key=lambda r: (r[2], r[0])):
        if remaining[product] >= need:
            remaining[product] -= need
            want.add(rid)
    got = {r.request_id for r in acc.collect()}
    assert got == want
    assert {r.request_id for r in rej.collect()} == {r[0] for r in rows} - want


def test_accepted_lines_are_added_to_the_stored_ones(spark, small_dir, tmp_path):
    # The given tables with ample stock, so that the batch is accepted.
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    t = Tables(spark, small_dir)
    for name in ("products", "order_lines", "shop_orders"):
        table = t[name].withColumn("stock_qty", F.lit(1_000_000)) if name == "products" else t[name]
        table.write.parquet(f"{raw}/{name}.parquet")
    report = jobs.ingest_order_lines(spark, raw, out_dir=out).collect()
    assert report and all(r.batch_accepted and r.stock_after == 1_000_000 - r.demanded for r in report)
    written = read_published(spark, out)
    assert_same_rows(rows_of_spark(written["order_lines"]), rows_of_spark(t.order_lines))
    stock = {r.product_id: r.stock_qty for r in written["products"].collect()}
    assert all(stock[r.product_id] == r.stock_after for r in report)
    assert written["shop_orders"].count() == t.shop_orders.count()
