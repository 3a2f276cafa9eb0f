"""Refunds, milestones, erasure, reservations, price bands, forecasts and unpaid orders."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import aftersales, integrity, privacy, trends
from bazaarflow.plans.storage import fresh_folder, published_paths, read_published
from bazaarflow.sources.reader import read_tables
from bazaarflow.streaming import streams
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

SQL_CASES = [
    (jobs.refunds_due, aftersales.REFUNDS_DUE_SQL),
    (jobs.update_order_milestones, aftersales.UPDATE_ORDER_MILESTONES_SQL),
    (jobs.erase_inactive_shoppers, privacy.ERASE_INACTIVE_SHOPPERS_SQL),
    (jobs.category_price_elasticity, trends.CATEGORY_PRICE_ELASTICITY_SQL),
    (jobs.stream_unpaid_orders, streams.STREAM_UNPAID_ORDERS_SQL),
]
FOLDERS = pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])


@FOLDERS
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES])
def test_matches_sql(spark, request, folder, job, sql):
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    got = rows_of_spark(job(spark, request.getfixturevalue(folder)))
    assert got
    assert_same_rows(got, rows_of_duck(con, sql))


@FOLDERS
def test_reservations_match_a_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = read_tables(spark, data_dir)
    stock = {r.product_id: r.stock_qty for r in t.products.collect()}
    lines = {}
    for line in t.order_lines.collect():
        lines.setdefault(line.order_id, []).append(line)
    want, taken = {}, Counter()
    pending = t.shop_orders.filter("order_status = 'Pending'").collect()
    for order in sorted(pending, key=lambda o: (o.order_date, o.order_id)):
        own = lines.get(order.order_id)
        if not own:
            continue
        need = Counter()
        for line in own:
            need[line.product_id] += line.quantity
        if any(line.product_id not in stock or line.quantity <= 0 for line in own):
            want[order.order_id] = "invalid_line"
        elif any(stock[p] < n for p, n in need.items()):
            want[order.order_id] = "insufficient_stock"
        else:
            want[order.order_id] = None
            stock = {**stock, **{p: stock[p] - n for p, n in need.items()}}
            taken.update({(order.order_id, p): n for p, n in need.items()})
    out = fresh_folder(spark, "test-reserve")
    got = jobs.reserve_stock_for_orders(spark, data_dir, out_dir=out).collect()
    assert {r.order_id: r.refuse_reason for r in got} == want and len(got) == len(want)
    assert all(r.reserved == (r.refuse_reason is None) for r in got)
    assert {"insufficient_stock", None} <= set(want.values())
    written = read_published(spark, out)
    assert {(r.order_id, r.product_id): r.quantity for r in written["reserved"].collect()} == taken
    assert {r.product_id: r.stock_qty for r in written["products"].collect()} == stock


def test_milestones_change_only_their_months_and_once(spark, sf_dir):
    out = fresh_folder(spark, "test-milestones")
    jobs.update_order_milestones(spark, sf_dir, out_dir=out)
    stored = read_published(spark, out)["order_milestones"]
    assert_same_rows(rows_of_spark(stored), rows_of_spark(aftersales.order_milestones(read_tables(spark, sf_dir))))
    paths = published_paths(spark, out)["order_milestones"]
    # Old months are still where the first version wrote them.
    assert len({path.rsplit("/", 2)[1] for path in paths}) == 2
    assert jobs.update_order_milestones(spark, sf_dir, out_dir=out).count() == 0
    assert published_paths(spark, out)["order_milestones"] == paths


def test_erased_shoppers_keep_no_personal_data(spark, sf_dir):
    out = fresh_folder(spark, "test-erase")
    erased = {r.user_id: r.action for r in jobs.erase_inactive_shoppers(spark, sf_dir, out_dir=out).collect()}
    t = read_tables(spark, sf_dir)
    before, after = ({r.user_id: r for r in x.collect()} for x in (t.shoppers, read_published(spark, out)["shoppers"]))
    assert before.keys() - after.keys() == {user for user, action in erased.items() if action == "deleted"}
    for user, row in after.items():
        if user not in erased:
            assert row == before[user]
            continue
        assert row.registration_date == before[user].registration_date and row.phone is None
        assert all(row[c] != before[user][c] for c in ("first_name", "last_name", "email", "password_hash"))
    blank = read_published(spark, out)["shoppers"].filter(F.col("user_id").isin([u for u in after if u in erased]))
    again = t.replace(shoppers=blank)
    for audit in (integrity.null_violations, integrity.type_bound_violations, integrity.unique_violations):
        assert audit(again).filter("table_name = 'shoppers'").count() == 0
    second = privacy.inactive_shoppers(t.replace(shoppers=read_published(spark, out)["shoppers"]), "2025-07-01 00:00:00")
    assert {r.user_id: r.action for r in second.collect()} == {u: a for u, a in erased.items() if a == "anonymised"}


@FOLDERS
def test_forecast_beats_last_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r.product_id: r for r in jobs.product_demand_forecast(spark, data_dir).collect()}
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    sql = """SELECT p.product_id, COALESCE(SUM(l.quantity) FILTER (WHERE date_trunc('month', o.order_date) = DATE '{}'), 0)
             FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
             LEFT JOIN shop_orders o ON o.order_id = l.order_id
              AND o.order_status IN ('Pending', 'Completed', 'Shipped', 'Delivered') GROUP BY 1"""
    actual, last = (dict(con.execute(sql.format(month)).fetchall()) for month in ("2025-12-01", "2025-11-01"))
    assert {p: r.actual_units for p, r in rows.items()} == actual
    assert all(r.forecast_units >= 0 for r in rows.values())
    error = sum((r.forecast_units - actual[p]) ** 2 for p, r in rows.items())
    assert error <= 0.95 * sum((last[p] - actual[p]) ** 2 for p in rows)


def test_late_payment_withdraws_an_order(spark, tmp_path):
    # Made-up orders and payments; the payment made in time arrives after the order was flagged.
    orders, payments = str(tmp_path / "orders"), str(tmp_path / "payments")
    spark.sql("SELECT id AS order_id, 7L AS user_id, TIMESTAMP_NTZ '2025-05-01 10:00:00' AS order_date, 'Pending' AS order_status FROM range(1, 4)").write.parquet(orders)
    paid = "SELECT {}L AS order_id, 'Completed' AS payment_status, TIMESTAMP_NTZ '2025-05-0{} 09:00:00' AS paid_at"
    spark.sql(paid.format(1, 3)).write.parquet(payments)
    schemas = [spark.read.parquet(path).schema for path in (orders, payments)]

    def flagged():
        sources = [spark.readStream.schema(schema).parquet(path) for schema, path in zip(schemas, (orders, payments))]
        streams.stream_unpaid_orders(*sources, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        return {r.order_id for r in streams.unpaid_orders(spark, str(tmp_path / "out"), "2026-01-01").collect()}

    assert flagged() == {1, 2, 3}
    spark.sql(paid.format(2, 2)).write.mode("append").parquet(payments)
    assert flagged() == {1, 3}
