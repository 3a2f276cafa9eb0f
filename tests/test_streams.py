"""Streams end with the same result as the batch jobs, and replays change nothing."""

import datetime
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import orders, reports, reviews
from bazaarflow.sources.reader import Tables
from bazaarflow.streaming import pages, sources, streams
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_review_stream_equals_batch_rule(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = rows_of_spark(jobs.stream_reviews(spark, sf_dir))
    bad = {r.review_id for r in reviews.unverified_reviews(t).collect()}
    expected = [(r.review_id, r.user_id, r.product_id, r.review_id not in bad) for r in t.reviews.collect()]
    assert sorted(got) == sorted(expected)


def test_dedup_stream_keeps_one_copy(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = jobs.stream_dedup_reviews(spark, sf_dir).collect()
    ids = [r.review_id for r in got]
    assert len(ids) == len(set(ids)) == t.reviews.select("review_id").distinct().count()
    copies = {tuple(r) for r in t.reviews.collect()}
    assert all(tuple(r) in copies for r in got)


def test_payment_counts_equal_distribution(spark, sf_dir):
    t = Tables(spark, sf_dir)
    assert sorted(rows_of_spark(jobs.stream_payment_type_counts(spark, sf_dir)), key=repr) == sorted(
        rows_of_spark(reports.payment_type_distribution(t)), key=repr
    )


HOURLY_SQL = """
SELECT date_trunc('hour', o.order_date) AS window_start, COUNT(*) AS orders,
       CAST(SUM(COALESCE(s.t, 0)) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o LEFT JOIN (SELECT order_id, SUM(unit_price * quantity) t FROM order_lines GROUP BY 1) s
  ON o.order_id = s.order_id
GROUP BY 1
"""


def test_hourly_revenue_equals_batch(spark, sf_dir, duck):
    assert_same_rows(rows_of_spark(jobs.stream_hourly_order_revenue(spark, sf_dir)), rows_of_duck(duck, HOURLY_SQL))


def test_product_ratings_equal_refresh(spark, sf_dir):
    t = Tables(spark, sf_dir)
    expected = rows_of_spark(reviews.refresh_product_ratings(t).select("product_id", "rating_avg"))
    assert sorted(rows_of_spark(jobs.stream_product_ratings(spark, sf_dir))) == sorted(expected)


def test_request_stream_in_one_batch_equals_batch_placement(spark, sf_dir):
    t = Tables(spark, sf_dir)
    expected = rows_of_spark(orders.place_orders(t, t.order_requests, 2).outcomes)
    assert sorted(rows_of_spark(jobs.stream_order_requests(spark, sf_dir)), key=repr) == sorted(expected, key=repr)


def test_request_stream_carries_stock_and_ids_between_batches(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    requests = t.order_requests.dropDuplicates(["request_id"])
    halves = [requests.filter("requested_at < '2025-12-15'"), requests.filter("requested_at >= '2025-12-15'")]
    land, out = str(tmp_path / "in"), str(tmp_path / "out")
    for half in [*halves, halves[0]]:  # the first half is sent once more
        half.coalesce(1).write.mode("append").parquet(land)
        source = spark.readStream.schema(requests.schema).parquet(land)
        streams.stream_order_requests(source, t, out, str(tmp_path / "checkpoint")).awaitTermination()
    got = spark.read.parquet(f"{out}/outcomes").collect()
    # Batches in order of time decide as one batch does, but for the reason given
    # where stock has fallen below a request since the first.
    want = {r.request_id: r for r in orders.place_orders(t, t.order_requests, 2).outcomes.collect()}
    assert len(got) == len(want)
    assert all((r.accepted, r.order_id) == (want[r.request_id].accepted, want[r.request_id].order_id) for r in got)


def _tiny_tables(spark):
    products = spark.createDataFrame(
        [(1, "p1", None, Decimal("2.00"), 5, None, 1, None), (2, "p2", None, Decimal("3.00"), 100, None, 1, None)],
        "product_id bigint, name string, description string, price decimal(10,2), stock_qty int, rating_avg decimal(3,2), seller_id bigint, category_id bigint",
    )
    shop_orders = spark.createDataFrame(
        [(10, 1, datetime.datetime(2025, 12, 1), "Pending", Decimal("0.00")), (11, 1, datetime.datetime(2025, 12, 2), "Pending", Decimal("0.00"))],
        "order_id bigint, user_id bigint, order_date timestamp_ntz, order_status string, total_amount decimal(12,2)",
    )
    lines = spark.createDataFrame([], "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int")
    return Tables(spark, None, {"products": products, "shop_orders": shop_orders, "order_lines": lines})


def test_line_stream_sets_aside_rejected_batch_and_survives_replay(spark):
    t = _tiny_tables(spark)
    root = tempfile.mkdtemp(prefix="lines-")
    landing = f"{root}/landing/order_lines.parquet"
    schema = "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int"
    # First file fits the stock; the second would overdraw product 1.
    spark.createDataFrame([(10, 1, Decimal("2.00"), 3)], schema).coalesce(1).write.parquet(landing)
    spark.createDataFrame([(11, 1, Decimal("2.00"), 3), (11, 2, Decimal("3.00"), 1)], schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        src = sources.stream_table(spark, f"{root}/landing", "order_lines", max_files_per_trigger=1)
        streams.stream_order_lines(src, t, f"{root}/state", f"{root}/cp").awaitTermination()

    run()
    log = {r.batch_id: r.accepted for r in spark.read.parquet(f"{root}/state/_batches").collect()}
    assert sorted(log.values()) == [False, True]
    run()  # a restart over the same checkpoint adds nothing
    assert spark.read.parquet(f"{root}/state/_batches").count() == 2
    stock = {r.product_id: r.stock_qty for r in streams.current_stock(spark, t, f"{root}/state").collect()}
    accepted_first = log[0]
    assert stock == ({1: 2, 2: 100} if accepted_first else {1: 2, 2: 99})
    totals = streams.current_order_totals(spark, t, f"{root}/state").collect()
    assert [(r.order_id, r.total_amount) for r in totals] == [(10, Decimal("6.00"))]
    assert spark.read.parquet(f"{root}/state/rejected").count() == 2


def test_dedup_stream_drops_late_copies_across_batches(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="dedup-")
    landing = f"{root}/landing/reviews.parquet"
    t = Tables(spark, sf_dir)
    first = t.reviews.filter("review_id % 2 = 0")
    first.write.parquet(landing)
    t.reviews.write.mode("append").parquet(landing)
    src = sources.stream_table(spark, f"{root}/landing", "reviews", max_files_per_trigger=1)
    streams.stream_dedup_reviews(src, f"{root}/out", f"{root}/cp").awaitTermination()
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == out.select("review_id").distinct().count() == t.reviews.select("review_id").distinct().count()


STREAM_SQL = [
    (jobs.stream_reviews, streams.STREAM_REVIEWS_SQL),
    (jobs.stream_dedup_reviews, streams.STREAM_DEDUP_REVIEWS_SQL),
    (jobs.stream_payment_type_counts, streams.STREAM_PAYMENT_TYPE_COUNTS_SQL),
    (jobs.stream_hourly_order_revenue, streams.STREAM_HOURLY_ORDER_REVENUE_SQL),
    (jobs.stream_product_ratings, streams.STREAM_PRODUCT_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_SQL, ids=[c[0].__name__ for c in STREAM_SQL])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stream_sinks_equal_batch_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_product_ratings_write_only_touched_products(spark, tmp_path):
    # Made-up reviews in two files, so in two micro-batches.
    land, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "product_id long, rating int"
    products = spark.createDataFrame([(1, None), (2, None), (3, None)], "product_id long, rating_avg decimal(3,2)")
    t = Tables(spark, None, {"products": products})
    for rows in ([(1, 5), (2, 3)], [(1, 4)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        source = spark.readStream.schema(schema).parquet(land)
        streams.stream_product_ratings(source, out, str(tmp_path / "checkpoint")).awaitTermination()
    written = spark.read.parquet(f"{out}/ratings")
    assert sorted((r["batch"], r["product_id"]) for r in written.collect()) == [(0, 1), (0, 2), (1, 1)]
    ratings = {r["product_id"]: r["rating_avg"] for r in streams.latest_ratings(spark, t, out).collect()}
    assert {p: None if r is None else float(r) for p, r in ratings.items()} == {1: 4.5, 2: 3.0, 3: None}


def test_line_stream_ends_with_the_stock_and_totals_of_a_loop(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="weeks-")
    got = {r.product_id: r.stock_qty for r in jobs.stream_order_lines(spark, sf_dir, out_dir=out).collect()}
    t = Tables(spark, sf_dir)
    stock = {r.product_id: r.stock_qty for r in t.products.collect()}
    dates = {r.order_id: r.order_date for r in t.shop_orders.collect()}
    weeks, totals = {}, {}
    for line in t.order_lines.collect():
        date = dates.get(line.order_id)
        totals[line.order_id] = totals.get(line.order_id, 0) + line.unit_price * line.quantity
        if date and date >= datetime.datetime(2025, 12, 1):
            weeks.setdefault((date.day - 1) // 7, []).append(line)
    taken = set()
    for week in sorted(weeks):
        demand = {}
        for line in weeks[week]:
            demand[line.product_id] = demand.get(line.product_id, 0) + line.quantity
        if all(stock[p] >= n for p, n in demand.items() if p in stock):
            taken |= {line.order_id for line in weeks[week]}
            stock.update({p: stock[p] - n for p, n in demand.items() if p in stock})
    assert got == stock
    stored, _ = jobs.split_lines_at(t)
    changed = {r.order_id: r.total_amount for r in streams.current_order_totals(spark, t.replace(order_lines=stored), f"{out}/state").collect()}
    assert changed == {order: totals[order] for order in taken}


def test_pages_are_read_and_changed_by_key_only(spark, tmp_path):
    rows = spark.range(1_000).select(F.col("id"), (F.col("id") * 2).alias("value"))
    table = pages.PagedTable(spark, str(tmp_path / "pages"), ["id"], rows.schema)
    table.create(rows, page_rows=50)
    keys = rows.filter("id in (3, 4)").select("id")
    numbers = table.pages_of(keys)
    assert table.pages == 21 and 1 <= len(numbers) <= 2
    part = table.read(numbers)
    # Only the folders of these pages are scanned.
    assert len(part.inputFiles()) > 0 and part.count() < 200
    assert "PartitionFilters: [" in part._jdf.queryExecution().toString() and {3, 4} <= {r.id for r in part.collect()}
    table.write(part.withColumn("value", F.lit(-1).cast("long")), 7)
    changed = {r.id: r.value for r in table.read(versions=dict.fromkeys(numbers, 7)).collect()}
    inside = {r.id for r in part.collect()}
    assert changed == {i: -1 if i in inside else 2 * i for i in range(1_000)}
    table.create(rows.limit(0))  # it exists, so nothing is written again
    assert table.read().count() == 1_000


def test_a_stream_refuses_the_folder_of_another_checkpoint(spark, tmp_path):
    land, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([("Card",)], "payment_type string").write.parquet(land)
    source = spark.readStream.schema("payment_type string").parquet(land)
    streams.stream_payment_type_counts(source, out, str(tmp_path / "first")).awaitTermination()
    streams.stream_payment_type_counts(source, out, str(tmp_path / "first")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_payment_type_counts(source, out, str(tmp_path / "second")).awaitTermination()
