"""Structured Streaming versions of the source's triggers and running reports.

The source keeps stock, order totals and review checks current with
triggers that fire on every insert.  Here arriving rows are micro-batches:
stateless checks stream straight into an exactly-once Parquet sink, running
aggregates keep their state in the checkpoint, and jobs that change several
tables (stock and totals, order placement) run once per micro-batch through
``foreachBatch``, reading the previous batch's committed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions.columns import stored_rating
from bazaarflow.operators import orders
from bazaarflow.operators.sales import order_line_totals, purchases
from bazaarflow.plans.storage import cut_lineage
from bazaarflow.sources.reader import Tables
from bazaarflow.streaming.pages import PagedTable
from bazaarflow.streaming.sources import BatchLog, read_parts, write_batch_part


def _start(writer, checkpoint: str, path: str | None = None, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def stream_reviews(reviews: DataFrame, t: Tables, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each arriving review with ``accepted`` by the verified-purchase rule.

    Purchases are laid out by shopper and product when the stream first
    starts.  A micro-batch reads the pages that its reviews need; one that is
    replayed writes the same folder again.
    """
    spark = reviews.sparkSession
    log = BatchLog(spark, out_root, checkpoint)
    key = ["user_id", "product_id"]
    bought = purchases(t)
    pages = PagedTable(spark, f"{out_root}/purchases", key, bought.schema)
    pages.create(bought)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        own = pages.read(pages.pages_of(batch)).withColumn("_bought", F.lit(True))
        marked = batch.join(own, key, "left").select("review_id", *key, F.col("_bought").isNotNull().alias("accepted"))
        write_batch_part(marked, out_root, "reviews", batch_id)
        log.commit(batch_id, spark.createDataFrame([(True,)], "written boolean"))

    return _start(reviews.writeStream.foreachBatch(apply), checkpoint, once=once)


def judged_reviews(spark, out_root: str) -> DataFrame:
    """All reviews that :func:`stream_reviews` has judged so far."""
    judged = read_parts(spark, out_root, "reviews", BatchLog(spark, out_root).last())
    if judged is None:
        return spark.createDataFrame([], "review_id long, user_id long, product_id long, accepted boolean")
    return judged.select("review_id", "user_id", "product_id", "accepted")


def stream_dedup_reviews(reviews: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass each review_id once; later copies are dropped however late.

    Seen ids live in the state store (partitioned by id across tasks) and
    survive restarts through the checkpoint; no watermark, so nothing expires
    and the state grows with the number of distinct reviews.  Sessions from
    :func:`bazaarflow.session.build_session` keep it in RocksDB on executor
    disk, not in JVM memory.
    """
    deduped = reviews.dropDuplicates(["review_id"])
    return _start(deduped.writeStream.format("parquet").outputMode("append"), checkpoint, sink, once)


def stream_payment_type_counts(payments: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running payments per payment type, rewritten per micro-batch."""
    counts = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payment_count"))
    log = BatchLog(payments.sparkSession, out_root, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        write_batch_part(batch, out_root, "counts", batch_id)
        log.commit(batch_id, batch.sparkSession.createDataFrame([(True,)], "written boolean"))

    return _start(counts.writeStream.outputMode("complete").foreachBatch(apply), checkpoint, once=once)


def latest_counts(spark, out_root: str) -> DataFrame:
    last = BatchLog(spark, out_root).last()
    if last is None:
        return spark.createDataFrame([], "payment_type string, payment_count long")
    return spark.read.parquet(f"{out_root}/counts/batch={last}")


def stream_hourly_order_revenue(
    orders_stream: DataFrame, t: Tables, out_root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Orders and line revenue per clock hour of order_date, late orders included.

    Order totals are laid out by order when the stream first starts, and a
    micro-batch reads the pages of its own orders.  It adds them to their hours,
    however old, and writes all hours anew: one row for each, so their number is
    bounded by the time span rather than the data volume.
    """
    spark = orders_stream.sparkSession
    log = BatchLog(spark, out_root, checkpoint)
    totals = order_line_totals(t.order_lines)
    pages = PagedTable(spark, f"{out_root}/totals", ["order_id"], totals.schema)
    pages.create(totals)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        hours = (
            batch.select("order_id", "order_date")
            .join(pages.read(pages.pages_of(batch)), "order_id", "left")
            .select(F.window("order_date", "1 hour")["start"].alias("window_start"), F.lit(1).alias("orders"), F.coalesce("lines_total", F.lit(0)).alias("revenue"))
        )
        last = log.last()
        if last is not None:
            hours = hours.unionByName(spark.read.parquet(f"{out_root}/hours/batch={last}"))
        merged = hours.groupBy("window_start").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        )
        write_batch_part(merged, out_root, "hours", batch_id)
        log.commit(batch_id, spark.createDataFrame([(True,)], "written boolean"))

    return _start(orders_stream.writeStream.foreachBatch(apply), checkpoint, once=once)


def latest_hours(spark, out_root: str) -> DataFrame:
    last = BatchLog(spark, out_root).last()
    if last is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, orders long, revenue decimal(38,2)")
    return spark.read.parquet(f"{out_root}/hours/batch={last}")


def stream_product_ratings(reviews: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each product's stored rating current as reviews arrive.

    Running sums per product live in the state store, so a micro-batch
    only aggregates its own reviews, and writes the new ratings of the
    products that these are about.  :func:`latest_ratings` reads each
    product's newest.
    """
    sums = reviews.groupBy("product_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )
    spark = reviews.sparkSession
    log = BatchLog(spark, out_root, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        touched = batch.select(
            "product_id", stored_rating(F.col("rating_sum"), F.col("rating_count")).alias("rating_avg")
        )
        write_batch_part(touched, out_root, "ratings", batch_id)
        log.commit(batch_id, spark.createDataFrame([(True,)], "written boolean"))

    return _start(sums.writeStream.outputMode("update").foreachBatch(apply), checkpoint, once=once)


def latest_ratings(spark, t: Tables, out_root: str) -> DataFrame:
    """Every product's rating: the newest that the stream wrote, else the stored one."""
    stored = t.products.select("product_id", "rating_avg")
    last = BatchLog(spark, out_root).last()
    if last is None:
        return stored
    written = spark.read.parquet(f"{out_root}/ratings").filter(F.col("batch") <= last)
    newest = written.groupBy("product_id").agg(F.max_by("rating_avg", "batch").alias("_new"))
    return stored.join(newest, "product_id", "left").select(
        "product_id", F.coalesce("_new", "rating_avg").alias("rating_avg")
    )


def _stock(spark, t: Tables, out_root: str) -> PagedTable:
    stock = t.products.select("product_id", "stock_qty")
    pages = PagedTable(spark, f"{out_root}/stock", ["product_id"], stock.schema)
    pages.create(stock)
    return pages


def _page_versions(log: BatchLog) -> dict[int, int]:
    """For each page of stock that a micro-batch has changed, the last one that did."""
    committed = log.committed()
    if committed is None:
        return {}
    changed = committed.select("batch_id", F.explode("pages").alias("page")).groupBy("page").agg(F.max("batch_id").alias("last"))
    return {row.page: row.last for row in changed.collect()}


def stream_order_lines(
    lines: DataFrame, t: Tables, out_root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Apply each micro-batch of order lines as one intake transaction.

    A batch whose summed demand overdraws any product is set aside whole
    under ``rejected``.  Otherwise its lines are appended, its products' stock
    is lowered, and what it adds to each order is noted in ``order_totals``.
    Only the pages of stock that hold its products are read and written, and no
    stored line is read.  The commit marker is written last, so a stop
    mid-batch is redone from the previous state.
    """
    spark = lines.sparkSession
    log = BatchLog(spark, out_root, checkpoint)
    stock = _stock(spark, t, out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        demand = cut_lineage(orders.demand_by_product(batch))
        pages = stock.pages_of(demand)
        held = stock.read(pages, _page_versions(log)).join(demand, "product_id", "left")
        accepted = held.filter(F.col("stock_qty") < F.col("demanded")).isEmpty()
        if accepted:
            left = F.col("stock_qty") - F.coalesce("demanded", F.lit(0))
            write_batch_part(batch.select(*t.order_lines.columns), out_root, "order_lines", batch_id)
            write_batch_part(order_line_totals(batch), out_root, "order_totals", batch_id)
            stock.write(held.select("product_id", left.cast("int").alias("stock_qty")), batch_id)
        else:
            write_batch_part(batch, out_root, "rejected", batch_id)
        changed = F.lit(pages if accepted else []).cast("array<int>")
        log.commit(batch_id, batch.agg(F.count(F.lit(1)).alias("lines")).select("lines", F.lit(accepted).alias("accepted"), changed.alias("pages")))

    return _start(lines.writeStream.foreachBatch(apply), checkpoint, once=once)


def current_stock(spark, t: Tables, out_root: str) -> DataFrame:
    """Every product's stock after all micro-batches that :func:`stream_order_lines` accepted."""
    return _stock(spark, t, out_root).read(versions=_page_versions(BatchLog(spark, out_root)))


def current_order_totals(spark, t: Tables, out_root: str) -> DataFrame:
    """The totals, over all their lines, of the orders that streamed lines changed."""
    added = read_parts(spark, out_root, "order_totals", BatchLog(spark, out_root).last())
    if added is None:
        return spark.createDataFrame([], "order_id long, total_amount decimal(12,2)")
    stored = order_line_totals(t.order_lines.join(added.select("order_id").distinct(), "order_id", "left_semi"))
    sums = added.unionByName(stored).groupBy("order_id").agg(F.sum("lines_total").alias("total"))
    return sums.select("order_id", F.col("total").cast("decimal(12,2)").alias("total_amount"))


def stream_order_requests(
    requests: DataFrame, t: Tables, out_root: str, checkpoint: str, deductions: int = 2, once: bool = True
) -> StreamingQuery:
    """Place orders from each micro-batch of checkout requests.

    Prices, stock and shoppers are laid out in pages when the stream first
    starts; a micro-batch reads those that its requests need and writes the
    changed stock.  Order, payment and shipment ids go on after the largest ones
    so far, which the commit markers carry.  Resent copies of a request are
    dropped by their id, which the state store remembers.
    """
    spark = requests.sparkSession
    log = BatchLog(spark, out_root, checkpoint)
    offers = t.products.select("product_id", "price", "stock_qty")
    products = PagedTable(spark, f"{out_root}/products", ["product_id"], offers.schema)
    products.create(offers)
    known = t.shoppers.select("user_id")
    shoppers = PagedTable(spark, f"{out_root}/shoppers", ["user_id"], known.schema)
    shoppers.create(known)

    def next_ids() -> orders.NextIds:
        last = log.last()
        if last is None:
            return orders.next_ids(t)
        row = log.committed().filter(F.col("batch_id") == last).first()
        return orders.NextIds(row.next_order, row.next_payment, row.next_shipment)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        batch = cut_lineage(batch)
        pages = products.pages_of(batch)
        offered = products.read(pages, _page_versions(log))
        first = next_ids()
        own = t.replace(products=offered, shoppers=shoppers.read(shoppers.pages_of(batch)))
        placed = orders.place_orders(own, batch, deductions, first)
        write_batch_part(placed.outcomes, out_root, "outcomes", batch_id)
        write_batch_part(placed.new_orders, out_root, "shop_orders", batch_id)
        write_batch_part(placed.new_lines, out_root, "order_lines", batch_id)
        write_batch_part(placed.new_payments, out_root, "payments", batch_id)
        write_batch_part(placed.new_shipments, out_root, "shipments", batch_id)
        products.write(placed.products, batch_id)
        # One order, payment and shipment for each accepted request.
        n = spark.read.parquet(f"{out_root}/outcomes/batch={batch_id}").filter("accepted").count()
        after = (pages, first.order + n, first.payment + n, first.shipment + n)
        log.commit(batch_id, spark.createDataFrame([after], "pages array<int>, next_order long, next_payment long, next_shipment long"))

    return _start(requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(apply), checkpoint, once=once)


def stream_unpaid_orders(
    orders_stream: DataFrame, payments: DataFrame, out_root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep each order's first payment current as orders and payments arrive, in any order.

    Both streams become events of an order.  The state store holds one row for
    each order, without a watermark, so a late payment still counts; a
    micro-batch writes the orders that it changes.  :func:`unpaid_orders` reads
    the newest row of each.
    """
    spark = orders_stream.sparkSession
    log = BatchLog(spark, out_root, checkpoint)
    placed = orders_stream.select(
        "order_id", F.struct("user_id", "order_date", "order_status").alias("placed"), F.lit(None).cast("timestamp_ntz").alias("paid_at")
    )
    paid = payments.filter((F.col("payment_status") == "Completed") & F.col("paid_at").isNotNull())
    events = placed.unionByName(paid.select("order_id", F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"), "paid_at"))
    states = events.groupBy("order_id").agg(F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        write_batch_part(batch, out_root, "orders", batch_id)
        log.commit(batch_id, spark.createDataFrame([(True,)], "written boolean"))

    return _start(states.writeStream.outputMode("update").foreachBatch(apply), checkpoint, once=once)


def unpaid_orders(spark, out_root: str, as_of: str, grace_hours: int = 24) -> DataFrame:
    """Orders that were not paid within ``grace_hours``, of those due by ``as_of``.

    Cancelled orders are left out.  One paid after its deadline stays listed."""
    last = BatchLog(spark, out_root).last()
    if last is None:
        return spark.createDataFrame([], "order_id long, user_id long, deadline timestamp_ntz")
    written = spark.read.parquet(f"{out_root}/orders").filter(F.col("batch") <= last)
    newest = written.groupBy("order_id").agg(F.max_by(F.struct("placed", "paid_at"), "batch").alias("o")).select("order_id", "o.placed.*", "o.paid_at")
    deadline = F.col("order_date") + F.make_dt_interval(hours=F.lit(grace_hours))
    return (
        newest.withColumn("deadline", deadline)
        .filter(F.col("deadline") <= F.lit(as_of).cast("timestamp_ntz"))
        .filter(~F.col("order_status").eqNullSafe("Cancelled"))
        .filter(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("deadline")))
        .select("order_id", "user_id", "deadline")
    )


# Once a stream has consumed a whole table, its sink equals a batch statement
# over that table; these are those statements, used to cross-check the sinks.

STREAM_REVIEWS_SQL = """
SELECT r.review_id, r.user_id, r.product_id,
       EXISTS (SELECT 1 FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
               WHERE o.order_status IN ('Completed','Delivered','Shipped')
                 AND o.user_id = r.user_id AND l.product_id = r.product_id) AS accepted
FROM reviews r
"""

STREAM_DEDUP_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, product_id, rating, comment, created_at FROM reviews
"""

STREAM_PAYMENT_TYPE_COUNTS_SQL = """
SELECT payment_type, COUNT(*) AS payment_count FROM payments GROUP BY payment_type
"""

STREAM_HOURLY_ORDER_REVENUE_SQL = """
SELECT CAST(date_trunc('hour', o.order_date) AS TIMESTAMP) AS window_start, COUNT(*) AS orders,
       CAST(SUM(COALESCE(lt.t, 0)) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o
LEFT JOIN (SELECT order_id, SUM(unit_price * quantity) AS t FROM order_lines GROUP BY order_id) lt
  ON o.order_id = lt.order_id
GROUP BY 1
"""

STREAM_PRODUCT_RATINGS_SQL = """
SELECT p.product_id,
       CASE WHEN r.n > 0 THEN CAST(((200 * r.s + r.n) // (2 * r.n)) / 100.0 AS DECIMAL(3,2))
            ELSE p.rating_avg END AS rating_avg
FROM products p
LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews GROUP BY product_id) r
  ON p.product_id = r.product_id
"""

STREAM_UNPAID_ORDERS_SQL = """
SELECT order_id, user_id, order_date + INTERVAL 24 HOUR AS deadline FROM shop_orders o
WHERE order_date + INTERVAL 24 HOUR <= TIMESTAMP '2026-01-01 00:00:00' AND order_status IS DISTINCT FROM 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.payment_status = 'Completed'
                  AND p.paid_at <= o.order_date + INTERVAL 24 HOUR)
"""
