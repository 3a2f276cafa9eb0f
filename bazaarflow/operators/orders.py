"""Stock, order totals, order-line intake and checkout request placement.

The source keeps stock and order totals current with a trigger on order-line
inserts and places orders one at a time with a procedure.  Here each of those
becomes a batch job over whole tables of lines or requests.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.sales import order_line_totals
from bazaarflow.plans.identity import assign_dense_ids, chunk_by_range, running_sum_by_group, running_sum_in_chunks
from bazaarflow.plans.storage import cut_lineage
from bazaarflow.sources.reader import Tables

# Reasons a checkout request fails, in the order the source tests them.
REJECT_REASONS = (
    "product_not_found",
    "insufficient_stock",
    "unknown_user",
    "invalid_quantity",
    "missing_payment_type",
)


def pending_order_lines(t: Tables) -> DataFrame:
    """Order lines whose order has status exactly 'Pending' (repeats count)."""
    pending = t.shop_orders.filter(F.col("order_status") == "Pending").select("order_id")
    return t.order_lines.join(pending, "order_id", "left_semi")


def demand_by_product(items: DataFrame, cumulative: bool = True) -> DataFrame:
    """Demanded quantity per product: the batch's sum, or its largest line."""
    agg = F.sum("quantity") if cumulative else F.max("quantity")
    return items.groupBy("product_id").agg(agg.cast("long").alias("demanded"))


def stock_shortfalls(t: Tables, items: DataFrame, cumulative: bool = True) -> DataFrame:
    """Products whose stock cannot cover the batch's demand; equal is fine."""
    return (
        demand_by_product(items, cumulative)
        .join(t.products.select("product_id", "stock_qty"), "product_id")
        .filter(F.col("stock_qty") < F.col("demanded"))
        .select("product_id", "stock_qty", "demanded")
    )


STOCK_SHORTFALLS_SQL = """
WITH d AS (SELECT l.product_id, SUM(l.quantity) AS demanded FROM order_lines l
           JOIN shop_orders o ON l.order_id = o.order_id WHERE o.order_status = 'Pending' GROUP BY 1)
SELECT p.product_id, p.stock_qty, d.demanded FROM d JOIN products p ON d.product_id = p.product_id
WHERE p.stock_qty < d.demanded
"""


def deduct_stock(t: Tables, items: DataFrame, factor: int = 1) -> DataFrame:
    """Products with stock lowered by the batch's quantities (x ``factor``).

    ``stock_qty`` comes back as bigint: results may go negative and are not
    checked here.
    """
    demand = demand_by_product(items)
    products = t.products
    return (
        products.join(demand, "product_id", "left")
        .withColumn(
            "stock_qty",
            F.col("stock_qty").cast("long") - F.coalesce(F.col("demanded"), F.lit(0)) * F.lit(factor),
        )
        .select(*products.columns)
    )


DEDUCT_STOCK_SQL = """
WITH d AS (SELECT l.product_id, SUM(l.quantity) AS demanded FROM order_lines l
           JOIN shop_orders o ON l.order_id = o.order_id WHERE o.order_status = 'Pending' GROUP BY 1)
SELECT p.product_id, CAST(p.stock_qty AS BIGINT) - COALESCE(d.demanded, 0) AS stock_qty
FROM products p LEFT JOIN d ON p.product_id = d.product_id
"""


def recompute_order_totals(
    t: Tables, order_ids: DataFrame | None = None, order_lines: DataFrame | None = None
) -> DataFrame:
    """Orders with total_amount = sum of all their lines at sale price.

    Only orders in ``order_ids`` (default: all) with at least one line change;
    the rest keep their stored total.
    """
    lines = t.order_lines if order_lines is None else order_lines
    if order_ids is not None:
        lines = lines.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    totals = order_line_totals(lines)
    orders = t.shop_orders
    return (
        orders.join(totals, "order_id", "left")
        .withColumn(
            "total_amount",
            F.coalesce(F.col("lines_total").cast("decimal(12,2)"), F.col("total_amount")),
        )
        .select(*orders.columns)
    )


RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.user_id, o.order_date, o.order_status,
       COALESCE(CAST(s.t AS DECIMAL(12,2)), o.total_amount) AS total_amount
FROM shop_orders o
LEFT JOIN (SELECT order_id, SUM(unit_price * quantity) AS t FROM order_lines GROUP BY order_id) s
  ON o.order_id = s.order_id
"""


@dataclass
class LineIntake:
    """Outcome of :func:`ingest_order_lines`."""

    accepted: bool
    report: DataFrame
    order_lines: DataFrame
    products: DataFrame
    shop_orders: DataFrame


def ingest_order_lines(t: Tables, batch: DataFrame) -> LineIntake:
    """Append a batch of lines as one unit, as the source's line trigger does.

    If any product's summed batch demand exceeds its stock, the batch is
    rejected whole and every table stays as it is.  Otherwise the lines are
    appended, stock is lowered and the totals of the batch's orders are
    recomputed over all their lines.
    """
    demand = demand_by_product(batch).join(
        t.products.select("product_id", "stock_qty"), "product_id"
    )
    demand = cut_lineage(demand)
    accepted = demand.filter(F.col("stock_qty") < F.col("demanded")).isEmpty()
    stock_after = (
        (F.col("stock_qty") - F.col("demanded")) if accepted else F.col("stock_qty").cast("long")
    )
    report = demand.select(
        "product_id",
        F.col("stock_qty").alias("stock_before"),
        "demanded",
        stock_after.cast("long").alias("stock_after"),
        F.lit(accepted).alias("batch_accepted"),
    )
    if not accepted:
        return LineIntake(False, report, t.order_lines, t.products, t.shop_orders)
    lines = t.order_lines.unionByName(batch.select(*t.order_lines.columns))
    products = deduct_stock(t, batch).withColumn("stock_qty", F.col("stock_qty").cast("int"))
    orders = recompute_order_totals(t, batch.select("order_id"), lines)
    return LineIntake(True, report, lines, products, orders)


def validate_order_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Each request priced, with its first failure against opening stock.

    Adds unit_price (list price, NULL for an unknown product), stock_qty and
    reject_reason (NULL when the request is valid).
    """
    products = t.products.select(
        "product_id", F.col("price").alias("unit_price"), "stock_qty", F.lit(True).alias("_product")
    ).dropDuplicates(["product_id"])
    shoppers = t.shoppers.select("user_id").distinct().withColumn("_user", F.lit(True))
    reason = (
        F.when(F.col("_product").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("stock_qty") < F.col("quantity"), F.lit(REJECT_REASONS[1]))
        .when(F.col("_user").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(REJECT_REASONS[3]))
        .when(F.col("payment_type").isNull(), F.lit(REJECT_REASONS[4]))
    )
    return (
        requests.join(products, "product_id", "left")
        .join(shoppers, "user_id", "left")
        .withColumn("reject_reason", reason)
        .drop("_product", "_user")
    )


VALIDATE_ORDER_REQUESTS_SQL = """
SELECT r.request_id, p.price AS unit_price,
  CASE WHEN p.product_id IS NULL THEN 'product_not_found'
       WHEN p.stock_qty < r.quantity THEN 'insufficient_stock'
       WHEN s.user_id IS NULL THEN 'unknown_user'
       WHEN r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid_quantity'
       WHEN r.payment_type IS NULL THEN 'missing_payment_type' END AS reject_reason
FROM order_requests r
LEFT JOIN products p ON r.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT user_id FROM shoppers) s ON r.user_id = s.user_id
"""

_ORDER = ["requested_at", "request_id"]


def admit_against_stock(candidates: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Greedy admission of requests per product in (requested_at, request_id) order.

    ``candidates`` holds request_id, product_id, requested_at and ``need``
    (units a request takes); ``stock`` holds product_id and ``remaining``.
    A request is accepted when the remaining stock covers its need, which
    then lowers the stock; a rejected request takes nothing, so a later,
    smaller one may still pass.  Returns (accepted ids, rejected ids).

    Each product's requests are accepted up to the first whose running need (a
    chunked running sum, so a best seller is spread over many tasks) exceeds the
    stock.  What is left then is less than that one request needs.  The stock
    never rises, so of later requests with equal needs only the first few can be
    accepted, as many as the rest covers.  Those few are gone through in order.
    """
    known = candidates.select("request_id", "product_id", "requested_at", "need").join(
        stock.select("product_id", "remaining"), "product_id"
    )
    staged = cut_lineage(chunk_by_range(known, ["product_id"], _ORDER))
    fits = staged.filter(F.col("need") <= F.col("remaining"))
    summed = cut_lineage(running_sum_in_chunks(fits, ["product_id"], _ORDER, "need", "_cum"))
    over = summed.filter(F.col("_cum") > F.col("remaining"))
    first = over.groupBy("product_id").agg(F.min(F.struct(*_ORDER, "_cum", "need", "remaining")).alias("_f"))
    left = cut_lineage(
        first.select("product_id", (F.col("_f.remaining") - F.col("_f._cum") + F.col("_f.need")).alias("left")).filter("left > 0")
    )
    # The request that didn't fit needs more than what is left, so it drops out here too.
    later = over.join(left, "product_id").filter(F.col("need") <= F.col("left"))
    most = left.agg(F.max("left")).first()[0] or 0
    alike = Window.partitionBy("product_id", "need").orderBy(*_ORDER)
    few = (
        later.withColumn("_place", F.row_number().over(alike))
        # A constant limit is applied before the shuffle, which keeps a best seller small.
        .filter(F.col("_place") <= most)
        .filter(F.col("_place") * F.col("need") <= F.col("left"))
    )
    in_order = F.array_sort(F.collect_list(F.struct(*_ORDER, "need")))
    start = F.struct(F.col("left"), F.array().cast("array<bigint>").alias("ids"))

    def take(state, request):
        covered = request["need"] <= state["left"]
        return F.struct(
            F.when(covered, state["left"] - request["need"]).otherwise(state["left"]).alias("left"),
            F.when(covered, F.array_append(state["ids"], request["request_id"])).otherwise(state["ids"]).alias("ids"),
        )

    taken = few.groupBy("product_id", "left").agg(in_order.alias("requests")).select(F.aggregate("requests", start, take).alias("end"))
    accepted = cut_lineage(
        summed.filter(F.col("_cum") <= F.col("remaining"))
        .select("request_id")
        .unionByName(taken.select(F.explode("end.ids").alias("request_id")))
    )
    return accepted, candidates.select("request_id").join(accepted, "request_id", "left_anti")


@dataclass
class Placement:
    """Outcome of :func:`place_orders`: per-request results and new rows."""

    outcomes: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_payments: DataFrame
    new_shipments: DataFrame
    products: DataFrame


@dataclass
class NextIds:
    """The ids that the next order, payment and shipment get."""

    order: int
    payment: int
    shipment: int


def next_ids(t: Tables) -> NextIds:
    """The ids after the largest stored ones."""
    tables = ((t.shop_orders, "order_id"), (t.payments, "payment_id"), (t.shipments, "shipment_id"))
    return NextIds(*((df.agg(F.max(column)).first()[0] or 0) + 1 for df, column in tables))


def place_orders(t: Tables, requests: DataFrame, deductions: int = 2, first: NextIds | None = None) -> Placement:
    """Turn checkout requests into orders, admitting each against stock.

    ``deductions`` is how many times an accepted request's quantity leaves
    stock: 2 reproduces the source, whose line trigger and order procedure
    both deduct; 1 is the corrected behaviour.  Accepted requests become a
    Completed order dated ``requested_at`` with one line at list price, a
    Completed payment and a Preparing shipment, numbered from ``first`` (by
    default after the largest existing ids) in (requested_at, request_id) order.
    """
    distinct = requests.dropDuplicates(["request_id"])
    validated = cut_lineage(validate_order_requests(t, distinct))
    candidates = validated.filter(F.col("reject_reason").isNull()).withColumn(
        "need", F.col("quantity").cast("long") * F.lit(deductions)
    )
    stock = (
        candidates.select("product_id", F.col("stock_qty").cast("long").alias("remaining"))
        .dropDuplicates(["product_id"])
    )
    accepted_ids, _ = admit_against_stock(candidates, stock)
    accepted_ids = accepted_ids.withColumn("_ok", F.lit(True))
    judged = validated.join(accepted_ids, "request_id", "left").withColumn(
        "accepted", F.col("_ok").isNotNull()
    )
    judged = judged.withColumn(
        "reject_reason",
        F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("reject_reason"), F.lit("insufficient_stock"))
        ),
    ).drop("_ok")

    first = first or next_ids(t)
    numbered = assign_dense_ids(
        judged.filter("accepted"), _ORDER, "order_id", start=first.order
    )
    seq = F.col("order_id") - F.lit(first.order)
    outcomes = judged.join(numbered.select("request_id", "order_id"), "request_id", "left").select(
        "request_id", "accepted", "reject_reason", "order_id"
    )
    new_orders = numbered.select(
        "order_id",
        "user_id",
        F.col("requested_at").alias("order_date"),
        F.lit("Completed").alias("order_status"),
        (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)").alias("total_amount"),
    )
    new_lines = numbered.select("order_id", "product_id", "unit_price", "quantity")
    new_payments = numbered.select(
        (seq + F.lit(first.payment)).alias("payment_id"),
        "order_id",
        "payment_type",
        F.lit("Completed").alias("payment_status"),
        F.col("requested_at").alias("paid_at"),
    )
    new_shipments = numbered.select(
        (seq + F.lit(first.shipment)).alias("shipment_id"),
        "order_id",
        F.lit(None).cast("string").alias("tracking_number"),
        F.lit("Preparing").alias("shipment_status"),
        F.lit(None).cast("timestamp_ntz").alias("shipped_at"),
    )
    products = deduct_stock(t, new_lines, deductions).withColumn(
        "stock_qty", F.col("stock_qty").cast("int")
    )
    return Placement(outcomes, new_orders, new_lines, new_payments, new_shipments, products)


def request_outcomes_by_hour(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Checkout requests per clock hour of arrival and placement outcome.

    ``outcomes`` is the per-request result of :func:`place_orders`; copies of
    a request (same request_id) count once.  Accepted requests have a NULL
    reason.
    """
    hours = requests.dropDuplicates(["request_id"]).select(
        "request_id", F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz").alias("request_hour")
    )
    return (
        outcomes.select("request_id", "accepted", "reject_reason")
        .join(hours, "request_id")
        .groupBy("request_hour", "accepted", "reject_reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


@dataclass
class Reservation:
    """Outcome of :func:`reserve_stock`."""

    #: order_id, reserved, refuse_reason (NULL if reserved).
    outcomes: DataFrame
    #: order_id, product_id, quantity of the reserved orders.
    reserved: DataFrame
    #: Products with the stock that is left.
    products: DataFrame


def reserve_stock(t: Tables) -> Reservation:
    """Reserve stock for pending orders by age, each whole or not at all.

    An order with a line for an unknown product, or for no units, is refused.
    Any other is reserved if what is left of each of its products covers it;
    a refused order takes nothing.

    Only products that can't cover all their orders need an order of events.
    Their orders are settled in rounds: one is reserved if each product covers it
    together with all undecided orders before it, and refused if a product no
    longer covers it alone.  The oldest undecided order is always settled.
    """
    by_age = ["order_date", "order_id"]
    pending = t.shop_orders.filter(F.col("order_status") == "Pending").select(*by_age)
    stock = t.products.select("product_id", F.col("stock_qty").cast("long").alias("stock"), F.lit(True).alias("_known"))
    lines = t.order_lines.join(pending, "order_id").join(stock, "product_id", "left")
    wrong = F.col("_known").isNull() | F.coalesce(F.col("quantity") <= 0, F.lit(True))
    needs = cut_lineage(
        lines.groupBy(*by_age, "product_id", "stock").agg(F.sum("quantity").alias("need"), F.bool_or(wrong).alias("wrong"))
    )
    orders = cut_lineage(needs.groupBy("order_id").agg(F.bool_or("wrong").alias("invalid")))
    valid = needs.join(orders.filter("not invalid"), "order_id")
    scarce = valid.groupBy("product_id", "stock").agg(F.sum("need").alias("total")).filter(F.col("total") > F.col("stock"))
    left = cut_lineage(scarce.select("product_id", F.col("stock").alias("left")))
    undecided = cut_lineage(valid.join(left.select("product_id"), "product_id").select(*by_age, "product_id", "need"))
    refused = []
    while not undecided.isEmpty():
        summed = running_sum_by_group(undecided, ["product_id"], by_age, "need", "up_to").join(left, "product_id")
        verdict = F.when(F.bool_or(F.col("need") > F.col("left")), False).when(F.bool_and(F.col("up_to") <= F.col("left")), True)
        settled = cut_lineage(summed.groupBy("order_id").agg(verdict.alias("fits")).filter(F.col("fits").isNotNull()))
        refused.append(settled.filter("not fits").select("order_id"))
        taken = undecided.join(settled.filter("fits"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("need").alias("taken"))
        left = cut_lineage(
            left.join(taken, "product_id", "left").select("product_id", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"))
        )
        undecided = cut_lineage(undecided.join(settled, "order_id", "left_anti"))
    short = reduce(DataFrame.unionByName, refused, orders.select("order_id").limit(0)).withColumn("_short", F.lit(True))
    reason = F.when(F.col("invalid"), "invalid_line").when(F.col("_short"), "insufficient_stock")
    outcomes = cut_lineage(
        orders.join(short, "order_id", "left").select("order_id", reason.isNull().alias("reserved"), reason.alias("refuse_reason"))
    )
    reserved = valid.join(outcomes.filter("reserved"), "order_id", "left_semi").select("order_id", "product_id", F.col("need").alias("quantity"))
    products = deduct_stock(t, reserved).withColumn("stock_qty", F.col("stock_qty").cast("int"))
    return Reservation(outcomes, reserved, products)


# The line intake of the stored tables: lines of orders dated on or after
# 2025-12-01 are the batch, the other lines are stored.
INGEST_ORDER_LINES_SQL = """
WITH b AS (
  SELECT l.* FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE order_date >= TIMESTAMP '2025-12-01 00:00:00')),
j AS (
  SELECT d.product_id, p.stock_qty, d.demanded
  FROM (SELECT product_id, SUM(quantity) AS demanded FROM b GROUP BY product_id) d
  JOIN products p ON d.product_id = p.product_id)
SELECT product_id, stock_qty AS stock_before, CAST(demanded AS BIGINT) AS demanded,
       CAST(CASE WHEN (SELECT COUNT(*) FROM j WHERE stock_qty < demanded) = 0
                 THEN stock_qty - demanded ELSE stock_qty END AS BIGINT) AS stock_after,
       (SELECT COUNT(*) FROM j WHERE stock_qty < demanded) = 0 AS batch_accepted
FROM j
"""
