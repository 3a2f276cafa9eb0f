"""What happens to an order after it is placed: payment, dispatch, and money paid back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.orders import recompute_order_totals
from bazaarflow.sources.reader import Tables


def refunds_due(t: Tables) -> DataFrame:
    """Payments to pay back, each with the first reason that applies, and the order's total.

    Only received payments count: completed, with a time, for a known order.
    Money is due back for a cancelled or returned order, and for every received
    payment after the order's first.
    """
    orders = recompute_order_totals(t).select("order_id", "user_id", "order_status", "total_amount")
    received = t.payments.filter((F.col("payment_status") == "Completed") & F.col("paid_at").isNotNull())
    first = received.groupBy("order_id").agg(F.min(F.struct("paid_at", "payment_id")).alias("_first"))
    returned = t.shipments.filter(F.col("shipment_status") == "Returned").select("order_id", F.lit(True).alias("_returned")).distinct()
    reason = (
        F.when(F.col("order_status") == "Cancelled", "cancelled")
        .when(F.col("_returned"), "returned")
        .when(F.col("payment_id") != F.col("_first.payment_id"), "paid_twice")
    )
    return (
        received.join(orders, "order_id")
        .join(first, "order_id")
        .join(returned, "order_id", "left")
        .select("payment_id", "order_id", "user_id", reason.alias("reason"), F.col("total_amount").alias("amount"))
        .filter(F.col("reason").isNotNull() & (F.col("amount") > 0))
    )


REFUNDS_DUE_SQL = """
WITH lt AS (SELECT order_id, SUM(unit_price * quantity) AS total FROM order_lines GROUP BY order_id),
r AS (
  SELECT p.payment_id, p.order_id, o.user_id, o.order_status,
         CAST(COALESCE(CAST(lt.total AS DECIMAL(12,2)), o.total_amount) AS DECIMAL(12,2)) AS amount,
         ROW_NUMBER() OVER (PARTITION BY p.order_id ORDER BY p.paid_at, p.payment_id) AS place
  FROM payments p JOIN shop_orders o ON p.order_id = o.order_id LEFT JOIN lt ON lt.order_id = o.order_id
  WHERE p.payment_status = 'Completed' AND p.paid_at IS NOT NULL),
d AS (
  SELECT payment_id, order_id, user_id,
         CASE WHEN order_status = 'Cancelled' THEN 'cancelled'
              WHEN order_id IN (SELECT order_id FROM shipments WHERE shipment_status = 'Returned') THEN 'returned'
              WHEN place > 1 THEN 'paid_twice' END AS reason, amount
  FROM r)
SELECT * FROM d WHERE reason IS NOT NULL AND amount > 0
"""


def order_milestones(t: Tables) -> DataFrame:
    """Per order, when it was first paid and first dispatched; NULL if it wasn't yet."""
    paid = t.payments.filter(F.col("payment_status") == "Completed").groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    shipped = t.shipments.groupBy("order_id").agg(F.min("shipped_at").alias("shipped_at"))
    return (
        t.shop_orders.select("order_id", "user_id", "order_date")
        .join(paid, "order_id", "left")
        .join(shipped, "order_id", "left")
        .select("order_id", "user_id", "order_date", "paid_at", "shipped_at")
    )


def milestone_changes(stored: DataFrame, t: Tables, arrived: Tables) -> DataFrame:
    """The milestone rows that ``arrived`` adds to ``stored`` or alters, with their ``change``.

    ``t`` has all rows, ``arrived`` only the new orders, payments and shipments.
    Only orders that these name are worked out again, over all their rows.
    """
    named = [arrived[name].select("order_id") for name in ("shop_orders", "payments", "shipments")]
    touched = named[0].unionByName(named[1]).unionByName(named[2]).distinct()
    own = {name: t[name].join(touched, "order_id", "left_semi") for name in ("shop_orders", "payments", "shipments")}
    before = stored.join(touched, "order_id", "left_semi")
    times = ["paid_at", "shipped_at"]
    before = before.select("order_id", *[F.col(c).alias(f"_{c}") for c in times], F.lit(True).alias("_known"))
    same = F.col("_paid_at").eqNullSafe(F.col("paid_at")) & F.col("_shipped_at").eqNullSafe(F.col("shipped_at"))
    change = F.when(F.col("_known").isNull(), "added").when(~same, "updated")
    return (
        order_milestones(t.replace(**own))
        .join(before, "order_id", "left")
        .select("order_id", change.alias("change"), "user_id", "order_date", *times)
        .filter(F.col("change").isNotNull())
    )


# Changes that the rows from December 2025 on make to milestones built from the earlier ones.
UPDATE_ORDER_MILESTONES_SQL = """
WITH cut AS (SELECT TIMESTAMP '2025-12-01 00:00:00' AS cutoff),
now AS (
  SELECT o.order_id, o.user_id, o.order_date,
         (SELECT MIN(paid_at) FROM payments p WHERE p.order_id = o.order_id AND p.payment_status = 'Completed') AS paid_at,
         (SELECT MIN(shipped_at) FROM shipments s WHERE s.order_id = o.order_id) AS shipped_at
  FROM shop_orders o),
was AS (
  SELECT order_id, CASE WHEN paid_at < cutoff THEN paid_at END AS paid_at, CASE WHEN shipped_at < cutoff THEN shipped_at END AS shipped_at
  FROM now, cut WHERE order_date < cutoff)
SELECT n.order_id, CASE WHEN w.order_id IS NULL THEN 'added' ELSE 'updated' END AS change,
       n.user_id, n.order_date, n.paid_at, n.shipped_at
FROM now n LEFT JOIN was w ON n.order_id = w.order_id
WHERE w.order_id IS NULL OR n.paid_at IS DISTINCT FROM w.paid_at OR n.shipped_at IS DISTINCT FROM w.shipped_at
"""
