"""Deletes that honour the source's references.

Order lines and cart lines reference their parent with a cascading delete;
payments and shipments reference orders without one, so they block an order
delete.  Nothing restores stock when an order goes away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.sources.reader import Tables

# For each deletable parent: (parent table, key, cascading children, blocking children).
DELETE_RULES = {
    "shop_orders": ("order_id", ["order_lines"], ["payments", "shipments"]),
    "carts": ("cart_id", ["cart_lines"], []),
}


class DeleteBlocked(Exception):
    """Raised when a row to delete is still referenced without a cascade."""


def delete_blockers(t: Tables, table: str, keys: DataFrame) -> DataFrame:
    """(parent_key, child_table, child_rows) for children that forbid the delete."""
    key, _, blocking = DELETE_RULES[table]
    targets = keys.select(key).distinct()
    frames = [
        t[child]
        .select(key)
        .join(targets, key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .select(F.col(key).alias("parent_key"), F.lit(child).alias("child_table"), "child_rows")
        for child in blocking
    ]
    if not frames:
        return t.spark.createDataFrame([], "parent_key bigint, child_table string, child_rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delete_cascade(t: Tables, table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``table`` with these keys, and their cascading children.

    Returns the changed tables and one summary row per deleted parent with
    the number of child rows removed.  Refuses the whole delete, raising
    :class:`DeleteBlocked`, if any target is still referenced by a
    non-cascading child.
    """
    key, cascading, _ = DELETE_RULES[table]
    targets = keys.select(key).distinct()
    if not delete_blockers(t, table, targets).isEmpty():
        raise DeleteBlocked(f"rows of {table} are referenced by non-cascading children")
    deleted = t[table].join(targets, key, "left_semi")
    changed = {table: t[table].join(targets, key, "left_anti")}
    summary = deleted
    for child in cascading:
        changed[child] = t[child].join(targets, key, "left_anti")
        removed = (
            t[child]
            .join(targets, key, "left_semi")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"_{child}"))
        )
        summary = summary.join(removed, key, "left")
    lines = F.coalesce(F.col(f"_{cascading[0]}"), F.lit(0)).cast("long").alias("lines_deleted")
    return changed, summary.select("*", lines).drop(*[f"_{c}" for c in cascading])


def cancelled_orders(t: Tables) -> DataFrame:
    return t.shop_orders.filter(F.col("order_status") == "Cancelled").select("order_id")


def unblocked_cancelled_orders(t: Tables) -> DataFrame:
    """Cancelled orders that no payment or shipment references."""
    return (
        cancelled_orders(t)
        .join(t.payments.select("order_id"), "order_id", "left_anti")
        .join(t.shipments.select("order_id"), "order_id", "left_anti")
    )


def carts_created_before(t: Tables, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    return t.carts.filter(F.col("created_date") < F.lit(cutoff).cast("timestamp_ntz")).select("cart_id")


# SQL statements of the delete jobs over the stored tables: blockers of
# deleting the cancelled orders, the unblocked cancelled orders deleted, and
# the carts created before 2024 deleted.

DELETE_BLOCKERS_SQL = """
WITH c AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'Cancelled')
SELECT p.order_id AS parent_key, 'payments' AS child_table, COUNT(*) AS child_rows
FROM payments p JOIN c ON p.order_id = c.order_id GROUP BY p.order_id
UNION ALL
SELECT s.order_id, 'shipments', COUNT(*)
FROM shipments s JOIN c ON s.order_id = c.order_id GROUP BY s.order_id
"""

DELETE_ORDERS_CASCADE_SQL = """
SELECT o.order_id, CAST(COALESCE(n.k, 0) AS BIGINT) AS lines_deleted
FROM shop_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS k FROM order_lines GROUP BY order_id) n ON n.order_id = o.order_id
WHERE o.order_status = 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
  AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id)
"""

DELETE_CARTS_CASCADE_SQL = """
SELECT c.cart_id, c.user_id, CAST(COALESCE(n.k, 0) AS BIGINT) AS lines_deleted
FROM carts c
LEFT JOIN (SELECT cart_id, COUNT(*) AS k FROM cart_lines GROUP BY cart_id) n ON n.cart_id = c.cart_id
WHERE c.created_date < TIMESTAMP '2024-01-01 00:00:00'
"""
