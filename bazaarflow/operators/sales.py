"""Shared building blocks over orders and their lines.

Every sales report starts from the same relation: order lines whose order and
product exist, dated by the order and valued at the sale price.  Defining it
once keeps the reports consistent with the warehouse's sales fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import is_purchase_status, line_amount
from bazaarflow.sources.reader import Tables


def sales_rows(t: Tables) -> DataFrame:
    """Order lines joined to their order and product; repeats kept.

    Columns: order_id, product_id, unit_price, quantity, user_id, order_date,
    seller_id, category_id, amount (= quantity x unit_price, decimal(21,2)).
    """
    orders = t.shop_orders.select("order_id", "user_id", "order_date")
    products = t.products.select("product_id", "seller_id", "category_id")
    return (
        t.order_lines.join(orders, "order_id")
        .join(products, "product_id")
        .withColumn("amount", line_amount(F.col("unit_price"), F.col("quantity")))
    )


def order_line_totals(order_lines: DataFrame) -> DataFrame:
    """Sum of unit price x quantity per order_id over all its line rows."""
    return order_lines.groupBy("order_id").agg(
        F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("lines_total")
    )


def purchase_orders(t: Tables) -> DataFrame:
    """Orders whose status is exactly Completed, Shipped or Delivered."""
    return t.shop_orders.filter(is_purchase_status(F.col("order_status")))


def purchases(t: Tables) -> DataFrame:
    """Distinct (user_id, product_id) pairs bought on a purchase order."""
    orders = purchase_orders(t).select("order_id", "user_id")
    return (
        t.order_lines.select("order_id", "product_id")
        .join(orders, "order_id")
        .select("user_id", "product_id")
        .distinct()
    )


def purchase_amounts(t: Tables) -> DataFrame:
    """Purchase orders with amount = sum of their lines (0 without lines)."""
    totals = order_line_totals(t.order_lines)
    return (
        purchase_orders(t)
        .select("order_id", "user_id", "order_date")
        .join(totals, "order_id", "left")
        .withColumn("amount", F.coalesce(F.col("lines_total"), F.lit(0)))
        .drop("lines_total")
    )
