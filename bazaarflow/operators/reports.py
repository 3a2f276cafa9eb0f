"""The marketplace's standing reports.

The first four are the source's reporting views, kept with their exact
semantics: category sales at today's list price, distinct orders per seller
country, a truncating integer mean rating per product name, and the payment
type mix.  The rest are the order-history lookup and the table-size summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import truncated_mean
from bazaarflow.plans.parts import num_parts
from bazaarflow.sources.reader import Tables


def sales_by_category(t: Tables) -> DataFrame:
    """Total sales per category name, valued at the current list price.

    Every order line counts (any status, repeats, orphan orders).  Categories
    sharing a name merge; products without a known category drop out.
    """
    products = t.products.select("product_id", "price", "category_id")
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        t.order_lines.select("product_id", "quantity")
        .join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("category_name")
        .agg(
            F.sum(F.col("quantity") * F.col("price"))
            .cast("decimal(38,2)")
            .alias("total_sales")
        )
    )


SALES_BY_CATEGORY_SQL = """
SELECT c.name AS category_name,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS total_sales
FROM order_lines l
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
GROUP BY c.name
"""


def orders_by_seller_country(t: Tables) -> DataFrame:
    """Distinct orders touching each seller country; NULL country is a row."""
    products = t.products.select("product_id", "seller_id")
    sellers = t.sellers.select("seller_id", "country")
    return (
        t.order_lines.select("order_id", "product_id")
        .join(products, "product_id")
        .join(sellers, "seller_id")
        .select("country", "order_id")
        .repartition(num_parts(t.order_lines), "order_id")
        .distinct()
        .groupBy("country")
        .agg(F.count("order_id").alias("orders_count"))
    )


ORDERS_BY_SELLER_COUNTRY_SQL = """
SELECT s.country, COUNT(DISTINCT l.order_id) AS orders_count
FROM order_lines l
JOIN products p ON l.product_id = p.product_id
JOIN sellers s ON p.seller_id = s.seller_id
GROUP BY s.country
"""


def avg_rating_by_product(t: Tables) -> DataFrame:
    """Truncated integer mean rating and review count per product name."""
    products = t.products.select("product_id", F.col("name").alias("product_name"))
    return (
        t.reviews.select("review_id", "product_id", "rating")
        .join(products, "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("rating").alias("_s"),
            F.count("rating").alias("_n"),
            F.count("review_id").alias("review_count"),
        )
        .select("product_name", truncated_mean(F.col("_s"), F.col("_n")).alias("avg_rating"), "review_count")
    )


AVG_RATING_BY_PRODUCT_SQL = """
SELECT p.name AS product_name,
       CAST(SUM(r.rating) // COUNT(r.rating) AS INTEGER) AS avg_rating,
       COUNT(r.review_id) AS review_count
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY p.name
"""


def payment_type_distribution(t: Tables) -> DataFrame:
    """Payments per exact payment type text, any status; NULL is a row."""
    return t.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payment_count"))


PAYMENT_TYPE_DISTRIBUTION_SQL = """
SELECT payment_type, COUNT(*) AS payment_count FROM payments GROUP BY payment_type
"""


def user_order_history(t: Tables, user_id: int = 1) -> DataFrame:
    """A shopper's orders with their lines, newest order first.

    An order without lines gives one row with NULL line columns.  The lines
    are first narrowed to the shopper's orders with a semi join, so only
    those lines take part in the outer joins and the sort.
    """
    orders = t.shop_orders.filter(F.col("user_id") == F.lit(user_id)).select(
        "order_id", "order_date", "order_status", "total_amount"
    )
    lines = t.order_lines.join(orders.select("order_id"), "order_id", "left_semi")
    products = t.products.select("product_id", F.col("name").alias("product_name"))
    return (
        orders.join(lines, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "order_date",
            "order_status",
            "total_amount",
            "product_id",
            "product_name",
            "unit_price",
            "quantity",
        )
        .orderBy(F.col("order_date").desc(), F.col("order_id").asc())
    )


USER_ORDER_HISTORY_SQL = """
SELECT o.order_id, o.order_date, o.order_status, o.total_amount,
       l.product_id, p.name AS product_name, l.unit_price, l.quantity
FROM shop_orders o
LEFT JOIN order_lines l ON o.order_id = l.order_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE o.user_id = 1
"""


def table_counts(t: Tables) -> DataFrame:
    """Row counts of five tables in one row; every stored row counts.

    Each table is counted on its own (a partial count per file split), and
    the five one-row results are folded into one row.
    """
    parts = [
        ("users_count", t.shoppers),
        ("products_count", t.products),
        ("orders_count", t.shop_orders),
        ("order_items_count", t.order_lines),
        ("review_count", t.reviews),
    ]
    counts = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.agg(
        *[F.max(F.when(F.col("k") == name, F.col("n"))).alias(name) for name, _ in parts]
    )


TABLE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM shoppers) AS users_count,
       (SELECT COUNT(*) FROM products) AS products_count,
       (SELECT COUNT(*) FROM shop_orders) AS orders_count,
       (SELECT COUNT(*) FROM order_lines) AS order_items_count,
       (SELECT COUNT(*) FROM reviews) AS review_count
"""
