"""The source's two scalar lookups, applied to whole tables of ids.

The source computes one product's rating or one shopper's display name per
call.  Here each lookup takes every id at once and joins, so one plan serves
millions of ids; the SQL surface also exposes them as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import twice_rounded_rating
from bazaarflow.sources.reader import Tables


def rating_sums(reviews: DataFrame) -> DataFrame:
    """Per product: rating sum and review row count (repeats included)."""
    return reviews.groupBy("product_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )


def product_average_rating(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Average rating per product, rounded to 4 places and then to 2.

    ``ids`` is a DataFrame with a ``product_id`` column; by default every
    product.  NULL for a product without reviews.
    """
    ids = t.products.select("product_id") if ids is None else ids.select("product_id")
    return ids.join(rating_sums(t.reviews), "product_id", "left").select(
        "product_id",
        F.when(
            F.col("rating_count") > 0,
            twice_rounded_rating(F.col("rating_sum"), F.col("rating_count")),
        ).alias("avg_rating"),
    )


PRODUCT_AVERAGE_RATING_SQL = """
SELECT p.product_id,
       CAST(((((20000 * r.s + r.n) // (2 * r.n)) + 50) // 100) / 100.0 AS DECIMAL(3,2)) AS avg_rating
FROM products p
LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews GROUP BY product_id) r
  ON p.product_id = r.product_id
"""


def display_name(first: str = "first_name", last: str = "last_name"):
    """'first last' with a NULL part taken as empty text."""
    return F.concat(
        F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit(""))
    )


def user_full_name(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Display name for each user id; '' for an id with no shopper row.

    ``ids`` is a DataFrame with a ``user_id`` column; by default the distinct
    shoppers that appear on orders.
    """
    if ids is None:
        ids = t.shop_orders.select("user_id").distinct()
    names = t.shoppers.select("user_id", display_name().alias("_name"))
    return ids.select("user_id").join(names, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_name"), F.lit("")).alias("full_name")
    )


USER_FULL_NAME_SQL = """
SELECT o.user_id,
       COALESCE(s.first_name, '') || ' ' || COALESCE(s.last_name, '') AS full_name
FROM (SELECT DISTINCT user_id FROM shop_orders) o
JOIN shoppers s ON o.user_id = s.user_id
UNION ALL
SELECT o.user_id, '' FROM (SELECT DISTINCT user_id FROM shop_orders) o
WHERE o.user_id NOT IN (SELECT user_id FROM shoppers)
"""
