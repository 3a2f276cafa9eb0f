"""Review verification, review intake and stored product ratings.

A review is verified when its author bought the product on an order whose
status is exactly Completed, Delivered or Shipped; dates, payments and
shipments do not matter.  Intake never refreshes stored ratings: that is a
separate job, :func:`refresh_product_ratings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import stored_rating
from bazaarflow.operators.lookups import rating_sums
from bazaarflow.operators.sales import purchases
from bazaarflow.sources.reader import Tables


class ReviewsRejected(Exception):
    """Raised when a review batch holds an invalid review and must be refused."""


def unverified_reviews(t: Tables, reviews: DataFrame | None = None) -> DataFrame:
    """Reviews whose author never bought the product on a purchase order.

    Repeated review rows are returned as often as they occur.
    """
    reviews = t.reviews if reviews is None else reviews
    return reviews.join(purchases(t), ["user_id", "product_id"], "left_anti").select(*reviews.columns)


UNVERIFIED_REVIEWS_SQL = """
SELECT r.* FROM reviews r
WHERE NOT EXISTS (
  SELECT 1 FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_status IN ('Completed','Delivered','Shipped')
    AND o.user_id = r.user_id AND l.product_id = r.product_id)
"""


def review_acceptance(t: Tables, reviews: DataFrame) -> DataFrame:
    """Each distinct review with ``accepted``: row rules and verified purchase.

    Exact repeats (same review_id) count once.  A review is accepted when its
    rating is 1-5, its shopper and product exist and the shopper bought it.
    """
    distinct = reviews.dropDuplicates(["review_id"])
    shoppers = t.shoppers.select("user_id").distinct().withColumn("_user", F.lit(True))
    products = t.products.select("product_id").distinct().withColumn("_product", F.lit(True))
    bought = purchases(t).withColumn("_bought", F.lit(True))
    accepted = (
        F.col("rating").between(1, 5)
        & F.col("_user").isNotNull()
        & F.col("_product").isNotNull()
        & F.col("_bought").isNotNull()
    )
    return (
        distinct.join(shoppers, "user_id", "left")
        .join(products, "product_id", "left")
        .join(bought, ["user_id", "product_id"], "left")
        .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
        .select(*reviews.columns, "accepted")
    )


def ingest_reviews(
    t: Tables, reviews: DataFrame, on_invalid: str = "quarantine"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Admit a batch of reviews.

    Returns (outcomes, accepted rows, rejected rows).  With
    ``on_invalid='raise'`` one invalid review refuses the whole batch, as the
    source's trigger does; ``'quarantine'`` keeps the valid rows.
    """
    judged = review_acceptance(t, reviews)
    accepted = judged.filter("accepted").drop("accepted")
    rejected = judged.filter(~F.col("accepted")).drop("accepted")
    if on_invalid == "raise" and not rejected.isEmpty():
        raise ReviewsRejected("the batch holds reviews that break the review rules")
    return judged.select("review_id", "accepted"), accepted, rejected


def refresh_product_ratings(t: Tables) -> DataFrame:
    """Products with the stored rating set to the mean rounded half up once.

    Unreviewed products keep their stored value, NULL or not.
    """
    sums = rating_sums(t.reviews)
    refreshed = F.when(
        F.col("rating_count") > 0, stored_rating(F.col("rating_sum"), F.col("rating_count"))
    ).otherwise(F.col("rating_avg"))
    products = t.products
    return (
        products.join(sums, "product_id", "left")
        .withColumn("rating_avg", refreshed)
        .select(*products.columns)
    )


REFRESH_PRODUCT_RATINGS_SQL = """
SELECT p.product_id, p.name, p.description, p.price, p.stock_qty,
       CASE WHEN r.n > 0 THEN CAST(((200 * r.s + r.n) // (2 * r.n)) / 100.0 AS DECIMAL(3,2)) ELSE p.rating_avg END AS rating_avg,
       p.seller_id, p.category_id
FROM products p
LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews GROUP BY product_id) r
  ON p.product_id = r.product_id
"""


INGEST_REVIEWS_SQL = """
SELECT r.review_id,
       COALESCE(r.rating BETWEEN 1 AND 5
                AND EXISTS (SELECT 1 FROM shoppers s WHERE s.user_id = r.user_id)
                AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
                AND EXISTS (SELECT 1 FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
                            WHERE o.order_status IN ('Completed','Delivered','Shipped')
                              AND o.user_id = r.user_id AND l.product_id = r.product_id),
                FALSE) AS accepted
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) r
"""
