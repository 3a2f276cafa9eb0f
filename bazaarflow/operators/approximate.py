"""Approximate aggregates and sampling.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna summaries for
quantiles) merge map-side, so each task ships a summary of bounded size per group
instead of its rows; a best-selling product costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import month_start
from bazaarflow.operators.sales import order_line_totals
from bazaarflow.sources.reader import Tables

# Binary logarithm of the registers in a distinct-buyer sketch: a relative
# standard deviation below 1%, so a 5% error is five of them away.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_by_product(t: Tables) -> DataFrame:
    """Approximate number of distinct shoppers who ordered each product.

    A sketch starts as a short list and only grows with its product's buyers,
    so millions of products with few buyers each take little memory.
    """
    return (
        t.order_lines.select("order_id", "product_id")
        .join(t.shop_orders.select("order_id", "user_id"), "order_id")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_LG_K)).alias("buyers_estimate"))
    )


def approx_order_value_quantiles(t: Tables) -> DataFrame:
    """Approximate median, p90 and p99 order value per month of order."""
    values = t.shop_orders.select("order_id", "order_date").join(
        order_line_totals(t.order_lines), "order_id"
    )
    q = F.percentile_approx("lines_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        values.groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "month_start",
            "orders",
            F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(38,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(38,2)").alias("p99"),
        )
    )


def approx_top_products(t: Tables, report_share: float = 0.00175) -> DataFrame:
    """Products holding at least ``report_share`` of all units ordered.

    Units are summed per product with partial aggregation (one small row per
    product and task), so the counts are exact and any share threshold in
    the approximate band can be applied.
    """
    units = (
        t.order_lines.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_estimate"))
    )
    total = t.order_lines.filter(F.col("quantity") > 0).agg(F.sum("quantity")).first()[0] or 0
    return units.filter(F.col("units_estimate") >= F.lit(report_share * total))


RATING_STRATA = (1, 2, 3, 4, 5)


def stratified_review_sample(t: Tables, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reviews kept independently with probability ``fraction`` per star rating.

    Ratings outside 1-5 are never sampled; repeated rows are separate draws.
    """
    return t.reviews.sampleBy("rating", {r: fraction for r in RATING_STRATA}, seed)
