"""Market-basket analysis over order lines.

A basket is the set of distinct products on one order.  Frequent sets and
rules come from Spark ML's parallel FP-growth, which splits each basket into
conditional baskets per item group instead of listing every pair in it; the
connected components of the bought-together graph come from iterative
min-label propagation over a sparse star graph of each basket.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage


def baskets(order_lines: DataFrame) -> DataFrame:
    """One row per order_id with ``items``: its distinct products."""
    return (
        order_lines.select("order_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def _fp_model(basket_df: DataFrame, min_support: float, min_confidence: float = 0.0):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        basket_df
    )


def frequent_product_sets(order_lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets on at least ``min_support`` of baskets, with their count."""
    model = _fp_model(cut_lineage(baskets(order_lines)), min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(
    order_lines: DataFrame, min_support: float = 0.001, min_confidence: float = 0.3
) -> DataFrame:
    """Rules A -> c among frequent sets, with support, confidence and lift."""
    model = _fp_model(cut_lineage(baskets(order_lines)), min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )


def product_co_purchase_pairs(order_lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs that at least ``min_orders`` baskets hold together.

    Products on fewer baskets can't be in such a pair and are left out before
    baskets are joined with themselves.
    """
    members = cut_lineage(order_lines.select("order_id", "product_id").dropna().distinct())
    common = members.groupBy("product_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min_orders)
    kept = members.join(common.select("product_id"), "product_id", "left_semi")
    one, other = (kept.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    return (
        one.join(other, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )


def product_copurchase_components(order_lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Each product with the smallest product id of its bought-together component.

    Every basket links its products to the basket's smallest product (a star,
    not all pairs), which keeps the same components.  Labels start as the
    product's own id; each round a product takes the smallest label among
    its neighbours, then jumps to its label's own label, which halves long
    chains, so rounds grow with the logarithm of a chain's length rather than
    with it.  Labels only ever name a smaller product of the same component,
    so once no label changes each component carries its smallest product id.
    ``max_rounds`` only guards a caller's budget: running out of it raises
    rather than returning unfinished components.
    """
    members = order_lines.select("order_id", "product_id").filter(F.col("product_id").isNotNull()).distinct()
    hubs = members.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    star = (
        members.join(hubs, "order_id")
        .filter(F.col("product_id") != F.col("hub"))
        .select(F.col("product_id").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )
    edges = cut_lineage(star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(
        members.select("product_id").distinct().withColumn("component_id", F.col("product_id"))
    )
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        rounds += 1
        offered = (
            edges.join(labels.withColumnRenamed("product_id", "b"), "b")
            .groupBy("a")
            .agg(F.min("component_id").alias("_offer"))
            .withColumnRenamed("a", "product_id")
        )
        stepped = labels.join(offered, "product_id", "left").select(
            "product_id",
            F.col("component_id").alias("_old"),
            F.least("component_id", F.coalesce("_offer", "component_id")).alias("_step"),
        )
        stepped = cut_lineage(stepped)
        label_of = stepped.select(F.col("product_id").alias("_step"), F.col("_step").alias("_jump"))
        updated = cut_lineage(
            stepped.join(label_of, "_step", "left").select(
                "product_id",
                F.least("_step", F.coalesce("_jump", "_step")).alias("component_id"),
                "_old",
            )
        )
        labels = updated.select("product_id", "component_id")
        if updated.filter(F.col("component_id") < F.col("_old")).isEmpty():
            break
    return labels


PRODUCT_CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

# Components by reachability: every product reached from each product, then
# the smallest product that reaches it.
PRODUCT_COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
e AS (SELECT DISTINCT x.product_id AS a, y.product_id AS b FROM b x JOIN b y ON x.order_id = y.order_id),
walk(p, c) AS (SELECT a, a FROM e UNION SELECT e.b, walk.c FROM walk JOIN e ON e.a = walk.p)
SELECT p AS product_id, MIN(c) AS component_id FROM walk GROUP BY p
"""
