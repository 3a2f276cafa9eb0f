"""Ranks over a whole table without a single-partition window.

``rank() OVER (ORDER BY v)`` with no partition moves every row into one task.
Here the table is reduced to a histogram of distinct values (partial
aggregation), the histogram gets a chunked running count, and each row looks
up its value's rank with an equi-join.  Several rankings of the same table
share one stacked histogram, so they cost one running count, not one each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.identity import running_sum_by_group
from bazaarflow.plans.storage import cut_lineage

# Ordering keys of all rankings are compared as one decimal type; it holds
# any integer count or day number and any two-place money amount exactly.
_KEY_TYPE = "decimal(38,2)"


def rank_within_all(
    df: DataFrame,
    rankings: Mapping[str, tuple[str, bool]],
    total_col: str = "_n",
) -> DataFrame:
    """Add one rank column per entry of ``rankings``, plus ``total_col``.

    ``rankings`` maps an output column to ``(value column, descending)``.
    Each rank is 1 + the number of rows ordered strictly before the row on
    that value (with ``descending``, rows with a larger value come first), so
    equal values share a rank.  ``total_col`` is the number of rows.  Value
    columns must be numeric with at most two decimal places, and ``df`` should
    be materialised by the caller, as it is read once per ranking.
    """
    stacked = None
    for out_col, (value, descending) in rankings.items():
        key = F.col(value).cast(_KEY_TYPE)
        part = df.select(F.lit(out_col).alias("_rank"), (-key if descending else key).alias("_key"))
        stacked = part if stacked is None else stacked.unionByName(part)
    hist = cut_lineage(stacked.groupBy("_rank", "_key").agg(F.count(F.lit(1)).alias("_cnt")))
    first = next(iter(rankings))
    total = hist.filter(F.col("_rank") == first).agg(F.sum("_cnt")).first()[0] or 0
    ranks = cut_lineage(
        running_sum_by_group(hist, ["_rank"], ["_key"], "_cnt", "_cum").select(
            "_rank", "_key", (F.col("_cum") - F.col("_cnt") + 1).alias("_pos")
        )
    )
    out = df
    for out_col, (value, descending) in rankings.items():
        key = F.col(value).cast(_KEY_TYPE)
        lookup = ranks.filter(F.col("_rank") == out_col).select(
            F.col("_key").alias(f"{out_col}_key"), F.col("_pos").alias(out_col)
        )
        out = out.withColumn(f"{out_col}_key", -key if descending else key).join(
            lookup, f"{out_col}_key"
        ).drop(f"{out_col}_key")
    if total_col not in df.columns:
        out = out.withColumn(total_col, F.lit(total).cast("long"))
    return out
