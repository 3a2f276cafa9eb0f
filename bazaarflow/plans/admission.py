"""Acceptance that depends on order, without taking claimants one at a time.

Rows inserted one after another, or batches applied day by day, compete for
values that only one of them may hold: a key, an email.  Whoever is refused
holds nothing, so a later claimant may still get the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage


def admit_in_order(claims: DataFrame) -> DataFrame:
    """(claimant, blocked_by) for ``claims`` of (claimant, value).

    Claimants are taken in ascending order.  One is admitted, with a NULL
    ``blocked_by``, unless an earlier admitted one holds a value that it claims;
    then ``blocked_by`` is such a value.

    All claimants that come first at each of their values are admitted at once,
    and all that share a value with them refused.  The rest is settled in the
    next round, so the number of rounds is that of claimants that wait for each
    other in a row, not that of claimants.
    """
    kind = claims.schema["value"].dataType
    undecided, decided = claims.distinct(), []
    while True:
        firsts = undecided.groupBy("value").agg(F.min("claimant").alias("first"))
        claimed = undecided.join(firsts, "value")
        leading = claimed.groupBy("claimant").agg(F.bool_and(F.col("claimant") == F.col("first")).alias("admitted"))
        claimed = cut_lineage(claimed.join(leading, "claimant").select("claimant", "value", "admitted"))
        decided.append(claimed.filter("admitted").select("claimant", F.lit(None).cast(kind).alias("blocked_by")).distinct())
        held = claimed.filter("admitted").select("value", F.col("value").alias("held"))
        others = claimed.filter("not admitted").select("claimant", "value").join(held, "value", "left")
        refused = others.groupBy("claimant").agg(F.min("held").alias("blocked_by"))
        others = cut_lineage(others.join(refused, "claimant").select("claimant", "value", "blocked_by"))
        decided.append(others.filter(F.col("blocked_by").isNotNull()).select("claimant", "blocked_by").distinct())
        undecided = others.filter(F.col("blocked_by").isNull()).select("claimant", "value")
        if undecided.isEmpty():
            return reduce(DataFrame.unionByName, decided)
