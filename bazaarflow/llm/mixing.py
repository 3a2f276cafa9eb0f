"""Mixing sources to target weights by systematic sampling.

Every document of a source is due the same number of copies, that of the
source's target over its size.  Documents are lined up by size within their
source, copies due are summed along the line from one random offset, and a
document is taken once for each whole number that the sum crosses.  Lining up
by size spreads the choice over short and long documents alike, so the words
taken come close to the target in each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.llm.words import count_words
from bazaarflow.plans.identity import assign_dense_ids

#: Weights of sources in order of name, over and over.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for rows of (source, source_size).

    Targets add up to ``share`` of all sizes and follow the weights, but stop
    at ``most`` times a source's size; what is over is shared by weight among
    the others until none is above.  That is to say that a target is the
    lesser of its limit and its weight times one common level.  Sources are
    taken in order of size for a weight, so those at their limit come first,
    and the level follows from running sums.  The windows run over one row for
    each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select("source", "source_size", F.element_at(choice, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("w"))
    by_limit = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("w").over(onward))
    limit = most * F.col("source_size")
    # The first source that stays under its limit at its level sets the level for all after it.
    free = F.min(F.when(F.col("level") * F.col("w") < limit, F.struct(F.col("source_size") / F.col("w"), "level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit, F.coalesce(free["level"] * F.col("w"), limit)).alias("target"))


def take_copies(documents: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``documents``.

    ``size`` counts the words of the text.  The same rows and seed give the
    same copies, however the rows are dealt out.  A null source is a source.
    Rows that repeat are taken independently.  Texts that are null or have no
    words have size 0 and are due copies like others of their source; a
    source without any words has target 0 and gives none.
    """
    sized = documents.select("doc_id", "source", count_words("text").alias("size"))
    placed = assign_dense_ids(sized, [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")], "place", start=0)
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    targets = source_targets(sources.select("source", "source_size")).withColumnRenamed("source", "name")
    due = sources.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("name"))).select(
        "name",
        "source_size",
        "target",
        "first",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("offset"),
    )
    step = F.col("place") - F.col("first")
    copies = F.floor(F.col("offset") + (step + 1) * F.col("rate")) - F.floor(F.col("offset") + step * F.col("rate"))
    return placed.join(due, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it.

    Rows are matched by doc_id.  Those that share a doc_id share out the
    copies of all, rounded up; rows without a doc_id are taken once.
    """
    taken = take_copies(documents, seed).groupBy("doc_id").agg(F.ceil(F.avg("copies")).cast("int").alias("copies"))
    repeated = (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(taken.filter("copies > 0"), "doc_id")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
    return repeated.unionByName(documents.filter(F.col("doc_id").isNull()))
