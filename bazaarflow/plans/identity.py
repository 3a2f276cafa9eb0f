"""Gap-free keys, running sums and previous rows without a one-task window.

A global ``row_number()`` over an ordering moves every row into one task, and
``monotonically_increasing_id`` alone depends on partitioning.  Both helpers
here range-partition the rows on the ordering (so a very large group, such as
a best-selling product, is split over many chunks), materialise that layout
once in the checkpoint folder, and combine per-chunk results with offsets
computed over a table that has one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

_CHUNK = "_chunk"
_POS = "_pos"


#: Bytes of stored input for each chunk, where that gives more chunks than the session's shuffle partitions.
CHUNK_BYTES = 256 << 20
#: Sizes from here on stand for "unknown", as for rows made in memory.
_UNKNOWN_SIZE = 1 << 60


def input_bytes(df: DataFrame) -> int:
    """Stored size of what ``df`` reads, as far as it is known."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _num_chunks(df: DataFrame, num_chunks: int | None) -> int:
    """How many chunks to cut ``df`` into: as many as its input's size asks for,
    and at least the session's number of shuffle partitions."""
    if num_chunks:
        return num_chunks
    return max(input_bytes(df) // CHUNK_BYTES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_dense_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    start: int = 1,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``.

    Rows tied on the ordering take consecutive ids in an unspecified order.
    The ids do not depend on how the input is partitioned.
    """
    n = _num_chunks(df, num_chunks)
    staged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_CHUNK, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_CHUNK).cast("long"), 33))
    )
    staged = cut_lineage(staged)
    counts = staged.groupBy(_CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk: a proven bound, so broadcasting it is safe.
    offsets = counts.select(
        _CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        staged.join(F.broadcast(offsets), _CHUNK)
        .withColumn(id_col, F.lit(start).cast("long") + F.col("_offset") + F.col(_POS))
        .drop(_CHUNK, _POS, "_offset")
    )


def chunk_by_range(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    num_chunks: int | None = None,
) -> DataFrame:
    """Range-partition ``df`` on (group_by, order_by) and tag each row with
    its chunk.  Range bounds are sampled, so materialise the result (see
    :func:`cut_lineage`) before reading it more than once."""
    n = _num_chunks(df, num_chunks)
    return df.repartitionByRange(n, *group_by, *order_by).withColumn(_CHUNK, F.spark_partition_id())


def running_sum_in_chunks(
    staged: DataFrame,
    group_by: list[str],
    order_by: list[str],
    value: str,
    out_col: str,
) -> DataFrame:
    """Running sum of ``value`` per group over rows tagged by
    :func:`chunk_by_range` and materialised.  Rows may have been filtered out
    since: chunks stay ordered, so sums of the remaining rows are still right.
    """
    within = (
        Window.partitionBy(*group_by, _CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.withColumn("_local", F.sum(value).over(within))
    totals = staged.groupBy(*group_by, _CHUNK).agg(F.sum(value).alias("_total"))
    before = (
        Window.partitionBy(*group_by)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_by,
        _CHUNK,
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        local.join(offsets, [*group_by, _CHUNK])
        .withColumn(out_col, F.col("_local") + F.col("_offset"))
        .drop(_CHUNK, "_local", "_offset")
    )


def running_sum_by_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    value: str,
    out_col: str,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = running sum of ``value`` within each group, in order.

    The running sum includes the current row.  Groups may be arbitrarily
    large: each is cut into ordered chunks by range partitioning, chunks are
    summed in parallel, and each chunk adds the total of the chunks before it.
    """
    staged = cut_lineage(chunk_by_range(df, group_by, order_by, num_chunks))
    return running_sum_in_chunks(staged, group_by, order_by, value, out_col)


def previous_in_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    value: str,
    out_col: str,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = ``value`` of the previous row of the same group.

    ``order_by`` must order a group's rows totally.  The first row of a
    group gets NULL.  As with :func:`running_sum_by_group`, a group may be
    arbitrarily large: it is cut into ordered chunks, each row looks back
    within its chunk, and the first row of a chunk takes the last value of
    the group's previous chunk from a table with one row per group and chunk.
    """
    staged = cut_lineage(chunk_by_range(df, group_by, order_by, num_chunks))
    within = Window.partitionBy(*group_by, _CHUNK).orderBy(*order_by)
    local = staged.withColumn("_prev", F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    lasts = staged.groupBy(*group_by, _CHUNK).agg(
        F.max(F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_v"))).alias("_last")
    )
    chunks = Window.partitionBy(*group_by).orderBy(_CHUNK)
    carry = lasts.select(*group_by, _CHUNK, F.lag(F.col("_last._v")).over(chunks).alias("_carry"))
    return (
        local.join(carry, [*group_by, _CHUNK])
        .withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
        .drop(_CHUNK, "_prev", "_first", "_carry")
    )
