"""Corpus-wide totals of keys, brought back to the texts that asked for them.

Models that grow with the corpus fit neither one task nor a broadcast.  Texts
are therefore dealt out in blocks of bounded size.  Each block sends its
distinct 64-bit keys, sorted and cut into ranges; each range adds up what all
blocks sent and answers in the order asked; and each block, which can work out
its keys again, reads the answers against them.  A key costs a few bytes each
way, once for each block that has it, however frequent it is.

Each block sends a message to each range, and both grow with the corpus.  From
``MOST_RANGES`` blocks on, messages would get short and too many.  Keys then
travel as rows of their own, whose number grows in proportion to the corpus,
and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

#: UTF-8 bytes of text in a block, about.
BLOCK_BYTES = 12 << 20
#: Blocks up to which each has a range of keys, so that a message has some hundred keys at least.
MOST_RANGES = 4_096

ASKED = "range int, block int, keys binary, counts binary"
ANSWERED = "range int, block int, totals binary, distinct long, total long"


def in_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES, most_ranges: int = MOST_RANGES) -> tuple[DataFrame, int]:
    """``texts`` with a column ``block``, dealt out by it, and the number of
    ranges of keys: one for each block, or a single one where keys travel as rows.

    Blocks go by a hash of the whole row, so neither copies nor rows without
    an id pile up in one, but for rows that repeat in all columns.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64(*texts.columns), F.lit(blocks)).cast("int")
    return texts.withColumn("block", block).repartition("block"), blocks if blocks <= most_ranges else 1


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in the least width that holds them; ``_unpacked`` finds it by the length."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}") if n else np.empty(0, np.uint8)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins among sorted ``keys``, and their end."""
    firsts = (np.arange(1, ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, firsts), [len(keys)])).astype(np.int64)


def ask(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """Rows of ``ASKED`` for a block's sorted, distinct ``keys``."""
    cuts = _cuts(keys, ranges)
    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    return pa.table(
        {
            "range": pa.array([i for i, _, _ in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "counts": pa.array([_packed(counts[a:b]) for _, a, b in parts], pa.binary()),
        }
    )


def add_up(asked: DataFrame, ranges: int, counted: int | None = None) -> DataFrame:
    """Rows of ``ANSWERED`` for rows of ``ASKED``.

    Over all rows, ``distinct`` adds up to the number of distinct keys with a
    total above 0, and ``total`` to the sum of their totals.  With ``counted``,
    only keys whose lowest bit has that value take part in these two.  An answer
    is twice the total, plus 1 for the one block that is told first of a key.
    """
    return _add_up_rows(asked, counted) if ranges == 1 else _add_up_ranges(asked, counted)


def _add_up_rows(asked: DataFrame, counted: int | None) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(batch[c].to_pylist() for c in ("block", "keys", "counts"))):
                key = np.frombuffer(keys, np.int64)
                count = _unpacked(counts, len(key)).astype(np.int64)
                yield pa.record_batch({"block": np.full(len(key), block, np.int32), "key": key, "count": count})

    def pack(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["key"].to_numpy().view(np.uint64))
        return pa.table(
            {
                "range": pa.array([0], pa.int32()),
                "block": rows["block"][:1],
                "totals": pa.array([_packed(rows["told"].to_numpy()[order])], pa.binary()),
                "distinct": [int(rows["distinct"].to_numpy().sum())],
                "total": [int(rows["told_total"].to_numpy().sum())],
            }
        )

    rows = cut_lineage(asked).mapInArrow(unpack, "block int, key long, count long")
    totals = rows.groupBy("key").agg(F.sum("count").alias("sum"), F.min("block").alias("first"))
    first = F.col("first") == F.col("block")
    takes_part = first & (F.col("sum") > 0) & (F.lit(True) if counted is None else F.col("key").bitwiseAND(F.lit(1)) == counted)
    told = rows.join(totals, "key").select(
        "block",
        "key",
        (2 * F.col("sum") + first.cast("long")).alias("told"),
        takes_part.cast("long").alias("distinct"),
        F.when(takes_part, F.col("sum")).otherwise(0).alias("told_total"),
    )
    return told.groupBy("block").applyInArrow(pack, ANSWERED)


def _add_up_ranges(asked: DataFrame, counted: int | None) -> DataFrame:

    def run(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in rows["keys"].to_pylist()]
        counts = [_unpacked(x, len(k)).astype(np.int64) for x, k in zip(rows["counts"].to_pylist(), keys)]
        every, begins, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts), len(every)).astype(np.int64)
        told = totals if counted is None else totals[every & np.uint64(1) == counted]
        ends = np.cumsum([len(k) for k in keys])
        told_once = 2 * totals[at] + (begins[at] == np.arange(len(at)))
        first = np.arange(len(keys)) == 0
        return pa.table(
            {
                "range": rows["range"],
                "block": rows["block"],
                "totals": pa.array([_packed(x) for x in np.split(told_once, ends[:-1])], pa.binary()),
                "distinct": pa.array(np.where(first, (told > 0).sum(), 0)),
                "total": pa.array(np.where(first, told.sum(), 0)),
            }
        )

    return asked.groupBy("range").applyInArrow(run, ANSWERED)


def answers(keys: np.ndarray, answered: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """For a block's sorted, distinct ``keys``, in their order: the totals, and
    whether this block is the first of those with the key."""
    cuts, out = _cuts(keys, ranges), np.zeros(len(keys), np.int64)
    for i, totals in zip(answered["range"].to_pylist(), answered["totals"].to_pylist()):
        out[cuts[i] : cuts[i + 1]] = _unpacked(totals, int(cuts[i + 1] - cuts[i]))
    return out >> 1, out & 1 == 1
