"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else.  That is a question about neighbours in the sorted list of all
suffixes, which would take ``length`` times the corpus to sort.  Only suffixes
that can have a partner are sorted:

1. Of the half-length strings in each suffix's first ``length`` bytes, the one
   with the least hash is its anchor.  Equal strings have equal anchors, and
   neighbouring suffixes mostly share theirs, which makes them a stretch.
2. Totals over the corpus tell which anchors and which whole stretches occur
   elsewhere.  A stretch whose anchor is unique has no repeated string; one
   that occurs again as a whole is repeated throughout.
3. What is left are stretches that share an anchor but differ somewhere, as at
   the ends of a copied passage.  Their suffixes are range-partitioned by
   sampled splitters on their leading bytes, sorted, and compared with their
   neighbours.  A digest stands for the bytes after the leading ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaarflow.llm import tallies

#: UTF-8 bytes of text in a block, about; a task needs many times as much while it hashes them.
BLOCK_BYTES = 8 << 20
#: Bytes hashed at once; a longer document is hashed alone.
SLICE_BYTES = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_EVEN = np.uint64(0xFFFFFFFFFFFFFFFE)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hasher:
    """Hashes of any strings in a slice of text, from running sums of its bytes."""

    up, down = _powers(_BASE, 0), _powers(_BASE, 0)

    def __init__(self, data: np.ndarray):
        if len(Hasher.up) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            Hasher.up, Hasher.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.down[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.up[starts])

    def of_each(self, length: int) -> np.ndarray:
        """Hashes of all strings of a length, by their start."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.up[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by the first one's place."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


class Block:
    """The texts of a block in one array, and their stretches.

    Rows are put in an order of their own.  A block is read several times, each
    time in whatever order its rows arrive from other executors, and places
    found in one reading have to be the same in the next.
    """

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [x or b"" for x in self.rows["text"].cast(pa.binary()).to_pylist()]
        self.length, self.data = length, np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(x) for x in texts])
        self.begins = np.concatenate(([0], self.ends[:-1]))
        found = [self._stretches(a, b) for a, b in self._slices()]
        self.first, self.count, self.anchor, self.whole, anchors = (
            np.concatenate([x[i] for x in found] or [np.empty(0, np.int64)]) for i in range(5)
        )
        self.keys, at = np.unique(np.concatenate((anchors, self.whole)).astype(np.uint64), return_inverse=True)
        self.counts = np.bincount(at, minlength=len(self.keys))

    def _slices(self) -> Iterator[tuple[int, int]]:
        """Ranges of texts that are hashed together."""
        a = 0
        while a < len(self.ends):
            b = max(a + 1, int(np.searchsorted(self.ends, self.begins[a] + SLICE_BYTES, "right")))
            if self.ends[b - 1] - self.begins[a] >= self.length:
                yield a, b
            a = b

    def _stretches(self, a: int, b: int) -> tuple[np.ndarray, ...]:
        """First suffix, number of suffixes, anchor and hash of each stretch in
        texts ``a`` to ``b``; and the anchors, once for each place."""
        offset, length, half = self.begins[a], self.length, self.length // 2
        hasher = Hasher(self.data[offset : self.ends[b - 1]])
        halves, width = hasher.of_each(half) & _EVEN, length - half + 1
        least = _least(halves, width)
        # Suffixes with ``length`` bytes before their text ends.
        inside = np.zeros(len(least) + 1, np.int8)
        long = self.ends[a:b] - self.begins[a:b] >= length
        np.add.at(inside, self.begins[a:b][long] - offset, 1)
        np.add.at(inside, self.ends[a:b][long] - offset - length + 1, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        # A half is an anchor where it is the least of some suffix: where the largest of the least ones around it is its own.
        shut = np.where(inside, ~least, np.iinfo(np.uint64).max)
        around = np.full(len(halves) + width - 1, np.iinfo(np.uint64).max, np.uint64)
        around[width - 1 : width - 1 + len(shut)] = shut
        anchors = halves[_least(around, width) == ~halves]
        places = np.flatnonzero(inside)
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (least[places[1:]] != least[places[:-1]])
        first, at = places[new], np.flatnonzero(new)
        count = np.diff(np.concatenate((at, [len(places)])))
        whole = hasher.of(first, first + count - 1 + length) ^ (count.astype(np.uint64) << np.uint64(1))
        return first + offset, count, least[first], whole | np.uint64(1), anchors

    def told(self, answered: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each stretch: whether it is repeated as a whole, whether its
        suffixes are to be sorted, and whether they need the outcome."""
        totals, first = tallies.answers(self.keys, answered, ranges)
        at = np.searchsorted(self.keys, self.whole)
        repeated = totals[at] > 1
        differ = totals[np.searchsorted(self.keys, self.anchor)] > totals[at]
        speaks = np.zeros(len(at), bool)
        speaks[np.unique(at, return_index=True)[1]] = True
        return repeated, differ & (~repeated | (first[at] & speaks)), differ & ~repeated

    def removed_runs(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings that overlap or touch within a text, joined: each run's text, begin and end."""
        order = np.argsort(begins, kind="stable")
        begins, reach = begins[order], np.maximum.accumulate(ends[order])
        of = np.searchsorted(self.ends, begins, "right")
        new = np.ones(len(begins), bool)
        new[1:] = (begins[1:] > reach[:-1]) | (of[1:] != of[:-1])
        return of[new], begins[new], reach[np.append(new[1:], True)[: len(new)]]

    def suffixes(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all suffixes of the chosen stretches."""
        count = self.count[chosen]
        return np.repeat(self.first[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())

    def sort_keys(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first eight bytes of suffixes, in an order that longs keep, and a digest of the rest."""
        digests = np.empty(len(starts), np.uint64)
        for a, b in self._slices():
            i, j = np.searchsorted(starts, (self.begins[a], self.ends[b - 1]))
            if i < j:
                hasher, at = Hasher(self.data[self.begins[a] : self.ends[b - 1]]), starts[i:j] - self.begins[a]
                digests[i:j] = hasher.of(at, at + self.length)
        lead = np.zeros(len(starts), np.uint64)
        for k in range(8):
            lead = (lead << np.uint64(8)) | self.data[starts + k]
        return (lead ^ np.uint64(1 << 63)).view(np.int64), digests.view(np.int64)


def _repeated_suffixes(sorted_rows: DataFrame) -> DataFrame:
    """(block, starts) of suffixes that equal a neighbour and need to know it."""

    def packed(rows: pa.Table, same: np.ndarray) -> Iterator[pa.RecordBatch]:
        chosen = same & rows["asks"].to_numpy()
        block, start = rows["block"].to_numpy()[chosen], rows["start"].to_numpy()[chosen]
        by = np.argsort(block, kind="stable")
        blocks, at = np.unique(block[by], return_index=True)
        starts = [x.astype(np.int32).tobytes() for x in np.split(start[by], at[1:])] if len(blocks) else []
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(starts, pa.binary())], ["block", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, kept_same = None, False  # the last row waits for its next neighbour
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            lead, digest = rows["lead"].to_numpy(), rows["digest"].to_numpy()
            pairs = (lead[1:] == lead[:-1]) & (digest[1:] == digest[:-1])
            same = np.concatenate(([kept_same], pairs)) | np.concatenate((pairs, [False]))
            yield from packed(rows.slice(0, len(same) - 1), same[:-1])
            kept, kept_same = rows.slice(len(same) - 1).to_batches()[0], bool(same[-1])
        if kept is not None:
            yield from packed(pa.Table.from_batches([kept]), np.array([kept_same]))

    return sorted_rows.mapInArrow(run, "block int, starts binary")


def remove_repeated_text(documents: DataFrame, length: int = 200) -> DataFrame:
    """What stays of every row's text without passages of ``length`` UTF-8 bytes
    or more that occur more than once.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    remaining bytes in a row; a cut may part a character).  Strings are
    compared as they are in the input, within and between texts but never
    across two; all copies go, and those that overlap count.

    A null text counts as empty, and texts shorter than ``length`` stay whole.
    Rows that repeat are copies of each other.  Other columns are ignored.
    """
    texts, ranges = tallies.in_blocks(documents.select("doc_id", "text"), BLOCK_BYTES)

    def ask(rows: pa.Table) -> pa.Table:
        block = Block(rows, length)
        return tallies.ask(rows["block"][0].as_py(), block.keys, block.counts, ranges)

    def send(rows: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block(rows, length)
        _, sorts, asks = block.told(answered, ranges)
        starts = block.suffixes(sorts)
        lead, digest = block.sort_keys(starts)
        number = np.full(len(starts), rows["block"][0].as_py() if len(rows) else 0, np.int32)
        return pa.table({"lead": lead, "digest": digest, "block": number, "start": starts.astype(np.int32), "asks": np.repeat(asks[sorts], block.count[sorts])})

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows, length)
        repeated, _, _ = block.told(found.filter(found["totals"].is_valid()), ranges)
        single = np.concatenate([np.frombuffer(x, np.int32) for x in found["starts"].drop_null().to_pylist()] or [np.empty(0, np.int32)])
        of, begins, ends = block.removed_runs(
            np.concatenate((block.first[repeated], single)), np.concatenate(((block.first + block.count - 1)[repeated], single)) + length
        )
        n, kept = len(block.ends), block.rows["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        for text, runs in groupby(zip(of.tolist(), begins.tolist(), ends.tolist()), itemgetter(0)):
            at, parts = int(block.begins[text]), []
            for _, begin, end in runs:
                parts.append(block.data[at:begin].tobytes())
                at = end
            kept[text] = b"".join([*parts, block.data[at : block.ends[text]].tobytes()])
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": (block.ends - block.begins).astype(np.int64),
                "n_removed": np.bincount(of, ends - begins, n).astype(np.int64),
                "n_spans": np.bincount(of, minlength=n),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    by_block = texts.groupBy("block")
    answered = tallies.add_up(by_block.applyInArrow(ask, tallies.ASKED), ranges).select("range", "block", "totals").repartition("block")
    suffixes = by_block.cogroup(answered.groupBy("block")).applyInArrow(send, "lead long, digest long, block int, start int, asks boolean")
    ordered = suffixes.repartitionByRange("lead", "digest").sortWithinPartitions("lead", "digest")
    found = answered.unionByName(_repeated_suffixes(ordered), allowMissingColumns=True)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
