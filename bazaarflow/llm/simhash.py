"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits wide: a bit is set if it is set in more than half of
the hashes of the text's word shingles.  Texts that share most shingles get
fingerprints that differ in few bits.

Fingerprints within the distance are found by a self-join of binary tries.
Of ``distance + 2`` blocks of bits, any linked pair agrees on two at least, so
each fingerprint enters one trie per pair of blocks, with those blocks' bits
on top.  Below them, pairs of nodes are walked down together, counting the
bits in which their paths differ, and dropped once they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.components import connected_components
from bazaarflow.plans.storage import cut_lineage

BITS = 64
HASH_SEED = 42
#: Fingerprints in one trie up to which one task joins it; see ``_links_of_crowded_tries``.
TRIE_ROWS = 200_000
#: Node pairs that one step of a walk holds at once.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, len(starts), 1 << 15):
        spans = zip(starts[at : at + (1 << 15)].tolist(), ends[at : at + (1 << 15)].tolist())
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def add_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) per row; fp holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            fps = np.fromiter((fingerprint(x.as_py() or b"", shingle_words) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def _orders_of_bits(distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each pair of blocks, its bits' number and the blocks (shift, width) in trie order."""
    cuts = [round(BITS * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [(BITS - hi, hi - lo) for lo, hi in zip(cuts, cuts[1:])]
    return [
        (blocks[i][1] + blocks[j][1], [blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))])
        for i, j in combinations(range(len(blocks)), 2)
    ]


def _reorder(fps: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(fps)
    for shift, width in blocks:
        out = (out << np.uint64(width)) | ((fps >> np.uint64(shift)) & np.uint64((1 << width) - 1))
    return out


def _trie_pairs(fps: np.ndarray, top: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted, distinct ``fps`` that agree in the ``top``
    first bits and differ in ``distance`` bits at most.

    A node is a range of ``fps`` with a common prefix.  Pairs of small nodes
    are compared fingerprint by fingerprint.
    """
    edge = np.flatnonzero(np.diff(fps >> np.uint64(BITS - top))) + 1
    lo, hi = np.concatenate(([0], edge)), np.concatenate((edge, [len(fps)]))
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    waiting = [(top, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        size = (a_hi - a_lo) * (b_hi - b_lo)
        small = (size <= 64) | (depth == BITS)
        if small.any():
            a0, n, m = a_lo[small], size[small], (b_hi - b_lo)[small]
            pair = np.repeat(np.arange(len(n)), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            a, b = a0[pair] + k // m[pair], b_lo[small][pair] + k % m[pair]
            near = (a < b) & (np.bitwise_count(fps[a] ^ fps[b]) <= distance)
            yield a[near], b[near]
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(BITS - 1 - depth)

        def ones_from(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            first = ((fps[lo] >> bit) | np.uint64(1)) << bit
            return np.clip(np.searchsorted(fps, first), lo, hi)

        a_lo, a_hi, b_lo, b_hi, differ = pairs
        a_mid, b_mid = ones_from(a_lo, a_hi), ones_from(b_lo, b_hi)
        other = a_lo != b_lo
        children = np.concatenate(
            [
                np.stack([a_lo, a_mid, b_lo, b_mid, differ]),
                np.stack([a_mid, a_hi, b_mid, b_hi, differ]),
                np.stack([a_lo, a_mid, b_mid, b_hi, differ + 1]),
                np.stack([a_mid, a_hi, b_lo, b_mid, differ + 1])[:, other],
            ],
            axis=1,
        )
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        waiting.append((depth + 1, children[:, alive]))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked items one label, the smallest index reached, in place."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links_in_tries(entries: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that tie together what is near in each trie, one fewer
    than its members at most.  ``entries`` is sorted by trie; a trie is joined
    once the next one begins, so a task holds little more than its largest."""
    orders = _orders_of_bits(distance)

    def links(fps: np.ndarray, order: int) -> pa.RecordBatch:
        top, blocks = orders[order]
        moved = _reorder(fps, blocks)
        by = np.argsort(moved)
        fps, moved, labels = fps[by], moved[by], np.arange(len(fps))
        for a, b in _trie_pairs(moved, top, distance):
            _join_labels(labels, a, b)
        tied = np.flatnonzero(labels != np.arange(len(fps)))
        return pa.RecordBatch.from_arrays(
            [pa.array(fps[tied].view(np.int64)), pa.array(fps[labels[tied]].view(np.int64))], ["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_trie, kept_fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            trie = np.concatenate([kept_trie, batch.column("trie").to_numpy()])
            fp = np.concatenate([kept_fp, batch.column("fp").to_numpy().view(np.uint64)])
            whole = np.searchsorted(trie, trie[-1]) if len(trie) else 0
            for order in np.unique(trie[:whole] % len(orders)):
                yield links(fp[:whole][trie[:whole] % len(orders) == order], order)
            kept_trie, kept_fp = trie[whole:], fp[whole:]
        if len(kept_trie):
            yield links(kept_fp, kept_trie[0] % len(orders))

    return entries.mapInArrow(run, "a long, b long")


def _links_of_crowded_tries(fps: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints of which very many are alike.

    Walking such a trie takes time that grows with the square of its rows.
    Instead, every fingerprint is keyed by all values within half of the
    distance: two are within the distance if and only if they share such a
    value, and each takes the same number of rows however many are alike.
    """
    def values(reach: int) -> DataFrame:
        masks = [sum(1 << i for i in flips) for k in range(reach + 1) for flips in combinations(range(BITS), k)]
        signed = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks])
        return fps.select("fp", F.explode(signed).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))

    hubs = values(distance // 2).groupBy("value").agg(F.min("fp").alias("b"))
    return values(distance - distance // 2).join(hubs, "value").select(F.col("fp").alias("a"), "b").filter("a != b")


def near_fingerprints(fps: DataFrame, distance: int, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """(node, component) of distinct fingerprints linked at ``distance`` bits or fewer."""
    orders = _orders_of_bits(distance)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            for k, (top, blocks) in enumerate(orders):
                trie = (_reorder(fp, blocks) >> np.uint64(BITS - top)).astype(np.int64) * len(orders) + k
                yield pa.RecordBatch.from_arrays([pa.array(trie), batch.column("fp")], ["trie", "fp"])

    entries = fps.select("fp").mapInArrow(enter, "trie long, fp long")
    crowded = cut_lineage(entries.groupBy("trie").count().filter(F.col("count") > trie_rows).select("trie"))
    if crowded.isEmpty():
        links = _links_in_tries(entries.repartition("trie").sortWithinPartitions("trie"), distance)
    else:
        usual = entries.join(crowded, "trie", "left_anti")
        alike = entries.join(crowded, "trie", "left_semi").select("fp").distinct()
        links = _links_in_tries(usual.repartition("trie").sortWithinPartitions("trie"), distance).unionByName(
            _links_of_crowded_tries(alike, distance)
        )
    return connected_components(links, "a", "b")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; shingles are ``shingle_words`` words in a row, or the whole
    text if it has fewer.  Documents are linked if their fingerprints differ
    in ``distance`` bits at most; component_id is the smallest doc_id that
    links lead to.

    Null and empty texts have fingerprint zero and are linked like others.
    Repeated rows each get a row.  Rows without a doc_id take part and get
    their group's id, null if no member has one.  Columns other than doc_id
    and text are ignored; an empty table gives an empty result.
    """
    marked = cut_lineage(add_fingerprints(documents, shingle_words))
    linked = near_fingerprints(marked.select("fp").distinct(), distance)
    rooted = cut_lineage(
        marked.join(linked.select(F.col("node").alias("fp"), "component"), "fp", "left").select(
            "doc_id", "fp", F.coalesce("component", "fp").alias("root")
        )
    )
    firsts = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(firsts, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one document left of each group of near duplicates,
    that of the smallest doc_id.

    Of rows that repeat both doc_id and text one stays.  A doc_id that comes
    with several texts stays whole if one of them is the first of its group.
    Rows without a doc_id can't be told apart and all stay.
    """
    groups = simhash_groups(documents, shingle_words, distance)
    firsts = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (
        documents.join(firsts, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .unionByName(documents.filter(F.col("doc_id").isNull()))
    )
