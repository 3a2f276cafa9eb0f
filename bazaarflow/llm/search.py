"""Ranked lexical search: the documents that match each of a set of texts best.

Every item's terms get a bit each.  The documents of a batch are then grouped by
their mask, the bits of the item's terms that they hold.  A mask has a highest
score that any of its documents can reach; masks are evaluated from the highest
down, until none that is left can still enter the item's best documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_IN_TERMS = [i for i in range(256) if i >= 128 or chr(i).isalnum()]
#: Lower-cases A-Z and turns what parts terms into blanks, in UTF-8 bytes.
FOLD = bytes(ord(chr(i).lower()) if i < 128 and i in _IN_TERMS else i if i in _IN_TERMS else 32 for i in range(256))

#: UTF-8 bytes of items that are searched for in one pass over the documents.
ITEM_BYTES = 16 << 20

COUNTED = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(FOLD).split()


@dataclass
class Items:
    """Items searched for together, and the terms that they hold."""

    ids: list[int | None]
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def read_items(items: DataFrame) -> Iterator[Items]:
    """The items in groups of about ``ITEM_BYTES``.  Rows with one item_id are one item."""
    groups = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    own = items.select(F.col("item_id").cast("long"), "text").withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    for group in range(groups):
        held: dict[int | None, set[bytes]] = defaultdict(set)
        for row in own.filter(F.col("group") == group).toLocalIterator():
            held[row.item_id].update(terms_of((row.text or "").encode()))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
        yield Items(list(held), [np.array([numbers[t] for t in sorted(terms)], np.int64) for terms in held.values()], numbers)


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Rows of ``COUNTED``: each document's number of terms, and those of ``numbers`` with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py() or b"")
                known = np.fromiter(filter(None.__ne__, map(numbers.get, words)), np.int32)
                distinct, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(distinct)
                counts.append(times.astype(np.int32))
                ends.append(ends[-1] + len(distinct))
            if sizes:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTED)


@dataclass
class _Postings:
    """The terms of a batch of documents, by document and by term."""

    begins: np.ndarray
    terms: np.ndarray
    gains: np.ndarray
    by_term: np.ndarray
    term_begins: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, begins: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_terms: int) -> _Postings:
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        highest = np.zeros(n_terms, np.int64)
        np.maximum.at(highest, terms, gains)
        return cls(begins, terms, gains, rows[order], np.searchsorted(terms[order], np.arange(n_terms + 1)), highest)

    def masks(self, wanted: np.ndarray) -> np.ndarray:
        """Per document, one bit for each wanted term that it holds, in words of 64."""
        masks = np.zeros((len(self.begins) - 1, len(wanted) // 64 + 1), np.uint64)
        for i, term in enumerate(wanted.tolist()):
            masks[self.by_term[self.term_begins[term] : self.term_begins[term + 1]], i // 64] |= np.uint64(1 << i % 64)
        return masks

    def scores(self, rows: np.ndarray, is_wanted: np.ndarray) -> np.ndarray:
        """What the wanted terms add up to in each of ``rows``, all of which hold one."""
        sizes = self.begins[rows + 1] - self.begins[rows]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.begins[rows] - firsts, sizes)
        return np.add.reduceat(np.where(is_wanted[self.terms[at]], self.gains[at], 0), firsts)


def _groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct mask the first row that has it, and for each row its mask's number."""
    number = np.zeros(len(masks), np.int64)
    for word in masks.T:
        _, part = np.unique(word, return_inverse=True)
        _, first, number = np.unique(number * (part.max() + 1) + part, return_index=True, return_inverse=True)
    return first, number


class _Best:
    """An item's best documents so far: highest score first, then lowest id, missing ids last."""

    def __init__(self, size: int):
        self.size, self.rows = size, np.empty((0, 3), np.int64)

    def may_enter(self, score: int) -> bool:
        return score > 0 and (len(self.rows) < self.size or score >= -self.rows[-1, 0])

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.column_stack([-scores, missing, ids])[scores > 0]])
        self.rows = rows[np.lexsort(rows.T[::-1])[: self.size]]


def _search(postings: _Postings, wanted: np.ndarray, missing: np.ndarray, ids: np.ndarray, best: _Best) -> None:
    """Adds to ``best`` the documents of a batch that belong there."""
    masks = postings.masks(wanted)
    first, number = _groups(masks)
    bit = np.arange(len(wanted))
    holds = masks[first][:, bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1)
    limits = holds.astype(np.int64) @ postings.highest[wanted]
    order = np.argsort(-limits, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rows = np.argsort(place[number], kind="stable")
    ends = np.cumsum(np.bincount(place[number]))
    is_wanted = np.zeros(len(postings.highest), bool)
    is_wanted[wanted] = True
    mask, done = 0, 0
    while mask < len(order) and best.may_enter(limits[order[mask]]):
        # Whole masks, with about as many documents as are looked for, and none that can't score.
        mask = max(mask + 1, int(np.searchsorted(ends, done + best.size)))
        mask = min(mask, int(np.searchsorted(-limits[order], 0)))
        some, done = rows[done : ends[mask - 1]], int(ends[mask - 1])
        best.add(postings.scores(some, is_wanted), missing[some], ids[some])


def _search_all(counted: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, size: int) -> DataFrame:
    """Rows of ``FOUND``: for each item the best documents of each task."""
    wanted = items.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(size) for _ in wanted]
        for batch in batches:
            ids, lists = batch.column("doc_id"), batch.column("terms")
            begins = lists.offsets.to_numpy().astype(np.int64)
            terms, counts = lists.values.to_numpy(), batch.column("counts").values.to_numpy().astype(np.int64)
            length = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_terms
            gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(begins))))
            postings = _Postings.of(begins, terms, gains, len(weights))
            missing, known = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for one, found in zip(wanted, best):
                if len(one):
                    _search(postings, one, missing, known, found)
        rows = np.concatenate([b.rows for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.rows) for b in best])), pa.array(rows[:, 2], mask=rows[:, 1] == 1), pa.array(-rows[:, 0])],
            ["item", "doc_id", "score"],
        )

    return counted.filter(F.size("terms") > 0).mapInArrow(run, FOUND)


def top_documents(documents: DataFrame, items: DataFrame, size: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``size`` best documents with a score above 0.

    Equal scores rank by ascending doc_id, those without one last.  A term
    weighs more the fewer documents hold it, and repeats of it count less in
    long documents.  Rows of ``items`` with one item_id, or with none, are one
    item; an item without terms, or an empty table, gives no rows.  Rows of
    ``documents`` that repeat rank each by itself.  Null texts have no terms.
    Other columns are ignored.
    """
    found = None
    for group in read_items(items):
        if not group.ids:
            continue
        counted = cut_lineage(count_terms(documents, group.numbers))
        n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        # One row for each term of the group of items, whose size is bounded.
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        held_by = np.zeros(len(group.numbers))
        held_by[holders["term"]] = holders["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)
        names = documents.sparkSession.createDataFrame(list(enumerate(group.ids)), "item int, item_id long")
        best = _search_all(counted, group, weights, n_docs, n_terms or 1, size).join(F.broadcast(names), "item")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    in_item = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(in_item))
    return ranked.filter(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")
