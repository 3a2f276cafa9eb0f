"""Spelling variants: rare words that are one edit away from a frequent one.

Two words differ by one inserted, deleted or replaced character exactly if
their common beginning and common end together reach the longer one's length
less one.  One of the two then covers half of it, so such words share their
first or last half, and words are compared with those of such a group only.
A group that is too large for one comparison is split by the same rule, applied
to what its words don't share yet, until it fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

#: Runs of letters, once A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters in a group that one comparison takes.
GROUP_CHARS = 1 << 12
#: Characters of a matrix of words, and pairs compared at once.
MATRIX_CHARS, PAIRS_AT_ONCE = 1 << 21, 1 << 18

#: A group has all words of ``frame`` characters, or one less, that begin with
#: ``head`` and end with ``tail``.  It answers for pairs that have fewer than
#: ``below`` first characters in common; other groups do for the rest.
GROUP = ["frame", "head", "tail", "below"]


def words_of(text: str | Column) -> Column:
    """The runs of letters of a text in order, with A-Z lower-cased."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(column, UPPER, LOWER), F.lit(f"({LETTERS})"))


def count_words(documents: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """(word, n) for words of so many characters that occur so often in all texts."""
    words = documents.select(F.explode(words_of("text")).alias("word")).filter(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _split(grouped: DataFrame) -> DataFrame:
    """Each row of a group twice: by half of what is free at its words' begin, and at their end."""
    free = F.col("frame") - 1 - F.length("head") - F.length("tail")
    half = F.ceil(free / 2).cast("int")
    to = F.length("head") + half
    by_head = F.struct("frame", F.substring("word", F.lit(1), to).alias("head"), "tail", "below")
    by_tail = F.struct("frame", "head", F.right("word", F.length("tail") + half).alias("tail"), F.least("below", to).alias("below"))
    halves = F.when(to < F.col("below"), F.array(by_head, by_tail)).otherwise(F.array(by_tail))
    return grouped.select("word", "n", F.explode(halves).alias("g")).select("word", "n", "g.*")


def _groups(words: DataFrame, group_chars: int) -> DataFrame:
    """Groups of words to compare: ``GROUP`` and their ``members``."""
    frames = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("frame")
    rows = words.select("word", "n", frames).withColumns({"head": F.lit(""), "tail": F.lit(""), "below": F.col("frame")})
    ready = []
    while True:
        rows = cut_lineage(_split(rows))
        sizes = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
        # What shares all but one character can't be split, and has one word for each letter at most.
        fits = (F.col("size") * F.col("frame") <= group_chars) | (F.length("head") + F.length("tail") >= F.col("frame") - 1)
        rows = cut_lineage(rows.join(sizes.withColumn("fits", fits), GROUP))
        ready.append(rows.filter("fits").groupBy(*GROUP).agg(F.collect_list(F.struct("word", "n")).alias("members")))
        rows = rows.filter("not fits").select("word", "n", *GROUP)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, ready)


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, padded with zeros and ending in one at least."""
    return np.array(words, f"<U{width + 1}").view(np.uint32).reshape(len(words), width + 1)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first characters each row of ``a`` has in common with that of ``b``."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def near_words(words: list[str], group: np.ndarray, frame: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` whose words are one edit apart.

    Words of one group lie together.  The matrix of all words is compared with
    itself, shifted by one row, then by two, up to the largest group's size.
    """
    sizes = np.array([len(w) for w in words])
    ahead, behind = _matrix(words, sizes.max()), _matrix([w[::-1] for w in words], sizes.max())
    found, every = [], np.arange(len(words))
    for shift in range(1, len(words)):
        left = every[:-shift][group[shift:] == group[:-shift]]
        if not len(left):
            break
        for at in range(0, len(left), PAIRS_AT_ONCE):
            a = left[at : at + PAIRS_AT_ONCE]
            b = a + shift
            head = _shared(ahead[a], ahead[b])
            near = (head < below[a]) & (np.maximum(sizes[a], sizes[b]) == frame[a])
            a, b, head = a[near], b[near], head[near]
            near = head + _shared(behind[a], behind[b]) >= frame[a] - 1
            found.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (every[:0], every[:0])


def _near_pairs(groups: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of near words, both ways."""

    def compare(groups: list[dict]) -> pa.RecordBatch:
        members = [m for g in groups for m in g["members"]]
        of = np.repeat(np.arange(len(groups)), [len(g["members"]) for g in groups])
        frame, below = (np.array([g[name] for g in groups])[of] for name in ("frame", "below"))
        words, n = pa.array([m["word"] for m in members]), pa.array([m["n"] for m in members])
        a, b = near_words(words.to_pylist(), of, frame, below)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, rows = [], 0
            for group in batch.to_pylist():
                rows += len(group["members"])
                # Frames ascend, so this one is the matrix's width.
                if some and rows * group["frame"] > MATRIX_CHARS:
                    yield compare(some)
                    some, rows = [], len(group["members"])
                some.append(group)
            if some:
                yield compare(some)

    in_order = groups.select("frame", "below", "members").sortWithinPartitions("frame")
    return in_order.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of each chain of forms."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        # Each step doubles how far a root lies ahead.
        stepped = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = stepped.select("word", "root")
        if stepped.filter(F.col("further").isNotNull()).isEmpty():
            return roots


def spelling_variants(
    documents: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5, group_chars: int = GROUP_CHARS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of all texts.

    ``n`` counts a word's occurrences and ``n_near`` the words that are one edit
    away.  ``form`` is the most frequent of these (of equal ones, the first in
    code-point order) if it occurs ``ratio`` times as often as the word; else it
    is null.  ``root`` ends the chain of forms that starts at the word.

    Null and empty texts have no words.  Repeated rows count as often as they
    occur.  Other columns are ignored; an empty table gives no rows.
    """
    words = cut_lineage(count_words(documents, min_chars, min_count))
    near = _near_pairs(_groups(words, group_chars)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.filter(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
