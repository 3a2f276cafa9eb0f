"""Log-probabilities of texts under a smoothed bigram model of the corpus.

The model is a weighted automaton.  Its states are the words, and the end of a
text, in which the next text begins; below them lies one state without
context.  A state has an arc for each word that followed it in training, and a
failure arc to the state without context, taken by all other words:

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | v) = (c(v w) + PRIOR * p(w)) / (c(v) + PRIOR)

A word that never followed v has c(v w) = 0, which leaves the failure arc's
weight, PRIOR / (c(v) + PRIOR), times p(w).  Probabilities of all words after a
state, and of one unseen word, add up to 1.

The automaton grows with the corpus, so each block of texts gets the arcs that
its own words can take; see ``tallies``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm import tallies

#: Weight of the state without context, in words seen.
PRIOR = 20.0
END = np.uint64(0x9E3779B97F4A7C14)
_EVEN = np.uint64(0xFFFFFFFFFFFFFFFE)


def _states(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of ``texts`` in a row, and how many each text has.
    Tokens are words and one end for each text; the lowest bit is 0."""
    known: dict[bytes, int] = {b"": 0}  # no word is empty, so this is the end
    at, sizes = [], []
    for text in texts:
        words = text.lower().split()
        at += [known.setdefault(w, len(known)) for w in words]
        at.append(0)
        sizes.append(len(words) + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)) & _EVEN
    hashes[0] = END
    return hashes[np.array(at, np.int64)], np.array(sizes, np.int64)


def _arcs(states: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; the lowest bit is 1."""
    before = np.concatenate((states[-1:], states[:-1]))  # the last is an end
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + states
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1)


def _keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a block's tokens and arcs, where each is among them, and the texts' sizes."""
    states, sizes = _states([x or b"" for x in rows["text"].cast(pa.binary()).to_pylist()])
    keys, at = np.unique(np.concatenate((states, _arcs(states))), return_inverse=True)
    return keys, at.reshape(2, -1), sizes


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """A score for every row of ``documents``, from a model of those for which
    ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (the log10 probability with the state
    without context alone) and score (that with the automaton).  Words are
    parted by ASCII white space, with A-Z lower-cased; each text has one end
    as its last token.

    Null and empty texts have an end alone.  Repeated rows count, and are
    scored, as often as they come.  A null in ``held_out`` counts as false.
    Without training texts all scores are 0.  Other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts, ranges = tallies.in_blocks(rows)

    def count(rows: pa.Table) -> pa.Table:
        keys, at, sizes = _keys(rows)
        seen = np.repeat(~rows["held_out"].to_numpy(), sizes)
        counts = np.bincount(at[:, seen].ravel(), minlength=len(keys))
        return tallies.ask(rows["block"][0].as_py(), keys, counts, ranges)

    counted = tallies.add_up(texts.groupBy("block").applyInArrow(count, tallies.ASKED), ranges, counted=0).repartition("block")
    whole = counted.agg(F.struct(F.sum("distinct").alias("v"), F.sum("total").alias("n")).alias("whole")).scalar()

    def score(rows: pa.Table, answered: pa.Table) -> pa.Table:
        keys, (state, arc), sizes = _keys(rows)
        totals, _ = tallies.answers(keys, answered, ranges)
        whole = answered["whole"][0].as_py()
        c, c_arc = totals[state], totals[arc]
        c_before = np.concatenate((c[-1:], c[:-1]))
        alone = (c + 1) / (whole["n"] + whole["v"] + 1)
        after = (c_arc + PRIOR * alone) / (c_before + PRIOR)
        firsts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, firsts)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": sizes,
                "n_known": add((c > 0).astype(np.int64)),
                "train_tokens": np.full(len(sizes), whole["n"], np.int64),
                "base_score": add(np.log10(alone)),
                "score": add(np.log10(after)),
            }
        )

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    asked = counted.select("range", "block", "totals", whole.alias("whole"))
    return texts.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(score, result)
