"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes for good, for bad, or not at
all.  No rule is right everywhere, and none is obeyed alone: an
expectation-maximisation over all documents estimates how accurate each rule is
on good and on bad documents, from how it agrees with the others, and that
weighs its vote in the probability that a document is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.words import SPACES
from bazaarflow.plans.storage import cut_lineage

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def traits(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that rules go by, for every row of ``documents``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines"))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?]{2}|\.{4}")).cast("long").alias("n_shouts"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w0"),
    )
    kept = [c for c in counted.columns if c != "w0"]
    later = [F.slice("w0", k + 1, F.greatest(F.size("w0") - k, F.lit(0))).alias(f"w{k}") for k in (1, 2)]
    # The last two rows of the zipped arrays lack a word.
    zipped = counted.select(*kept, "w0", *later).select(*kept, F.arrays_zip("w0", "w1", "w2").alias("z"))
    windows = zipped.select(*kept, F.transform(F.slice("z", 1, F.greatest(F.size("z") - 2, F.lit(0))), lambda z: F.xxhash64(z.w0, z.w1, z.w2)).alias("g"))
    repeated = F.when(F.size(F.array_distinct("g")) < F.size("g"), _covered_words("g")).otherwise(0)
    return windows.select(*kept, repeated.cast("long").alias("n_repeat_words"))


def _covered_words(windows: str) -> Column:
    """How many words lie in a three-word window that the array holds twice."""
    placed = F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    ordered = F.sort_array(placed)
    beside = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(windows) - 1, F.lit(0))), lambda a, b: F.when(a.g == b.g, F.array(a.i, b.i)))
    starts = F.flatten(F.filter(beside, lambda x: x.isNotNull()))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad``, and 0 between."""
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote, as an expression on ``traits``: 1 good, -1 bad, 0 none."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.02, 0.1),
        "word_length": F.when(length.between(3.5, 8), 1).when(~length.between(3, 10), -1).otherwise(0),
        "repeated_lines": F.when(F.col("n_lines") < 3, 0).otherwise(_vote(F.col("n_dup_lines") / lines, 0.05, 0.3)),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.05, 0.2),
        "capitals": _vote(F.col("n_capitals") / chars, 0.1, 0.3),
        "other_signs": _vote(1 - F.col("n_letters") / chars, 0.0625, 0.125),
        "shouting": _vote(F.col("n_shouts") / words, 0.005, 0.05),
    }


@dataclass
class VoteModel:
    """The share of good documents, and how often each rule casts each vote on
    good ones and on bad ones."""

    good: float
    rates: dict[str, dict[int, tuple[float, float]]]

    def probability(self) -> Column:
        """That a document is good, given its votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, rates in self.rates.items():
            weight = {v: math.log(on_good / on_bad) for v, (on_good, on_bad) in rates.items()}
            odds = odds + F.when(F.col(rule) > 0, weight[1]).when(F.col(rule) < 0, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame, rules: list[str], tolerance: float = 1e-3) -> VoteModel:
    """Fits a model to a table of votes by expectation-maximisation.

    Works on the number of documents with each combination of votes, of which
    there are ``3 ** len(rules)`` at most.  It starts from the belief that
    rules see a fault in a third of bad documents and in few good ones.  Each
    vote gets one made-up case on either side, so that no rate reaches 0.
    Every step raises the likelihood, and it ends once no rate moves by more
    than ``tolerance``.
    """
    patterns = cut_lineage(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    model = VoteModel(0.8, {r: {1: (0.79, 0.5), 0: (0.2, 0.17), -1: (0.01, 0.33)} for r in rules})
    while True:
        p, n = F.col("p"), F.col("n")
        cast = {(r, v): F.when(F.col(r) == v, n).otherwise(0) for r in rules for v in (1, 0, -1)}
        sums = patterns.withColumn("p", model.probability()).agg(
            F.sum(n).alias("n"),
            F.sum(n * p).alias("good"),
            *[F.sum(x * p).alias(f"good_{r}_{v}") for (r, v), x in cast.items()],
            *[F.sum(x * (1 - p)).alias(f"bad_{r}_{v}") for (r, v), x in cast.items()],
        ).first()
        if not sums.n:
            return model
        good, bad = sums.good, sums.n - sums.good
        rates = {r: {v: ((sums[f"good_{r}_{v}"] + 1) / (good + 3), (sums[f"bad_{r}_{v}"] + 1) / (bad + 3)) for v in (1, 0, -1)} for r in rules}
        moved = max(abs(x - y) for r in rules for v in (1, 0, -1) for x, y in zip(rates[r][v], model.rates[r][v]))
        model = VoteModel((good + 1) / (sums.n + 2), rates)
        if moved < tolerance:
            return model


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, probability and verdict for every row of ``documents``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, p_good and kept.  Texts of fewer than 50
    words, and those with over half of their words in repeated three-word
    windows, fail at once; of the others, those are kept that are more likely
    good than bad.  All of those inform the rules' accuracies.

    A null text counts as empty and fails.  Repeated rows each count and get a
    row.  Other columns are ignored; an empty table gives an empty result.
    """
    rules = votes()
    counts = traits(documents)
    voted = cut_lineage(counts.select("*", *[v.alias(f"vote_{r}") for r, v in rules.items()]))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    model = fit_votes(voted.filter(~failed), [f"vote_{r}" for r in rules])
    judged = voted.withColumns({"base_failed": failed, "p_good": model.probability()})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") > 0.5)).alias("kept"), "p_good",
    )
