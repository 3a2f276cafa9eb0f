"""Ranked search against a plain loop over all documents, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bazaarflow.llm import search

SCHEMA = "doc_id long, text string, item_id long, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(120)] + ["Émile", "ÉMILE", "naïve", "42"]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def by_loop(documents, items, size):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    out = set()
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            length = 100 - 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                for t in own & c.keys()
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:size], 1)}
    return out


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(5)
    # Few words in many documents give equal masks and scores.
    texts = [" ".join(draw.choices(WORDS[: draw.choice([6, 40, 124])], k=draw.choice([2, 3, 30]))) for _ in range(600)]
    texts += [None, "", " .,;", "W1!w1?W1", "w1 " * 30_000, texts[0], texts[0]]
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])]


@pytest.fixture(scope="module")
def items():
    draw = random.Random(6)
    items = [(i, " ".join(draw.choices(WORDS, k=12))) for i in range(8)]
    # One with more than 64 terms, and one in two rows.
    return [*items, (8, " ".join(WORDS)), (9, "w1 w2"), (9, "w3"), (10, "nowhere"), (11, None), (12, "?"), (None, "w5 w6")]


@pytest.mark.parametrize("size", [1, 10, 1_000])
def test_ranks_are_those_of_a_plain_loop(spark, documents, items, size):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in documents], SCHEMA).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in search.top_documents(docs, wanted, size).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_loop(documents, items, size)


def test_groups_of_items_give_the_same_ranks(spark, documents, items, monkeypatch):
    monkeypatch.setattr(search, "ITEM_BYTES", 200)
    docs, wanted = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in search.top_documents(docs, wanted, 5).collect()} == by_loop(documents, items, 5)


def test_empty_tables(spark, documents, items):
    docs, wanted = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert search.top_documents(docs, wanted.limit(0)).count() == 0
    assert search.top_documents(docs.limit(0), wanted).count() == 0
