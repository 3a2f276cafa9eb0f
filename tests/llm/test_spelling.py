"""Spelling variants against all single edits of each word, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from bazaarflow.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def by_edits(texts, min_chars, min_count, ratio):
    n = Counter()
    for text in texts:
        n.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))
    n = {word: count for word, count in n.items() if len(word) >= min_chars and count >= min_count}
    letters = {c for word in n for c in word}
    near, form = {}, {}
    for word in n:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[word] = (edits & n.keys()) - {word}
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    # A chain of forms, each five times as frequent as the one before.
    words = ["window"] * 130 + ["windows"] * 26 + ["windowss"] * 5 + ["Éclair", "éclair", "ÉCLAIR"] * 9
    # Words from two letters have many neighbours; those with one beginning make a large group.
    words += ["".join(draw.choices("ab", k=draw.randint(5, 8))) for _ in range(3_000)]
    words += ["prefixed" + "".join(draw.choices("abcdefgh", k=4)) for _ in range(3_000)]
    words += ["z" * 5_000] * 5 + ["z" * 4_999] * 30
    draw.shuffle(words)
    texts = [" ".join(words[i : i + 200]) for i in range(0, len(words), 200)]
    return [*texts, texts[0], None, "", "12 -- 3"]


@pytest.mark.parametrize("group_chars", [spelling.GROUP_CHARS, 60])
def test_variants_are_those_found_by_trying_all_edits(spark, texts, group_chars):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r) for r in spelling.spelling_variants(docs, 6, 5, 5, group_chars).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_edits(texts, 6, 5, 5)


def test_each_pair_is_found_once(spark):
    words = spark.createDataFrame([("aaaaaaa", 1), ("aaaaaa", 1), ("aaabaaa", 1)], "word string, n long")
    pairs = spelling._near_pairs(spelling._groups(words, 1)).select("word", "near").collect()
    assert sorted(map(tuple, pairs)) == [
        ("aaaaaa", "aaaaaaa"),
        ("aaaaaa", "aaabaaa"),
        ("aaaaaaa", "aaaaaa"),
        ("aaaaaaa", "aaabaaa"),
        ("aaabaaa", "aaaaaa"),
        ("aaabaaa", "aaaaaaa"),
    ]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
