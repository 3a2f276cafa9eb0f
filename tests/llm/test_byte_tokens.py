"""Byte-level tokens against the tiktoken library, on texts made up for the tests."""

import random
from collections import Counter

import pytest
import tiktoken

from bazaarflow.llm import byte_tokens

SCHEMA = "doc_id long, text string, ids string, key string"
PIECES = ["the", "It", "'ll", "'re", "'", "é", "12", "!?", " ", "  ", "\n", "\r\n", " ", "𝔘x", "东京", "\x00"]


def mixed(seed: int, n: int) -> str:
    return "".join(random.Random(seed).choices(PIECES, k=n))


TEXTS = [
    None,
    "",
    " ",
    "<|endoftext|>",
    "a" * 700,
    " " * 450 + "x",
    "\n\n\n" * 100 + "b",
    "x" * 130 + " y" * 300,
    *[mixed(seed, 40 * seed) for seed in range(12)],
    mixed(99, 4_000),
]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(byte_tokens.default_ranks())


# Chunks of 100 characters cut nearly all texts; by the defaults none of these is cut.
@pytest.mark.parametrize("sizes", [{"chunk": 100, "overlap": 20}, {}])
def test_tokens_are_those_of_the_whole_text_and_decode_to_it(spark, ranks, sizes):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(len(TEXTS) - 1, TEXTS[-1], "x", "y"), (None, TEXTS[-1], None, None)]
    plain = tiktoken.Encoding("plain", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_tokens.decode(byte_tokens.encode(spark.createDataFrame(rows, SCHEMA), ranks, **sizes), ranks).collect()
    want = Counter((i, tuple(plain.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want


def test_empty_table_and_missing_ids(spark, ranks):
    assert byte_tokens.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0
    (row,) = byte_tokens.decode(spark.createDataFrame([(1, None)], byte_tokens.TOKENS), ranks).collect()
    assert bytes(row.decoded) == b""
