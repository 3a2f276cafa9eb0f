"""Byte-level BPE: texts to token ids and back to bytes.

A text is first split into pre-tokens by a pattern, and each pre-token is
encoded by itself.  Long texts are cut into chunks that overlap, so that many
tasks share one text.  A chunk may begin inside a pre-token, and its first
boundaries are then wrong; they are right from the first boundary that it has
in common with the chunk before it.  Texts are stitched there.  A chunk without
such a boundary, as in a very long run of letters, is joined to the one before.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

#: How the rank files' vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text in a chunk, without the overlap, and in the overlap.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: A boundary depends on this many characters after it at most.
LOOKAHEAD = 2
#: Pre-tokens that a task remembers, and the length up to which it does.
KEPT, KEPT_LENGTH = 100_000, 32
#: UTF-8 bytes encoded, and ids decoded, between two results.
AT_ONCE = 4 << 20

TOKENS = "doc_id long, ids array<int>"


def default_ranks(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and id, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Encoder(dict):
    """Pre-tokens and their ids, as bytes of 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.bpe.encode_ordinary(piece)).tobytes()
        if len(piece) <= KEPT_LENGTH and len(self) < KEPT:
            self[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``AT_ONCE``, by each row's size."""
    shares = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // AT_ONCE
    begins = np.flatnonzero(np.diff(shares, prepend=-1)).tolist()
    for a, b in pairwise([*begins, len(batch)]):
        yield batch.slice(a, b - a)


def _encode_whole(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Rows of ``TOKENS`` for texts that one task takes whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _Encoder(ranks), regex.compile(PATTERN).findall
        for batch in batches:
            for rows in _slices(batch, pc.binary_length(batch.column("text"))):
                ids = [encoder.encode(split(text.as_py() or "")) for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _lists(ids)], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TOKENS)


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each text, with their pre-token boundaries where
    they overlap: ``head`` with the chunk before, ``tail`` with the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                text = text.as_py()
                for i, at in enumerate(range(0, len(text), chunk)):
                    part = pa.array([text[at : at + chunk + overlap]])
                    yield pa.RecordBatch.from_arrays([pa.array([key.as_py()]), pa.array([i], pa.int32()), part], ["key", "i", "part"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for part in batch.column("part").to_pylist():
                begins = np.fromiter((m.start() for m in pattern.finditer(part)), np.int32)
                heads.append(begins[begins <= overlap].tolist())
                tails.append((begins[(begins >= chunk) & (begins <= len(part) - LOOKAHEAD)] - chunk).tolist())
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], [*batch.schema.names, "head", "tail"])

    parts = texts.mapInArrow(cut, "key string, i int, part string").repartition("key", "i")
    return parts.mapInArrow(mark, "key string, i int, part string, head array<int>, tail array<int>")


def _encode_in_chunks(texts: DataFrame, ranks: dict[bytes, int], chunk: int, overlap: int) -> DataFrame:
    """(key, ids) of (key, text), with each text shared among tasks."""
    chunks = cut_lineage(_chunks(texts, chunk, overlap))
    in_order = Window.partitionBy("key").orderBy("i")
    # One small row for each chunk of a text: the chunks themselves stay where they are.
    seam = F.when(F.col("i") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))))
    stretches = (
        chunks.select("key", "i", seam.alias("seam"))
        .withColumn("stretch", F.sum(F.when(F.col("seam").isNotNull(), 1).otherwise(0)).over(in_order))
        .withColumn("end", F.lead("seam").over(in_order))
    )

    def stitch(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("i")
        parts = rows["part"].to_pylist()
        text = "".join([part[:chunk] for part in parts[:-1]] + parts[-1:])
        at, end = rows["seam"][0].as_py(), rows["end"][-1].as_py()
        end = len(text) if end is None else chunk * len(parts) + end
        pieces = [m.group() for m in takewhile(lambda m: m.start() < end, regex.finditer(PATTERN, text, pos=at))]
        return pa.table({"key": rows["key"][:1], "stretch": rows["stretch"][:1], "pieces": [pieces]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks)
        for batch in batches:
            ids = [encoder.encode(pieces.as_py()) for pieces in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(ids)], ["key", "stretch", "ids"])

    pieces = (
        chunks.select("key", "i", "part")
        .join(stretches, ["key", "i"])
        .groupBy("key", "stretch")
        .applyInArrow(stitch, "key string, stretch long, pieces array<string>")
        .mapInArrow(run, "key string, stretch long, ids array<int>")
    )
    in_text = F.array_sort(F.collect_list(F.struct("stretch", "ids")))
    return pieces.groupBy("key").agg(F.flatten(F.transform(in_text, lambda p: p["ids"])).alias("ids"))


def encode(documents: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, ids) of each whole text, without special tokens.

    A null text counts as empty and has no ids.  Rows that repeat are given as
    often; an empty table gives none.  Other columns are ignored.  Texts of more
    than ``chunk`` bytes are encoded in chunks, equal ones once.  One pre-token
    is never shared, so a text without a boundary needs a task that holds it.
    """
    # Sizes are in bytes, which are quick to count, and never fewer than the characters.
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    short = _encode_whole(documents.filter(~is_long), ranks)
    long = documents.filter(is_long).select(F.col("doc_id").cast("long"), F.sha2("text", 256).alias("key"), "text")
    if long.isEmpty():
        return short
    encoded = _encode_in_chunks(long.select("key", "text").dropDuplicates(["key"]), ranks, chunk, overlap)
    return short.unionByName(long.select("doc_id", "key").join(encoded, "key").select("doc_id", "ids"))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for.

    Bytes are joined as they are: ids cut out of a text may begin or end within
    a character.  No ids, or null, give no bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for rows in _slices(batch, batch.column("ids").value_lengths()):
                lists = rows.column("ids")
                ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                texts = [b"".join(map(by_id.__getitem__, ids[a:b].tolist())) for a, b in pairwise([0, *ends.tolist()])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"{TOKENS}, decoded binary")
