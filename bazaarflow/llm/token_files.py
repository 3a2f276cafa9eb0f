"""Token ids of documents in ORC files.

Each row holds one document: its ids, and where they lie in the whole
sequence.  Files follow doc_id, so their ranges don't overlap.  ORC stores
the ids with its run-length encoding of integers; row indexes and a Bloom
filter on doc_id let a reader skip what it doesn't need, and stripes are read
in parallel.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
#: ASCII marks but the apostrophe, which can begin a token such as 's.
MARKS = string.punctuation.replace("'", "").encode()
#: Words of which a Python worker remembers the ids, at about 200 bytes each; it starts anew beyond.
WORDS_KEPT = 1_000_000
#: Bytes encoded before a task hands rows on.
BYTES_AT_ONCE = 4 << 20


class WordIds(dict[bytes, bytes]):
    """Ids of words as little-endian unsigned 32-bit integers, worked out when first asked for.

    If the tokenizer lower-cases letters and parts marks from them, words are
    looked up without the marks at their end, and those of ASCII letters alone
    go to its merge table directly, without its rules for Unicode.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.plain_letters = True
        probe = b"The QUICK brown, fox. jumps; over: LAZY! dogs?! tokenization... up-(%%% na\xc3\xafve, 12.".split()
        self.plain_letters = [self[x] for x in probe] == [self.of_text(x) for x in probe]
        self.clear()

    def of_text(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if not self.plain_letters:
            ids = self.of_text(word)
        elif len(stem) < len(word) and stem.isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif not word.isalpha():
            ids = self.of_text(word)
        elif not word.islower():
            ids = self[word.lower()]
        else:
            merged = [x.id for x in self.merge(word.decode())]
            ids = pack(f"<{len(merged)}I", *merged)
        self[word] = ids
        return ids


class TextEncoder:
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers.

    Some tokenizers drop white space and never join what it parts.  For them
    each distinct word is encoded once and looked up afterwards, which gives
    the same ids as encoding whole texts; others encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark has a task for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.words = WordIds(Tokenizer.from_str(tokenizer_json))
        self.end = pack("<I", end_id)
        probe = [b"It's", b"1,234", "naïve".encode(), b"a"]
        texts = [space.join([b"", *probe, b""]) for space in (b" ", b"\n", b" \n", b"\t", b"\r", b"\x0b", b"\x0c")]
        self.by_word = {self.words.of_text(x) for x in texts} == {b"".join(map(self.words.of_text, probe))}

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, closed by the end id."""
        if not self.by_word:
            return self.words.of_text(text) + self.end
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, text.split())) + self.end


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    """One for each Python worker, so that its later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_json, end_id)


def _encoded(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), 0

        def rows(doc_ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
            nonlocal start
            ids = [encoder.encode(x) for x in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = np.cumsum(sizes)
            flat = np.frombuffer(b"".join(ids), "<i4")
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(flat))
            starts = pa.array(start + np.concatenate(([0], ends[:-1])))
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.full(len(ids), part, np.int32)), starts, pa.array(sizes), lists], ["doc_id", "part", "part_start", "n_tokens", "ids"]
            )

        for batch in batches:
            doc_ids, column = batch.column("doc_id"), batch.column("text").cast(pa.binary())
            first, texts, size = 0, [], 0
            for i, text in enumerate(column):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BYTES_AT_ONCE or i + 1 == len(column):
                    yield rows(doc_ids.slice(first, len(texts)), texts)
                    first, texts, size = i + 1, [], 0

    return documents.mapInArrow(run, FILE_SCHEMA)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every whole text of ``documents`` and writes ORC files to ``path``.

    Documents lie in ascending order of doc_id, those without one first and
    equal ones by text.  A null text counts as empty and gets the end id
    alone.  Rows that repeat are written as often.  An empty table writes a
    file without rows.  Other columns of ``documents`` are ignored.

    ``part_start`` counts the ids before a document in its part; parts are
    numbered in order.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    _encoded(ordered, tokenizer_json, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of files that ``write_token_files`` wrote; ``start``
    counts the ids of all documents before this one."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("n"))
    # One row for each part that was written, so small whatever the input.
    before = sizes.alias("p").join(
        F.broadcast(sizes.select(F.col("part").alias("earlier"), F.col("n").alias("m"))), F.col("earlier") < F.col("part"), "left"
    )
    offsets = before.groupBy("part").agg(F.coalesce(F.sum("m"), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows of ``read_token_files``; the
    checksum is over the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
