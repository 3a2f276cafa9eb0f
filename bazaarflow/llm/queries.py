"""The corpus jobs with their production parameters, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm import (
    byte_tokens,
    decontamination,
    language_model,
    mixing,
    quality,
    repeated_text,
    search,
    simhash,
    token_files,
    toxicity,
    url_rules,
)
from bazaarflow.plans.storage import cut_lineage, fresh_folder
from bazaarflow.sources.reader import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return decontamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def orc_token_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes all documents' token ids to ORC files; returns each one's place, length and checksum from them."""
    path = out_dir or fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, token_files.default_tokenizer(TOKENIZER), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities and verdict."""
    return toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def systematic_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's source, its source's target, and the words that the mix takes from it."""
    taken = mixing.take_copies(read_table(spark, data_dir, "documents"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)


def bigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log-probability; a seventh is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of the rest."""
    kept = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def weak_supervision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


#: Decisions by host and path.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def redirect_aware_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's rule and verdict."""
    pages = read_table(spark, data_dir, "pages")
    return url_rules.judge_urls(pages, url_rules.page_links(pages), spark.createDataFrame(URL_RULES, url_rules.RULE_FIELDS))


def byte_tokens_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of byte-level tokens, and checksums of them and of the text decoded from them."""
    ranks = byte_tokens.read_ranks(byte_tokens.default_ranks())
    # Written first, so that no executor holds the workers of both directions at once.
    tokens = cut_lineage(byte_tokens.encode(read_table(spark, data_dir, "documents"), ranks))
    decoded = byte_tokens.decode(tokens, ranks)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(numbers, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), size=50)
