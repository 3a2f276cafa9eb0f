"""Turns raw documents into token files for training, stage by stage.

Each stage is a function of (spark, docs, data_dir) that works on everything
the one before it kept.  ``run`` writes each stage's result as Parquet under
the checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm import decontamination, mixing, simhash, token_files, toxicity
from bazaarflow.llm.queries import END_ID, TOKENIZER
from bazaarflow.plans.storage import fresh_folder
from bazaarflow.sources.reader import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(TOKENIZER), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    root = fresh_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
