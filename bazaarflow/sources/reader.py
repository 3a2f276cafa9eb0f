"""Reading the operational tables.

Each table is one Parquet dataset named after the table under a data folder.
Tables are read with their declared schema, so a type drift in an extract
fails at read time instead of silently changing results, and the scan only
materialises the columns a plan actually uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.sources.schemas import SPECS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SPECS:
        reader = reader.schema(SPECS[name].schema)
    return reader.parquet(table_path(data_dir, name))


class Tables(Mapping):
    """A bundle of named DataFrames, read lazily from one data folder.

    Operators take a bundle and return DataFrames (or a new bundle), so the
    same code runs on tables read from Parquet, on tables built in a test, or
    on the output of an earlier job.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, sharing the rest."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)

    def only(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
