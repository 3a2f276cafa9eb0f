"""Rows by key that micro-batches look up and change, without reading the rest.

A table is laid out in pages by a hash of its key.  A micro-batch reads only
the pages on which its keys lie, and writes a new version of those it changes.
The other pages stay as an earlier version wrote them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.plans.storage import cut_lineage, is_written

#: Rows of a new table on one page, about.
PAGE_ROWS = 1_000_000

#: The version that :meth:`PagedTable.create` writes.
FIRST = -1


class PagedTable:
    """A table under ``path`` whose rows are found by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def create(self, rows: DataFrame, page_rows: int = PAGE_ROWS) -> None:
        """Write the first version, unless an earlier run has done so."""
        layout = f"{self.path}/_layout"
        if not is_written(self.spark, layout):
            rows = cut_lineage(rows.select(*self.schema.names))
            self.pages = rows.count() // page_rows + 1
            self.write(rows, FIRST)
            # Written last, so a table that a stop left unfinished is written again.
            self.spark.createDataFrame([(self.pages,)], "pages int").write.mode("overwrite").parquet(layout)
        self.pages = self.spark.read.parquet(layout).first()[0]

    def _with_page(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("page", F.pmod(F.xxhash64(*self.key), F.lit(self.pages)).cast("int"))

    def pages_of(self, keys: DataFrame) -> list[int]:
        """The pages on which ``keys`` lie; page numbers are all that reaches the driver."""
        return [row.page for row in self._with_page(keys.select(*self.key)).select("page").distinct().collect()]

    def write(self, rows: DataFrame, version: int) -> None:
        """Write whole pages as a new version."""
        self._with_page(rows).repartition("page").write.mode("overwrite").partitionBy("page").parquet(
            f"{self.path}/version={version}"
        )

    def read(self, pages: list[int] | None = None, versions: Mapping[int, int] | None = None) -> DataFrame:
        """The given pages (default: all), each in its version (default: the first)."""
        versions = versions or {}
        held: dict[int, list[int]] = {}
        for page in range(self.pages) if pages is None else pages:
            held.setdefault(versions.get(page, FIRST), []).append(page)
        if not held:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType()), T.StructField("page", T.IntegerType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[f"{self.path}/version={v}" for v in held])
        wanted = F.lit(False)
        for version, numbers in held.items():
            wanted = wanted | ((F.col("version") == version) & F.col("page").isin(numbers))
        return rows.filter(wanted).select(*self.schema.names)
