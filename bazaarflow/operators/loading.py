"""Loading raw extracts into declared tables, and laying tables out on disk.

A load reads each raw table with its declared schema, fills declared
defaults only for columns the extract omits (an explicit NULL stays NULL),
and treats the table as one insert batch: one violating row rejects the
whole table, as a constraint violation rolls back an insert in the source.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.operators.integrity import CHECK_SQL, length_sql_condition, row_violation_flags
from bazaarflow.plans.identity import assign_dense_ids
from bazaarflow.plans.storage import publish
from bazaarflow.sources.reader import Tables, table_path
from bazaarflow.sources.schemas import OPERATIONAL, SPECS, TableSpec


def conform_table(df: DataFrame, spec: TableSpec, now: datetime.datetime) -> DataFrame:
    """Project ``df`` onto the declared columns and types.

    Columns absent from ``df`` take their declared default (``now`` for the
    time defaults) or NULL; columns present are only cast.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            value = F.col(c.name).cast(c.dtype)
        elif c.default_is_now:
            value = F.lit(now).cast(c.dtype)
        elif c.default is not None:
            value = F.lit(c.default).cast(c.dtype)
        else:
            value = F.lit(None).cast(c.dtype)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, spec: TableSpec, now: datetime.datetime) -> DataFrame:
    """Read a raw table with an explicit schema made of its declared columns.

    The file footer tells which declared columns the extract carries; only
    those are read, and the rest are filled by :func:`conform_table`.
    """
    path = table_path(data_dir, spec.name)
    stored = set(spark.read.parquet(path).columns)
    declared = T.StructType([f for f in spec.schema.fields if f.name in stored])
    return conform_table(spark.read.schema(declared).parquet(path), spec, now)


class BatchRejected(Exception):
    """Raised when an insert batch holds a row that breaks a declared rule."""


def append_rows(
    t: Tables,
    table: str,
    rows: DataFrame,
    now: datetime.datetime,
    order_by: list[str] | None = None,
    on_invalid: str = "raise",
) -> tuple[Tables, DataFrame]:
    """Insert ``rows`` into ``table`` as one batch.

    Rows are conformed to the declared schema with defaults for omitted
    columns.  A table with a generated key numbers rows that lack one after
    the largest stored key, in ``order_by`` order (default: the batch's own
    columns).  Every declared rule is then applied to the new rows: row
    rules, references to parents, and repeats of keys or unique values among
    the new rows and against stored ones.  Any violating row rejects the
    whole batch: ``on_invalid='raise'`` raises :class:`BatchRejected`, and
    ``'return'`` gives back the unchanged bundle.  Returns the bundle with
    the table appended (or unchanged) and the violating rows with their
    ``_rules``.

    Only stored rows that share a key or unique value with the batch take
    part in the repeat checks, so a small batch does not re-audit the table.
    """
    spec = SPECS[table]
    given = set(rows.columns)
    batch = conform_table(rows, spec, now)
    if spec.generated_key and len(spec.key) == 1 and spec.key[0] not in given:
        key = spec.key[0]
        top = t[table].agg(F.max(key)).first()[0] or 0
        batch = assign_dense_ids(
            batch.drop(key), order_by or [c for c in spec.column_names if c in given], key, start=top + 1
        ).select(*spec.column_names)
    stored = t[table].select(*spec.column_names)
    groups = [list(spec.key)] + [[c] for c in spec.unique]
    touched = stored
    matched = F.lit(False)
    for i, columns in enumerate(groups):
        flag = f"_shares_{i}"
        values = batch.select(*columns).dropna().distinct().withColumn(flag, F.lit(True))
        touched = touched.join(values, columns, "left")
        matched = matched | F.col(flag).isNotNull()
    touched = touched.filter(matched).select(*spec.column_names)
    checked = touched.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    flags = row_violation_flags(t.replace(**{table: checked}), table, keep=["_new"])
    bad = flags.filter(F.col("_new") & (F.size("_rules") > 0)).drop("_new")
    if not bad.isEmpty():
        if on_invalid == "raise":
            raise BatchRejected(f"the batch for {table} breaks a declared rule")
        return t, bad
    return t.replace(**{table: stored.unionByName(batch)}), bad


LOAD_SUMMARY_SCHEMA = "table_name string, input_rows bigint, violating_rows bigint, loaded boolean"


def load_operational_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    now: datetime.datetime | None = None,
) -> DataFrame:
    """Validate and write each operational table; one row per table.

    A table with no violating row is written with its declared types.  A table
    with any is not; its violating rows and the rules that they break go to
    ``quarantine_<table>``.  Each run publishes a new version under ``out_dir``,
    so a table that is rejected has no rows from an earlier run either.
    """
    now = now or datetime.datetime(2026, 1, 1)
    frames = {s.name: read_raw(spark, data_dir, s, now) for s in OPERATIONAL}
    t = Tables(spark, None, frames)
    flagged = {s.name: row_violation_flags(t, s.name) for s in OPERATIONAL}
    # One query counts every table (eleven rows reach the driver), so the
    # tables' audits run side by side instead of one job after another.
    counts = None
    for name, df in flagged.items():
        one = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.size("_rules") > 0, 1)).alias("bad"),
        ).select(F.lit(name).alias("table_name"), "rows", "bad")
        counts = one if counts is None else counts.unionByName(one)
    summary = [(r.table_name, r.rows, r.bad, r.bad == 0) for r in counts.collect()]
    written = {
        name if loaded else f"quarantine_{name}": frames[name] if loaded else flagged[name].filter(F.size("_rules") > 0)
        for name, _, _, loaded in summary
    }
    publish(spark, out_dir, written)
    return spark.createDataFrame(summary, LOAD_SUMMARY_SCHEMA)


# Table -> column its lookups filter on; the source indexes exactly these.
CLUSTER_KEYS = {
    "products": "category_id",
    "shop_orders": "user_id",
    "order_lines": "product_id",
    "reviews": "product_id",
}


# Rows written per clustered table.
WRITE_CLUSTERED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{key}' AS cluster_key, COUNT(*) AS row_count FROM {name}"
    for name, key in CLUSTER_KEYS.items()
)


def write_clustered(df: DataFrame, path: str, key: str, num_files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``key``.

    Files then hold key ranges that meet at one key at most, and
    Parquet min/max statistics let a lookup on ``key`` skip other files and
    row groups: the columnar stand-in for a secondary index.
    """
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # The row's hash comes after the key, so that a key with very many rows is split.
    df.repartitionByRange(n, F.col(key), F.xxhash64(*df.columns)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def _load_summary_sql() -> str:
    """Per table: rows, rows breaking any declared rule, and whether it loads."""
    parts = []
    for spec in OPERATIONAL:
        name = spec.name
        conds = [f"r.{c} IS NULL" for c in spec.not_null]
        conds += [f"NOT ({CHECK_SQL[c.rule]})" for c in spec.checks]
        conds += [length_sql_condition(f"r.{c}", n) for c, n in spec.length_limits]
        conds += [
            f"(r.{ref.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ref.parent} p WHERE p.{ref.parent_key} = r.{ref.column}))"
            for ref in spec.references
        ]
        for columns in [list(spec.key)] + [[c] for c in spec.unique]:
            cols = ", ".join(columns)
            present = " AND ".join(f"{c} IS NOT NULL" for c in columns)
            match = " AND ".join(f"d.{c} = r.{c}" for c in columns)
            conds.append(
                f"EXISTS (SELECT 1 FROM (SELECT {cols} FROM {name} WHERE {present} "
                f"GROUP BY {cols} HAVING COUNT(*) > 1) d WHERE {match})"
            )
        bad = " OR ".join(f"COALESCE({c}, FALSE)" for c in conds)
        parts.append(
            f"SELECT '{name}' AS table_name, COUNT(*) AS input_rows, "
            f"COUNT(*) FILTER (WHERE _bad) AS violating_rows, COUNT(*) FILTER (WHERE _bad) = 0 AS loaded "
            f"FROM (SELECT {bad} AS _bad FROM {name} r)"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_OPERATIONAL_TABLES_SQL = _load_summary_sql()
