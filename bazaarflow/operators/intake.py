"""Taking rows in under the declared rules, keeping what is valid.

The source checks each insert against the rows that it has accepted so far.
A rejected row therefore frees its key and its unique values for later rows,
and rows that refer to it are rejected too.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.integrity import check_rules, length_rules, missing_parents, null_rules, repeated_values
from bazaarflow.plans.admission import admit_in_order
from bazaarflow.plans.identity import assign_dense_ids
from bazaarflow.plans.storage import cut_lineage, write_table
from bazaarflow.sources.reader import Tables
from bazaarflow.sources.schemas import OPERATIONAL, SHOPPERS, SPECS, TableSpec, key_text


def _broken_rules(spec: TableSpec) -> list[Column]:
    """The name of each row rule that a row breaks, else NULL."""
    return [F.when(fails, F.lit(rule)) for rule, fails in null_rules(spec) + check_rules(spec) + length_rules(spec)]


def _with_rules(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_rules``: the row rules that each breaks, and its references to no accepted row."""
    broken = _broken_rules(spec)
    for ref in spec.references:
        missing = f"_no_{ref.column}"
        # Stored first: Spark then sees how few they are, and sends them to the rows instead of moving all rows.
        orphaned = cut_lineage(missing_parents(rows, ref, accepted[ref.parent]))
        rows = rows.join(orphaned.withColumn(missing, F.lit(True)), ref.column, "left")
        broken.append(F.when(F.col(missing), F.lit(f"foreign_key:{ref.column}")))
    return rows.select(*spec.column_names, F.array_compact(F.array(*broken)).alias("_rules"))


def accept_rows(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` one by one in key order: those accepted, and those rejected.

    ``accepted`` has the accepted rows of every table that this one refers to.
    Rejected rows have ``_rules``, what each breaks, and ``_copies``, how many
    equal rows it stands for.  Of several valid rows with one key, the order
    among them is that of a hash of the whole row.
    """
    checked = _with_rules(rows, spec, accepted)
    single = {"primary_key": list(spec.key)} | {f"unique:{c}": [c] for c in spec.unique}
    valid = checked.filter(F.size("_rules") == 0)
    shares = F.lit(False)
    for i, columns in enumerate(single.values()):
        repeated = cut_lineage(repeated_values(checked.filter(F.size("_rules") == 0), columns).select(*columns))
        valid = valid.join(repeated.withColumn(f"_shares_{i}", F.lit(True)), columns, "left")
        shares = shares | F.col(f"_shares_{i}").isNotNull()
    valid = valid.select(*spec.column_names, shares.alias("_shares"))
    # Equal rows are counted, so that one repeated very often stays one row.
    contested = cut_lineage(
        valid.filter("_shares")
        .groupBy(*spec.column_names)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("claimant", F.struct(*spec.key, F.xxhash64(*spec.column_names).alias("_row")))
    )
    taken, invalid = valid.filter("not _shares").drop("_shares"), checked.filter(F.size("_rules") > 0).withColumn("_copies", F.lit(1).cast("long"))
    if contested.isEmpty():
        return taken, invalid
    values = [F.struct(F.lit(rule).alias("rule"), key_text(*columns).alias("held")) for rule, columns in single.items()]
    claims = contested.select("claimant", F.explode(F.array(*values)).alias("value"))
    settled = contested.join(admit_in_order(claims), "claimant")
    settled = settled.select(*spec.column_names, "_copies", F.col("blocked_by.rule").alias("_blocked_by"))
    first = F.col("_blocked_by").isNull()
    refused = settled.select(
        *spec.column_names,
        F.array(F.coalesce("_blocked_by", F.lit("primary_key"))).alias("_rules"),
        F.when(first, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_copies"),
    )
    return (
        taken.unionByName(settled.filter(first).select(*spec.column_names)),
        invalid.unionByName(refused.filter(F.col("_copies") > 0)),
    )


def accept_tables(t: Tables, folder: str) -> dict[str, str]:
    """Insert all operational tables row by row, parents first, and write them to ``folder``.

    Returns the path of each table's accepted rows, under its name, and of its
    rejected ones as ``rejected_<table>``.  Tables that don't refer to each
    other are loaded side by side.
    """
    paths: dict[str, str] = {}
    accepted: dict[str, DataFrame] = {}

    def load(spec: TableSpec) -> None:
        for name, rows in zip((spec.name, f"rejected_{spec.name}"), accept_rows(t[spec.name], spec, accepted)):
            paths[name] = f"{folder}/{name}"
            write_table(rows, paths[name])

    waiting = list(OPERATIONAL)
    with ThreadPoolExecutor() as pool:
        while waiting:
            ready = [spec for spec in waiting if all(ref.parent in accepted for ref in spec.references)]
            list(pool.map(load, ready))
            accepted.update({spec.name: t.spark.read.parquet(paths[spec.name]) for spec in ready})
            waiting = [spec for spec in waiting if spec not in ready]
    return paths


def rejected_by_key(rejected: dict[str, DataFrame]) -> DataFrame:
    """Per table and primary key, how many of the table's rows were rejected."""
    counts = [
        rows.groupBy(SPECS[name].row_key().alias("row_key"))
        .agg(F.sum("_copies").alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "row_key", "rejected_rows")
        for name, rows in rejected.items()
    ]
    return reduce(DataFrame.unionByName, counts)


@dataclass
class AppendedBatches:
    """What appending daily batches of shoppers gave."""

    #: user_id, accepted, new_user_id (NULL if rejected), one row for each that arrived.
    outcomes: DataFrame
    #: The accepted shoppers under their new ids.
    new_rows: DataFrame


def append_daily_batches(stored: DataFrame, arriving: DataFrame) -> AppendedBatches:
    """Append shoppers to ``stored`` in batches by day of registration, each whole or not at all.

    A batch is rejected if one of its rows breaks a rule of its own, or if an
    email in it repeats within the batch, among the stored rows or in an earlier
    batch that was accepted.  Accepted rows are numbered after the largest stored
    id by time of registration, then by the id that they arrived with.
    """
    rows = cut_lineage(
        arriving.select(
            *SHOPPERS.column_names,
            F.to_date("registration_date").alias("_day"),
            (F.size(F.array_compact(F.array(*_broken_rules(SHOPPERS)))) > 0).alias("_invalid"),
        )
    )
    emails = rows.groupBy("_day", "email").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_invalid").alias("_invalid"))
    known = stored.select("email").distinct().withColumn("_stored", F.lit(True))
    emails = cut_lineage(emails.join(known, "email", "left"))
    spoilt = emails.filter(F.col("_invalid") | (F.col("_n") > 1) | F.col("_stored").isNotNull())
    # One row a day, however many shoppers there are; a day may be NULL.
    days = emails.select("_day").distinct()
    spoilt_days = spoilt.select(F.col("_day").alias("_spoilt")).distinct()
    sound = cut_lineage(days.join(spoilt_days, F.col("_day").eqNullSafe(F.col("_spoilt")), "left_anti"))
    offered = emails.join(F.broadcast(sound), "_day")
    repeated = offered.groupBy("email").count().filter(F.col("count") > 1)
    claims = offered.join(repeated, "email", "left_semi").select(F.col("_day").alias("claimant"), F.col("email").alias("value"))
    refused = admit_in_order(claims).filter(F.col("blocked_by").isNotNull())
    accepted_days = cut_lineage(sound.join(refused.select(F.col("claimant").alias("_day")), "_day", "left_anti"))
    accepted = rows.join(F.broadcast(accepted_days), "_day").select(*SHOPPERS.column_names)
    top = stored.agg(F.max("user_id")).first()[0] or 0
    numbered = cut_lineage(assign_dense_ids(accepted, ["registration_date", "user_id"], "new_user_id", start=top + 1))
    rejected = rows.join(F.broadcast(accepted_days), "_day", "left_anti")
    outcomes = numbered.select("user_id", F.lit(True).alias("accepted"), "new_user_id").unionByName(
        rejected.select("user_id", F.lit(False).alias("accepted"), F.lit(None).cast("long").alias("new_user_id"))
    )
    renumbered = numbered.withColumn("user_id", F.col("new_user_id")).select(*SHOPPERS.column_names)
    return AppendedBatches(outcomes, renumbered)
