"""Integrity audits against the source's declared rules.

The extracts are not validated, so every declared rule becomes an audit that
returns one ``(table_name, rule, row_key)`` row per violation; an empty result
means the data is valid.  Row-level rules of a table (NOT NULL, checks, text
lengths) are evaluated in a single scan of that table; key, unique and
reference rules are aggregations and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import longer_than, lower_rtrim
from bazaarflow.plans.identity import input_bytes
from bazaarflow.plans.parts import num_parts
from bazaarflow.sources.reader import Tables
from bazaarflow.sources.schemas import OPERATIONAL, SPECS, Reference, TableSpec

AUDIT_COLUMNS = ["table_name", "rule", "row_key"]
#: Stored size of a table from which its keys are too many to send to every executor, about.
LARGE_BYTES = 64 << 20


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null]


def check_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    # A NULL makes the negated predicate NULL, which is not a violation.
    return [(c.rule, ~c.predicate(F.col(c.column))) for c in spec.checks]


def length_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"length:{c}", longer_than(F.col(c), n)) for c, n in spec.length_limits]


def row_rule_hits(df: DataFrame, spec: TableSpec, rules: list[tuple[str, Column]]) -> DataFrame | None:
    """One row per (input row, failing rule), from one pass over ``df``."""
    if not rules:
        return None
    hits = F.array_compact(F.array(*[F.when(fail, F.lit(rule)) for rule, fail in rules]))
    return (
        df.select(spec.row_key().alias("row_key"), hits.alias("_hits"))
        .filter(F.size("_hits") > 0)
        .select(F.lit(spec.name).alias("table_name"), F.explode("_hits").alias("rule"), "row_key")
    )


def _row_audit(t: Tables, rules_of, specs=OPERATIONAL) -> DataFrame:
    frames = [row_rule_hits(t[s.name], s, rules_of(s)) for s in specs]
    return _union([f for f in frames if f is not None]).select(*AUDIT_COLUMNS)


def null_violations(t: Tables) -> DataFrame:
    """NULLs in NOT NULL and key columns of the eleven operational tables."""
    return _row_audit(t, null_rules)


def check_violations(t: Tables) -> DataFrame:
    """Rows breaking price, stock, quantity and rating checks."""
    return _row_audit(t, check_rules, [s for s in OPERATIONAL if s.checks])


def type_bound_violations(t: Tables) -> DataFrame:
    """Text longer than its declared length, in UTF-16 code units."""
    return _row_audit(t, length_rules, [s for s in OPERATIONAL if s.length_limits])


def without_parent(rows: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """``rows`` with a reference that no row of ``parent`` has as its key.

    Keys of large parents are looked up where they are dealt out.  A task then
    holds its share of them, once each, and sorts none of the rows.
    """
    known = parent.select(F.col(ref.parent_key).alias("_parent_key"))
    if ref.parent == "shop_orders":  # few rows share an order; a shopper or product may have very many
        parts = num_parts(rows, parent)
        rows, known = rows.repartition(parts, ref.column), known.repartition(parts, "_parent_key").hint("shuffle_hash")
    elif input_bytes(parent) > LARGE_BYTES:
        known = known.hint("shuffle_hash")
    return rows.filter(F.col(ref.column).isNotNull()).join(known, F.col(ref.column) == F.col("_parent_key"), "left_anti")


def missing_parents(rows: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """Values of a reference in ``rows`` that no row of ``parent`` has, once each.

    Only keys are moved, not the rows that hold them."""
    values = rows.select(ref.column)
    if ref.parent == "shop_orders":
        return without_parent(values, ref, parent).distinct()
    return without_parent(values.distinct(), ref, parent)


def foreign_key_hits(t: Tables, spec: TableSpec) -> list[DataFrame]:
    return [
        without_parent(t[spec.name].select(*dict.fromkeys([*spec.key, ref.column])), ref, t[ref.parent]).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(f"foreign_key:{ref.column}").alias("rule"),
            spec.row_key().alias("row_key"),
        )
        for ref in spec.references
    ]


def foreign_key_violations(t: Tables) -> DataFrame:
    """Rows whose non-NULL reference matches no parent key."""
    return _union([f for s in OPERATIONAL for f in foreign_key_hits(t, s)])


def repeated_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` held by two or more rows; NULL parts skipped."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (
        df.filter(present)
        .select(*columns)
        .repartition(num_parts(df), *columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def primary_key_violations(t: Tables) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    frames = [
        repeated_values(t[s.name], list(s.key)).select(
            F.lit(s.name).alias("table_name"),
            F.lit("primary_key").alias("rule"),
            s.row_key().alias("row_key"),
            "row_count",
        )
        for s in OPERATIONAL
    ]
    return _union(frames)


def unique_violations(t: Tables) -> DataFrame:
    """Values repeated in a declared unique column, compared exactly."""
    frames = [
        repeated_values(t[s.name], [c]).select(
            F.lit(s.name).alias("table_name"),
            F.lit(f"unique:{c}").alias("rule"),
            F.col(c).cast("string").alias("row_key"),
            "row_count",
        )
        for s in OPERATIONAL
        for c in s.unique
    ]
    return _union(frames)


def audit_integrity(t: Tables) -> DataFrame:
    """Every audit in one report; row-level rules share one scan per table."""
    row_level = _row_audit(
        t, lambda s: null_rules(s) + check_rules(s) + length_rules(s)
    )
    return _union(
        [
            row_level,
            foreign_key_violations(t),
            primary_key_violations(t).select(*AUDIT_COLUMNS),
            unique_violations(t).select(*AUDIT_COLUMNS),
        ]
    )


def duplicate_emails_ignoring_case(t: Tables) -> DataFrame:
    """Emails that repeat once lower-cased and stripped of trailing blanks.

    Keys are counted first (partial aggregation), and only shoppers whose
    key is held twice or more have their ids gathered into the result's
    list, so unique emails never travel as lists through the shuffle.
    """
    keyed = t.shoppers.filter(F.col("email").isNotNull()).select(
        lower_rtrim(F.col("email")).alias("email_key"), "user_id"
    )
    repeated = (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("shopper_count"))
        .filter(F.col("shopper_count") >= 2)
    )
    ids = (
        keyed.join(repeated.select("email_key"), "email_key", "left_semi")
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"))
    )
    return repeated.join(ids, "email_key").select("email_key", "shopper_count", "user_ids")


def row_violation_flags(t: Tables, name: str, keep: list[str] | None = None) -> DataFrame:
    """The table's rows, each with ``_rules``: the rules it breaks.

    Combines row-level rules, references, repeated keys and repeated unique
    values; used by the loader, which rejects a table holding any such row.
    Columns named in ``keep`` are carried through beside the declared ones.

    Row-level rules are judged before the joins.  So a caller who only counts
    rows moves keys and short lists through them, not the texts.
    """
    spec = SPECS[name]
    checks = null_rules(spec) + check_rules(spec) + length_rules(spec)
    df = t[name].withColumn("_row_rules", F.array_compact(F.array(*[F.when(fail, F.lit(rule)) for rule, fail in checks])))
    rule_cols = []
    for ref in spec.references:
        flag = f"_has_{ref.column}"
        parent = (
            t[ref.parent]
            .select(F.col(ref.parent_key).alias(ref.column))
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        df = df.join(parent, ref.column, "left")
        rule_cols.append(
            F.when(F.col(ref.column).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{ref.column}"))
        )
    for columns, rule in [(list(spec.key), "primary_key")] + [([c], f"unique:{c}") for c in spec.unique]:
        flag = f"_repeat_{'_'.join(columns)}"
        repeats = repeated_values(t[name], columns).select(*columns, F.lit(True).alias(flag))
        df = df.join(repeats, columns, "left")
        rule_cols.append(F.when(F.col(flag).isNotNull(), F.lit(rule)))
    rules = F.concat("_row_rules", F.array_compact(F.array(*rule_cols)))
    return df.select(*spec.column_names, *(keep or []), rules.alias("_rules"))


def _sql_key(spec: TableSpec) -> str:
    return " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in spec.key)


def _null_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, 'not_null:{c}' AS rule, {_sql_key(s)} AS row_key "
        f"FROM {s.name} WHERE {c} IS NULL"
        for s in OPERATIONAL
        for c in s.not_null
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_SQL = {
    "check:price": "price >= 0",
    "check:stock_qty": "stock_qty >= 0",
    "check:quantity": "quantity > 0",
    "check:rating": "rating BETWEEN 1 AND 5",
}


def _check_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, '{c.rule}' AS rule, {_sql_key(s)} AS row_key "
        f"FROM {s.name} WHERE NOT ({CHECK_SQL[c.rule]})"
        for s in OPERATIONAL
        for c in s.checks
    ]
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, 'foreign_key:{r.column}' AS rule, {_sql_key(s)} AS row_key "
        f"FROM {s.name} c WHERE {r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = c.{r.column})"
        for s in OPERATIONAL
        for r in s.references
    ]
    return "\nUNION ALL\n".join(parts)


def _pk_sql() -> str:
    parts = []
    for s in OPERATIONAL:
        cols = ", ".join(s.key)
        present = " AND ".join(f"{k} IS NOT NULL" for k in s.key)
        parts.append(
            f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, {_sql_key(s)} AS row_key, "
            f"COUNT(*) AS row_count FROM {s.name} WHERE {present} GROUP BY {cols} HAVING COUNT(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, 'unique:{c}' AS rule, CAST({c} AS VARCHAR) AS row_key, "
        f"COUNT(*) AS row_count FROM {s.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
        for s in OPERATIONAL
        for c in s.unique
    ]
    return "\nUNION ALL\n".join(parts)


def length_sql_condition(column: str, limit: int) -> str:
    """SQL test that text has more than ``limit`` UTF-16 units: characters,
    plus one for each character outside the Basic Multilingual Plane (what
    remains once BMP characters are removed)."""
    return f"length({column}) + length(regexp_replace({column}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')) > {limit}"


def _length_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, 'length:{c}' AS rule, {_sql_key(s)} AS row_key "
        f"FROM {s.name} WHERE {length_sql_condition(c, n)}"
        for s in OPERATIONAL
        for c, n in s.length_limits
    ]
    return "\nUNION ALL\n".join(parts)


# The audits as plain SQL over tables registered under their own names.
NULL_VIOLATIONS_SQL = _null_sql()
CHECK_VIOLATIONS_SQL = _check_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()
PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()
UNIQUE_VIOLATIONS_SQL = _unique_sql()
TYPE_BOUND_VIOLATIONS_SQL = _length_sql()
AUDIT_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [
        NULL_VIOLATIONS_SQL,
        CHECK_VIOLATIONS_SQL,
        TYPE_BOUND_VIOLATIONS_SQL,
        FOREIGN_KEY_VIOLATIONS_SQL,
        f"SELECT table_name, rule, row_key FROM ({PRIMARY_KEY_VIOLATIONS_SQL})",
        f"SELECT table_name, rule, row_key FROM ({UNIQUE_VIOLATIONS_SQL})",
    ]
)

DUPLICATE_EMAILS_IGNORING_CASE_SQL = """
SELECT rtrim(lower(email), ' ') AS email_key, COUNT(*) AS shopper_count, list_sort(list(user_id)) AS user_ids
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""
