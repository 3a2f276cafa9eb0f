"""One record for what the source stores in several spellings.

The source compares text without regard to case and trailing blanks.  Here
comparison is exact, so values that it holds equal are brought to one form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.columns import lower_rtrim
from bazaarflow.plans.storage import cut_lineage
from bazaarflow.sources.reader import Tables

# Columns that hold one of a few codes as free text.
CODE_COLUMNS = {
    "shop_orders": ["order_status"],
    "payments": ["payment_type", "payment_status"],
    "shipments": ["shipment_status"],
    "sellers": ["country"],
    "order_requests": ["payment_type"],
}


def text_codes(t: Tables) -> DataFrame:
    """Each stored spelling of each code column, how many rows have it, and the
    spelling that most rows of its code have.

    Ties go to the first spelling in code point order; NULL is left out.  Every
    table is read once, and only distinct values are compared.
    """
    counts = []
    for name, columns in CODE_COLUMNS.items():
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns]
        values = t[name].select(F.explode(F.array(*pairs)).alias("v")).select(F.lit(name).alias("table_name"), "v.*")
        counts.append(values.filter(F.col("stored_value").isNotNull()))
    column = ["table_name", "column_name"]
    spellings = reduce(DataFrame.unionByName, counts).groupBy(*column, "stored_value").agg(F.count(F.lit(1)).alias("row_count"))
    spellings = cut_lineage(spellings.withColumn("_code", lower_rtrim(F.col("stored_value"))))
    best = F.min(F.struct((-F.col("row_count")).alias("less"), "stored_value"))
    codes = spellings.groupBy(*column, "_code").agg(best.alias("_best"))
    return spellings.join(codes, [*column, "_code"]).select(
        *column, "stored_value", F.col("_best.stored_value").alias("canonical_value"), "row_count"
    )


def with_canonical_codes(t: Tables, codes: DataFrame) -> dict[str, DataFrame]:
    """The tables with code columns, in the spellings that ``codes`` of :func:`text_codes` gives."""
    changed = codes.filter(F.col("stored_value") != F.col("canonical_value"))
    out = {}
    for name, columns in CODE_COLUMNS.items():
        table = t[name]
        for column in columns:
            # Only spellings that change are looked up; frequent ones mostly don't.
            own = changed.filter((F.col("table_name") == name) & (F.col("column_name") == column))
            own = own.select(F.col("stored_value").alias(column), F.col("canonical_value").alias("_canonical"))
            table = table.join(own, column, "left").withColumn(column, F.coalesce("_canonical", column)).drop("_canonical")
        out[name] = table.select(*t[name].columns)
    return out


def duplicate_accounts(t: Tables) -> DataFrame:
    """(user_id, kept_user_id) for every shopper whose email another one has too.

    The account registered first is kept, of equal ones that with the smallest
    id; its own row names itself.  Emails are equal regardless of case and
    trailing blanks.
    """
    accounts = t.shoppers.filter(F.col("email").isNotNull()).select(
        lower_rtrim(F.col("email")).alias("_email"), "user_id", "registration_date"
    )
    first = F.min(F.struct(F.col("registration_date").isNull().alias("undated"), "registration_date", "user_id"))
    groups = accounts.groupBy("_email").agg(first.alias("_first"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return accounts.join(groups, "_email").select("user_id", F.col("_first.user_id").alias("kept_user_id"))


def merge_accounts(t: Tables, accounts: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Move everything from merged accounts to the ones kept.

    ``accounts`` is the written result of :func:`duplicate_accounts`.  Returns
    the changed tables, and for each account merged away how many orders,
    reviews, requests and cart lines moved.  Each kept account has one cart with
    all cart lines of its group: its own oldest one, or else the oldest of all.
    """
    merged = accounts.filter(F.col("user_id") != F.col("kept_user_id"))
    tables = {"shoppers": t.shoppers.join(merged, "user_id", "left_anti").select(*t.shoppers.columns)}
    for name in ("shop_orders", "reviews", "order_requests"):
        moved = t[name].join(merged, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
        tables[name] = moved.select(*t[name].columns)

    own = t.carts.join(accounts, "user_id")
    oldest = F.min(F.struct((F.col("user_id") != F.col("kept_user_id")).alias("merged"), "created_date", "cart_id"))
    kept = own.groupBy("kept_user_id").agg(oldest.alias("_cart")).select("kept_user_id", F.col("_cart.cart_id").alias("kept_cart_id"))
    # Carts of all groups, with the one that takes over their lines.
    carts = cut_lineage(own.select("cart_id", "user_id", "kept_user_id").join(kept, "kept_user_id"))
    tables["carts"] = (
        t.carts.join(carts.select("cart_id", "kept_user_id", "kept_cart_id"), "cart_id", "left")
        .filter(F.col("kept_cart_id").isNull() | (F.col("kept_cart_id") == F.col("cart_id")))
        .withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
        .select(*t.carts.columns)
    )
    tables["cart_lines"] = (
        t.cart_lines.join(carts.select("cart_id", "kept_cart_id"), "cart_id", "left")
        .withColumn("cart_id", F.coalesce("kept_cart_id", "cart_id"))
        .select(*t.cart_lines.columns)
    )

    report = merged
    moving = {
        "orders_moved": t.shop_orders.select("user_id"),
        "reviews_moved": t.reviews.select("user_id"),
        "requests_moved": t.order_requests.select("user_id"),
        "cart_lines_moved": t.cart_lines.join(carts.select("cart_id", "user_id"), "cart_id").select("user_id"),
    }
    for column, rows in moving.items():
        counts = rows.join(merged.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(column))
        report = report.join(counts, "user_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("long"))
    return tables, report


def _codes_sql() -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{column}' AS column_name, {column} AS stored_value, COUNT(*) AS row_count "
        f"FROM {name} WHERE {column} IS NOT NULL GROUP BY {column}"
        for name, columns in CODE_COLUMNS.items()
        for column in columns
    )
    return f"""
SELECT table_name, column_name, stored_value,
       first_value(stored_value) OVER (
           PARTITION BY table_name, column_name, rtrim(lower(stored_value), ' ')
           ORDER BY row_count DESC, stored_value) AS canonical_value,
       row_count
FROM ({values})
"""


# Each stored spelling of a code, the spelling that most rows of the code have, and its rows.
HARMONISE_TEXT_CODES_SQL = _codes_sql()

# Each account merged into another with the same email, and the rows that move.
MERGE_DUPLICATE_SHOPPERS_SQL = """
WITH a AS (
  SELECT user_id, first_value(user_id) OVER (
      PARTITION BY rtrim(lower(email), ' ') ORDER BY registration_date NULLS LAST, user_id) AS kept_user_id
  FROM shoppers WHERE email IS NOT NULL)
SELECT user_id, kept_user_id,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.user_id = a.user_id) AS orders_moved,
       (SELECT COUNT(*) FROM reviews r WHERE r.user_id = a.user_id) AS reviews_moved,
       (SELECT COUNT(*) FROM order_requests q WHERE q.user_id = a.user_id) AS requests_moved,
       (SELECT COUNT(*) FROM cart_lines l JOIN carts c ON l.cart_id = c.cart_id WHERE c.user_id = a.user_id) AS cart_lines_moved
FROM a WHERE user_id <> kept_user_id
"""
