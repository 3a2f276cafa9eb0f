"""The dimensional warehouse: eight dimensions and three facts.

Entity dimensions are copies of the operational rows (a load overwrites and
keeps no history).  Lookup dimensions number their distinct values 1, 2, ...
in code point order, so a new value may renumber them: lookups and facts are
always rebuilt together.  Fact keys follow the source key order and are
assigned with a chunked numbering, never a single-partition window.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions.columns import date_id, days_between_dates, line_amount, longer_than
from bazaarflow.operators.integrity import length_sql_condition
from bazaarflow.operators.sales import order_line_totals, sales_rows
from bazaarflow.plans.identity import assign_dense_ids
from bazaarflow.plans.storage import cut_lineage
from bazaarflow.sources.reader import Tables
from bazaarflow.sources.warehouse_schemas import WAREHOUSE_SPECS

DIMENSIONS = (
    "dim_user",
    "dim_seller",
    "dim_category",
    "dim_product",
    "dim_date",
    "dim_payment_type",
    "dim_payment_status",
    "dim_shipment_status",
)
FACTS = ("fact_sales", "fact_payment", "fact_shipment")
WAREHOUSE_TABLES = DIMENSIONS + FACTS
#: Dimensions that can be too large to send to every task.
GROWING = ("dim_user", "dim_product")

# First column of each table is its key.
KEYS = {
    "dim_user": "user_id",
    "dim_seller": "seller_id",
    "dim_category": "category_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "dim_payment_type": "payment_type_id",
    "dim_payment_status": "payment_status_id",
    "dim_shipment_status": "shipment_status_id",
    "fact_sales": "sales_id",
    "fact_payment": "payment_fact_id",
    "fact_shipment": "shipment_fact_id",
}

# (table, column, dimension) for every reference a fact or dimension holds.
REFERENCES = (
    ("dim_product", "category_id", "dim_category"),
    ("dim_product", "seller_id", "dim_seller"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "user_id", "dim_user"),
    ("fact_sales", "seller_id", "dim_seller"),
    ("fact_sales", "category_id", "dim_category"),
    ("fact_sales", "date_id", "dim_date"),
    ("fact_payment", "payment_type_id", "dim_payment_type"),
    ("fact_payment", "payment_status_id", "dim_payment_status"),
    ("fact_payment", "date_id", "dim_date"),
    ("fact_shipment", "shipment_status_id", "dim_shipment_status"),
    ("fact_shipment", "date_id", "dim_date"),
)

# Facts are written in folders by month of their date key and sorted by the date
# key in each file, so Parquet statistics on date_id skip the days that a query
# leaves out, and a filter on the month skips folders.
FACT_PARTITION = "date_month"


def month_of(date_id: str | Column) -> Column:
    """The partition of a date key."""
    return F.floor((F.col(date_id) if isinstance(date_id, str) else date_id) / 100).cast("int")


def _total_amount() -> Column:
    return line_amount(F.col("unit_price"), F.col("quantity")).cast("decimal(21,2)")


def for_writing(fact: DataFrame) -> DataFrame:
    """A fact laid out for its date-partitioned write.

    Range bounds include the fact's own key (its first column) after the
    date, so the rows of one very busy day, or the undated rows of unpaid
    payments, are split over several write tasks instead of landing in one.
    The sort begins with the partition column, as a partitioned write sorts
    anew by that column otherwise.  The month and the amount follow from other
    columns, so they are worked out where the rows have arrived.
    """
    order = ["date_id", fact.columns[0]]
    given = [c for c in fact.columns if c != "total_amount"]
    moved = fact.select(*given).repartitionByRange(*order).withColumn(FACT_PARTITION, month_of("date_id"))
    rows = moved.sortWithinPartitions(FACT_PARTITION, *order)
    if "total_amount" in fact.columns:
        rows = rows.withColumn("total_amount", _total_amount())
    return rows.select(*fact.columns, FACT_PARTITION)


def dim_user(t: Tables) -> DataFrame:
    """Shoppers with 'first last' (NULL if a part is NULL); no password hash."""
    return t.shoppers.select(
        "user_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "first_name",
        "last_name",
        "email",
        "phone",
        F.to_date("registration_date").alias("registration_date"),
    )


def dim_seller(t: Tables) -> DataFrame:
    return t.sellers.select("seller_id", "name", "country", "rating_avg")


def dim_category(t: Tables) -> DataFrame:
    return t.categories.select("category_id", "name", "description")


def dim_product(t: Tables) -> DataFrame:
    return t.products.select(
        "product_id", "name", "description", "price", "stock_qty", "rating_avg", "category_id", "seller_id"
    )


def dim_date(t: Tables) -> DataFrame:
    """Every day from the first to the last order, payment or shipment date."""
    bounds = (
        t.shop_orders.select(F.to_date("order_date").alias("d"))
        .unionByName(t.payments.select(F.to_date("paid_at").alias("d")))
        .unionByName(t.shipments.select(F.to_date("shipped_at").alias("d")))
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .filter(F.col("lo").isNotNull())
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        date_id(F.col("full_date")).alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("weekday_name"),
    )


DIM_DATE_SQL = """
WITH b AS (
  SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
    SELECT CAST(order_date AS DATE) d FROM shop_orders UNION ALL
    SELECT CAST(paid_at AS DATE) FROM payments UNION ALL
    SELECT CAST(shipped_at AS DATE) FROM shipments)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(day(full_date) AS INTEGER) AS day, strftime(full_date, '%A') AS weekday_name
FROM days
"""


def _lookup(df: DataFrame, column: str, id_col: str, name_col: str) -> DataFrame:
    """Distinct non-NULL values numbered 1, 2, ... in code point order.

    The window runs over distinct status or type names only, a few rows.
    """
    distinct = df.select(F.col(column).alias(name_col)).filter(F.col(name_col).isNotNull()).distinct()
    return distinct.select(
        F.row_number().over(Window.orderBy(name_col)).cast("long").alias(id_col), name_col
    )


def dim_payment_type(t: Tables) -> DataFrame:
    return _lookup(t.payments, "payment_type", "payment_type_id", "payment_type_name")


def dim_payment_status(t: Tables) -> DataFrame:
    return _lookup(t.payments, "payment_status", "payment_status_id", "payment_status_name")


def dim_shipment_status(t: Tables) -> DataFrame:
    return _lookup(t.shipments, "shipment_status", "shipment_status_id", "shipment_status_name")


def _lookup_sql(table: str, column: str, id_col: str, name_col: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {column}) AS BIGINT) AS {id_col}, {column} AS {name_col}
FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL)
"""


DIM_PAYMENT_TYPE_SQL = _lookup_sql("payments", "payment_type", "payment_type_id", "payment_type_name")
DIM_PAYMENT_STATUS_SQL = _lookup_sql("payments", "payment_status", "payment_status_id", "payment_status_name")
DIM_SHIPMENT_STATUS_SQL = _lookup_sql("shipments", "shipment_status", "shipment_status_id", "shipment_status_name")

FACT_SALES_COLUMNS = [
    "sales_id",
    "order_id",
    "product_id",
    "user_id",
    "seller_id",
    "category_id",
    "date_id",
    "quantity",
    "unit_price",
    "total_amount",
]


def fact_sales_rows(t: Tables) -> DataFrame:
    """Sales fact rows without their key, in any order."""
    return sales_rows(t).select(
        "order_id",
        "product_id",
        "user_id",
        "seller_id",
        "category_id",
        date_id(F.col("order_date")).alias("date_id"),
        "quantity",
        "unit_price",
        F.col("amount").cast("decimal(21,2)").alias("total_amount"),
    )


def fact_sales(t: Tables, first_id: int = 1, rows: DataFrame | None = None) -> DataFrame:
    """One row per order line with a known order and product, keyed in
    (order_id, product_id) order from ``first_id``."""
    rows = fact_sales_rows(t) if rows is None else rows
    # The amount follows from price and quantity, so it needn't be moved and written with the keys.
    keyed = assign_dense_ids(rows.drop("total_amount"), ["order_id", "product_id"], "sales_id", start=first_id)
    return keyed.withColumn("total_amount", _total_amount()).select(*FACT_SALES_COLUMNS)


def with_paid_amounts(t: Tables, payments: DataFrame) -> DataFrame:
    """``payments`` with date_id and paid_amount (the order's total), both NULL until paid."""
    orders = (
        t.shop_orders.select("order_id", "total_amount")
        .join(order_line_totals(t.order_lines), "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("lines_total").cast("decimal(12,2)"), F.col("total_amount")).alias("_order_total"),
        )
    )
    paid = F.col("paid_at").isNotNull()
    return (
        payments.join(orders, "order_id", "left")
        .withColumn("date_id", F.when(paid, date_id(F.col("paid_at"))))
        .withColumn("paid_amount", F.when(paid, F.col("_order_total")).cast("decimal(12,2)"))
    )


def fact_payment(t: Tables, payment_types: DataFrame | None = None, payment_statuses: DataFrame | None = None) -> DataFrame:
    """Payments with lookup keys; dated and valued (order total) once paid."""
    payment_types = dim_payment_type(t) if payment_types is None else payment_types
    payment_statuses = dim_payment_status(t) if payment_statuses is None else payment_statuses
    # Lookups have a few rows, and their keys are shorter to move than names.
    payments = (
        t.payments.join(F.broadcast(payment_types), F.col("payment_type") == F.col("payment_type_name"), "left")
        .join(F.broadcast(payment_statuses), F.col("payment_status") == F.col("payment_status_name"), "left")
        .select("payment_id", "order_id", "payment_type_id", "payment_status_id", "paid_at")
    )
    keyed = assign_dense_ids(payments, ["payment_id"], "payment_fact_id")
    return (
        with_paid_amounts(t, keyed)
        .select(
            "payment_fact_id", "payment_id", "order_id", "payment_type_id", "payment_status_id", "date_id", "paid_amount"
        )
    )


def with_delivery_days(t: Tables, shipments: DataFrame) -> DataFrame:
    """``shipments`` with date_id and delivery_days (order to dispatch), both NULL until dispatched."""
    shipped = F.col("shipped_at").isNotNull()
    days = days_between_dates(F.col("order_date"), F.col("shipped_at"))
    return (
        shipments.join(t.shop_orders.select("order_id", "order_date"), "order_id", "left")
        .withColumn("date_id", F.when(shipped, date_id(F.col("shipped_at"))))
        .withColumn("delivery_days", F.when(shipped, days).cast("int"))
    )


def fact_shipment(t: Tables, shipment_statuses: DataFrame | None = None) -> DataFrame:
    """Shipments with a status key, dispatch date and days from order to dispatch."""
    shipment_statuses = dim_shipment_status(t) if shipment_statuses is None else shipment_statuses
    shipments = t.shipments.join(
        F.broadcast(shipment_statuses), F.col("shipment_status") == F.col("shipment_status_name"), "left"
    ).select("shipment_id", "order_id", "shipment_status_id", "shipped_at")
    keyed = assign_dense_ids(shipments, ["shipment_id"], "shipment_fact_id")
    return with_delivery_days(t, keyed).select(
        "shipment_fact_id", "shipment_id", "order_id", "shipment_status_id", "date_id", "delivery_days"
    )


def build_warehouse(t: Tables, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named tables (default: all eleven).  Facts use the same lookup
    frames as the dimensions built beside them, so their keys agree.
    Facts are numbered side by side."""
    payment_types = dim_payment_type(t)
    payment_statuses = dim_payment_status(t)
    shipment_statuses = dim_shipment_status(t)
    builders = {
        "dim_user": lambda: dim_user(t),
        "dim_seller": lambda: dim_seller(t),
        "dim_category": lambda: dim_category(t),
        "dim_product": lambda: dim_product(t),
        "dim_date": lambda: dim_date(t),
        "dim_payment_type": lambda: payment_types,
        "dim_payment_status": lambda: payment_statuses,
        "dim_shipment_status": lambda: shipment_statuses,
        "fact_sales": lambda: fact_sales(t),
        "fact_payment": lambda: fact_payment(t, payment_types, payment_statuses),
        "fact_shipment": lambda: fact_shipment(t, shipment_statuses),
    }
    names = names or WAREHOUSE_TABLES
    with ThreadPoolExecutor() as pool:
        return dict(zip(names, pool.map(lambda name: builders[name](), names)))


def with_referenced(table: str) -> list[str]:
    """``table`` and every dimension it references, directly or through one."""
    names = [table]
    for name in names:
        for child, _, dim in REFERENCES:
            if child == name and dim not in names:
                names.append(dim)
    return names


def warehouse_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and dangling references in a built warehouse, or in
    the part of one given: rules over tables not given are skipped."""
    frames = []
    for name, key in KEYS.items():
        if name not in tables:
            continue
        df = tables[name]
        frames.append(
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.col(key).cast("string").alias("row_key"),
            )
        )
    for name, column, dim in REFERENCES:
        if name not in tables or dim not in tables:
            continue
        df = tables[name]
        parent = tables[dim].select(F.col(KEYS[dim]).alias("_parent"))
        if name == "fact_sales":
            row_key = F.concat(F.col("order_id").cast("string"), F.lit(","), F.col("product_id").cast("string"))
        else:
            row_key = F.col(KEYS[name]).cast("string")
        if name in FACTS and dim in GROWING:
            # Only keys are moved.  Those missing are stored first, as Spark then sees how few they are.
            keys = df.select(F.col(column).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
            missing = cut_lineage(keys.join(parent, F.col("_key") == F.col("_parent"), "left_anti"))
            dangling = df.join(missing, F.col(column) == F.col("_key"), "left_semi")
        else:
            dangling = df.filter(F.col(column).isNotNull()).join(parent, F.col(column) == F.col("_parent"), "left_anti")
        frames.append(
            dangling.select(
                F.lit(name).alias("table_name"),
                F.lit(f"foreign_key:{column}").alias("rule"),
                row_key.alias("row_key"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of the given warehouse tables: its declared type and text length,
    how many rows have NULL in it, and how many break its declaration.

    Those are rows with text that is too long, in UTF-16 code units, or without
    a value in the table's first column, its key.  Each table is read once.
    """
    frames = []
    for name, df in tables.items():
        spec = WAREHOUSE_SPECS[name]
        rows = []
        for c in spec.columns:
            missing = F.count(F.when(F.col(c.name).isNull(), 1))
            if c.name in spec.key:
                broken = missing
            else:
                broken = F.count(F.when(longer_than(F.col(c.name), c.max_length), 1)) if c.max_length else F.lit(0).cast("long")
            rows.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c.name).alias("column_name"),
                    F.lit(c.dtype.simpleString()).alias("data_type"),
                    F.lit(c.max_length).cast("int").alias("max_length"),
                    missing.alias("null_rows"),
                    broken.alias("violations"),
                )
            )
        frames.append(df.agg(F.array(*rows).alias("_columns")).select(F.inline("_columns")))
    return reduce(DataFrame.unionByName, frames)


# SQL statements of the facts and of the audit over the operational tables,
# used to cross-check the DataFrame plans.  Sales fact keys are not stated:
# rows tied on (order_id, product_id) may differ and take their keys in any
# order, so the sales rows are given without their key.

FACT_SALES_ROWS_SQL = """
SELECT l.order_id, l.product_id, o.user_id, p.seller_id, p.category_id,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_id,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS total_amount
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
"""

FACT_PAYMENT_SQL = f"""
WITH lt AS (SELECT order_id, SUM(unit_price * quantity) AS lines_total FROM order_lines GROUP BY order_id),
o AS (SELECT s.order_id, COALESCE(CAST(lt.lines_total AS DECIMAL(12,2)), s.total_amount) AS order_total
      FROM shop_orders s LEFT JOIN lt ON s.order_id = lt.order_id),
pt AS ({DIM_PAYMENT_TYPE_SQL}),
ps AS ({DIM_PAYMENT_STATUS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.payment_id) AS BIGINT) AS payment_fact_id,
       p.payment_id, p.order_id, pt.payment_type_id, ps.payment_status_id,
       CASE WHEN p.paid_at IS NOT NULL THEN CAST(strftime(p.paid_at, '%Y%m%d') AS INTEGER) END AS date_id,
       CASE WHEN p.paid_at IS NOT NULL THEN CAST(o.order_total AS DECIMAL(12,2)) END AS paid_amount
FROM payments p
LEFT JOIN o ON p.order_id = o.order_id
LEFT JOIN pt ON p.payment_type = pt.payment_type_name
LEFT JOIN ps ON p.payment_status = ps.payment_status_name
"""

FACT_SHIPMENT_SQL = f"""
WITH st AS ({DIM_SHIPMENT_STATUS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.shipment_id) AS BIGINT) AS shipment_fact_id,
       s.shipment_id, s.order_id, st.shipment_status_id,
       CASE WHEN s.shipped_at IS NOT NULL THEN CAST(strftime(s.shipped_at, '%Y%m%d') AS INTEGER) END AS date_id,
       CASE WHEN s.shipped_at IS NOT NULL
            THEN CAST(CAST(s.shipped_at AS DATE) - CAST(o.order_date AS DATE) AS INTEGER) END AS delivery_days
FROM shipments s
LEFT JOIN shop_orders o ON s.order_id = o.order_id
LEFT JOIN st ON s.shipment_status = st.shipment_status_name
"""


DIM_USER_SQL = """
SELECT user_id, first_name || ' ' || last_name AS full_name, first_name, last_name, email, phone,
       CAST(registration_date AS DATE) AS registration_date
FROM shoppers
"""

DIM_SELLER_SQL = "SELECT seller_id, name, country, rating_avg FROM sellers"

DIM_CATEGORY_SQL = "SELECT category_id, name, description FROM categories"

DIM_PRODUCT_SQL = """
SELECT product_id, name, description, price, stock_qty, rating_avg, category_id, seller_id FROM products
"""


def _integrity_sql() -> str:
    tables = {
        "dim_user": "SELECT user_id FROM shoppers",
        "dim_seller": "SELECT seller_id FROM sellers",
        "dim_category": "SELECT category_id FROM categories",
        "dim_product": "SELECT product_id, category_id, seller_id FROM products",
        "dim_date": DIM_DATE_SQL,
        "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
        "dim_payment_status": DIM_PAYMENT_STATUS_SQL,
        "dim_shipment_status": DIM_SHIPMENT_STATUS_SQL,
        "fact_sales": "SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_id, product_id) AS BIGINT) AS sales_id, * "
        f"FROM ({FACT_SALES_ROWS_SQL})",
        "fact_payment": FACT_PAYMENT_SQL,
        "fact_shipment": FACT_SHIPMENT_SQL,
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    parts = [
        f"SELECT '{name}' AS table_name, 'primary_key' AS rule, CAST({key} AS VARCHAR) AS row_key "
        f"FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1"
        for name, key in KEYS.items()
    ]
    for name, column, dim in REFERENCES:
        row_key = (
            "CAST(r.order_id AS VARCHAR) || ',' || CAST(r.product_id AS VARCHAR)"
            if name == "fact_sales"
            else f"CAST(r.{KEYS[name]} AS VARCHAR)"
        )
        parts.append(
            f"SELECT '{name}', 'foreign_key:{column}', {row_key} FROM {name} r "
            f"WHERE r.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {dim} d WHERE d.{KEYS[dim]} = r.{column})"
        )
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


WAREHOUSE_INTEGRITY_SQL = _integrity_sql()


def _load_counts_sql() -> str:
    tables = {
        "dim_user": DIM_USER_SQL,
        "dim_seller": DIM_SELLER_SQL,
        "dim_category": DIM_CATEGORY_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
        "dim_payment_status": DIM_PAYMENT_STATUS_SQL,
        "dim_shipment_status": DIM_SHIPMENT_STATUS_SQL,
        "fact_sales": FACT_SALES_ROWS_SQL,
        "fact_payment": FACT_PAYMENT_SQL,
        "fact_shipment": FACT_SHIPMENT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})" for name, sql in tables.items()
    )


# Rows written per warehouse table by a full load.
LOAD_WAREHOUSE_SQL = _load_counts_sql()


def _schema_check_sql() -> str:
    tables = {
        "dim_user": DIM_USER_SQL,
        "dim_seller": DIM_SELLER_SQL,
        "dim_category": DIM_CATEGORY_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
        "dim_payment_status": DIM_PAYMENT_STATUS_SQL,
        "dim_shipment_status": DIM_SHIPMENT_STATUS_SQL,
        "fact_sales": f"SELECT 1 AS sales_id, * FROM ({FACT_SALES_ROWS_SQL})",
        "fact_payment": FACT_PAYMENT_SQL,
        "fact_shipment": FACT_SHIPMENT_SQL,
    }
    parts = []
    for name, sql in tables.items():
        for i, c in enumerate(WAREHOUSE_SPECS[name].columns):
            missing = f"COUNT(*) FILTER (WHERE {c.name} IS NULL)"
            too_long = f"COUNT(*) FILTER (WHERE {length_sql_condition(c.name, c.max_length)})" if c.max_length else "0"
            parts.append(
                f"SELECT '{name}' AS table_name, '{c.name}' AS column_name, '{c.dtype.simpleString()}' AS data_type, "
                f"{c.max_length or 'NULL'} AS max_length, {missing} AS null_rows, {missing if i == 0 else too_long} AS violations "
                f"FROM ({sql})"
            )
    return "\nUNION ALL\n".join(parts)


# Per column of a freshly built warehouse: its declaration, NULLs and violations.
WAREHOUSE_SCHEMA_CHECK_SQL = _schema_check_sql()
