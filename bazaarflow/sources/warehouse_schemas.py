"""Declared columns, types and text lengths of the eleven warehouse tables.

A table's first column is its key.  Declared once here, the types are those
that tables are written with, and the lengths those that an audit checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

from bazaarflow.sources.schemas import AMOUNT, INT, LONG, PRICE, RATING, STR, TableSpec, columns

DATE = T.DateType()
SALES_AMOUNT = T.DecimalType(21, 2)


def _table(name: str, *declared: tuple) -> TableSpec:
    return TableSpec(name, columns(*declared), key=(declared[0][0],))


def _lookup(name: str, code: str) -> TableSpec:
    return _table(name, (f"{code}_id", LONG, False), (f"{code}_name", STR, True, 50))


WAREHOUSE = (
    _table(
        "dim_user",
        ("user_id", LONG, False),
        ("full_name", STR),
        ("first_name", STR, True, 50),
        ("last_name", STR, True, 50),
        ("email", STR, True, 150),
        ("phone", STR, True, 30),
        ("registration_date", DATE),
    ),
    _table("dim_seller", ("seller_id", LONG, False), ("name", STR, True, 150), ("country", STR, True, 100), ("rating_avg", RATING)),
    _table("dim_category", ("category_id", LONG, False), ("name", STR, True, 100), ("description", STR, True, 400)),
    _table(
        "dim_product",
        ("product_id", LONG, False),
        ("name", STR, True, 200),
        ("description", STR, True, 1000),
        ("price", PRICE),
        ("stock_qty", INT),
        ("rating_avg", RATING),
        ("category_id", LONG),
        ("seller_id", LONG),
    ),
    _table(
        "dim_date",
        ("date_id", INT, False),
        ("full_date", DATE),
        ("year", INT),
        ("month", INT),
        ("month_name", STR, True, 15),
        ("quarter", INT),
        ("day", INT),
        ("weekday_name", STR, True, 15),
    ),
    _lookup("dim_payment_type", "payment_type"),
    _lookup("dim_payment_status", "payment_status"),
    _lookup("dim_shipment_status", "shipment_status"),
    _table(
        "fact_sales",
        ("sales_id", LONG, False),
        ("order_id", LONG),
        ("product_id", LONG),
        ("user_id", LONG),
        ("seller_id", LONG),
        ("category_id", LONG),
        ("date_id", INT),
        ("quantity", INT),
        ("unit_price", PRICE),
        ("total_amount", SALES_AMOUNT),
    ),
    _table(
        "fact_payment",
        ("payment_fact_id", LONG, False),
        ("payment_id", LONG),
        ("order_id", LONG),
        ("payment_type_id", LONG),
        ("payment_status_id", LONG),
        ("date_id", INT),
        ("paid_amount", AMOUNT),
    ),
    _table(
        "fact_shipment",
        ("shipment_fact_id", LONG, False),
        ("shipment_id", LONG),
        ("order_id", LONG),
        ("shipment_status_id", LONG),
        ("date_id", INT),
        ("delivery_days", INT),
    ),
)

WAREHOUSE_SPECS = {spec.name: spec for spec in WAREHOUSE}
