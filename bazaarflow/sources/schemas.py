"""Declared schemas and rules of the operational tables.

The source system declares types, text lengths, NOT NULL columns, keys,
unique columns, check rules, foreign keys and column defaults, but the raw
extracts are not validated against them.  This module states those
declarations once, as data, so that readers, audits and loaders share them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
RATING = T.DecimalType(3, 2)
PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    # Literal default filled only when the column is omitted from an insert.
    default: object = None
    default_is_now: bool = False


@dataclass(frozen=True)
class Check:
    rule: str
    column: str
    # Builds the predicate that a passing row satisfies.  A NULL value passes.
    predicate: object


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    references: tuple[Reference, ...] = ()
    generated_key: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def length_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]

    def row_key(self) -> Column:
        """The primary key as decimal text; composite keys joined by a comma."""
        return key_text(*self.key)


def key_text(*columns: str) -> Column:
    """Key columns as decimal text joined by commas; NULL if any part is NULL."""
    parts = [F.col(k).cast("string") for k in columns]
    if len(parts) == 1:
        return parts[0]
    pieces = [parts[0]]
    for p in parts[1:]:
        pieces += [F.lit(","), p]
    return F.concat(*pieces)


def _c(name, dtype, nullable=True, max_length=None, default=None, now=False):
    return ColumnSpec(name, dtype, nullable, max_length, default, now)


def columns(*declared: tuple) -> tuple[ColumnSpec, ...]:
    """Columns given as (name, type[, nullable[, text length]])."""
    return tuple(ColumnSpec(*column) for column in declared)


SHOPPERS = TableSpec(
    "shoppers",
    (
        _c("user_id", LONG, False),
        _c("first_name", STR, False, 50),
        _c("last_name", STR, False, 50),
        _c("email", STR, False, 150),
        _c("password_hash", STR, False, 255),
        _c("phone", STR, True, 30),
        _c("registration_date", TS, False, now=True),
    ),
    key=("user_id",),
    unique=("email",),
)

SELLERS = TableSpec(
    "sellers",
    (
        _c("seller_id", LONG, False),
        _c("name", STR, False, 150),
        _c("country", STR, True, 100),
        _c("rating_avg", RATING),
    ),
    key=("seller_id",),
)

CATEGORIES = TableSpec(
    "categories",
    (
        _c("category_id", LONG, False),
        _c("name", STR, False, 100),
        _c("description", STR, True, 400),
    ),
    key=("category_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", LONG, False),
        _c("name", STR, False, 200),
        _c("description", STR, True, 1000),
        _c("price", PRICE, False),
        _c("stock_qty", INT, False, default=0),
        _c("rating_avg", RATING),
        _c("seller_id", LONG, False),
        _c("category_id", LONG),
    ),
    key=("product_id",),
    checks=(
        Check("check:price", "price", lambda c: c >= 0),
        Check("check:stock_qty", "stock_qty", lambda c: c >= 0),
    ),
    references=(
        Reference("seller_id", "sellers", "seller_id"),
        Reference("category_id", "categories", "category_id"),
    ),
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        _c("order_id", LONG, False),
        _c("user_id", LONG, False),
        _c("order_date", TS, False, now=True),
        _c("order_status", STR, False, 50, default="Pending"),
        _c("total_amount", AMOUNT, False, default="0.00"),
    ),
    key=("order_id",),
    references=(Reference("user_id", "shoppers", "user_id"),),
)

ORDER_LINES = TableSpec(
    "order_lines",
    (
        _c("order_id", LONG, False),
        _c("product_id", LONG, False),
        _c("unit_price", PRICE, False),
        _c("quantity", INT, False),
    ),
    key=("order_id", "product_id"),
    checks=(Check("check:quantity", "quantity", lambda c: c > 0),),
    references=(
        Reference("order_id", "shop_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
    ),
    generated_key=False,
)

PAYMENTS = TableSpec(
    "payments",
    (
        _c("payment_id", LONG, False),
        _c("order_id", LONG, False),
        _c("payment_type", STR, False, 50),
        _c("payment_status", STR, False, 50, default="Pending"),
        _c("paid_at", TS),
    ),
    key=("payment_id",),
    unique=("order_id",),
    references=(Reference("order_id", "shop_orders", "order_id"),),
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        _c("shipment_id", LONG, False),
        _c("order_id", LONG, False),
        _c("tracking_number", STR, True, 200),
        _c("shipment_status", STR, False, 50, default="Preparing"),
        _c("shipped_at", TS),
    ),
    key=("shipment_id",),
    unique=("order_id",),
    references=(Reference("order_id", "shop_orders", "order_id"),),
)

CARTS = TableSpec(
    "carts",
    (
        _c("cart_id", LONG, False),
        _c("user_id", LONG, False),
        _c("created_date", TS, False, now=True),
    ),
    key=("cart_id",),
    unique=("user_id",),
    references=(Reference("user_id", "shoppers", "user_id"),),
)

CART_LINES = TableSpec(
    "cart_lines",
    (
        _c("cart_item_id", LONG, False),
        _c("cart_id", LONG, False),
        _c("product_id", LONG, False),
        _c("quantity", INT, False),
    ),
    key=("cart_item_id",),
    checks=(Check("check:quantity", "quantity", lambda c: c > 0),),
    references=(
        Reference("cart_id", "carts", "cart_id"),
        Reference("product_id", "products", "product_id"),
    ),
)

REVIEWS = TableSpec(
    "reviews",
    (
        _c("review_id", LONG, False),
        _c("user_id", LONG, False),
        _c("product_id", LONG, False),
        _c("rating", INT, False),
        _c("comment", STR, True, 2000),
        _c("created_at", TS, False, now=True),
    ),
    key=("review_id",),
    checks=(Check("check:rating", "rating", lambda c: c.between(1, 5)),),
    references=(
        Reference("user_id", "shoppers", "user_id"),
        Reference("product_id", "products", "product_id"),
    ),
)

# Checkout requests: the order procedure's four parameters plus the request's
# own id and arrival time, which fix the processing order.
ORDER_REQUESTS = TableSpec(
    "order_requests",
    (
        _c("request_id", LONG, False),
        _c("requested_at", TS, False),
        _c("user_id", LONG, False),
        _c("product_id", LONG, False),
        _c("quantity", INT, False),
        _c("payment_type", STR, True, 50),
    ),
    key=("request_id",),
)

OPERATIONAL = (
    SHOPPERS,
    SELLERS,
    CATEGORIES,
    PRODUCTS,
    SHOP_ORDERS,
    ORDER_LINES,
    PAYMENTS,
    SHIPMENTS,
    CARTS,
    CART_LINES,
    REVIEWS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in OPERATIONAL + (ORDER_REQUESTS,)}

# Order statuses that count as a purchase for the verified-review rule.
PURCHASE_STATUSES = ("Completed", "Delivered", "Shipped")


def spec(name: str) -> TableSpec:
    return SPECS[name]
