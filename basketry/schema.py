"""Declared schemas and constraints of the shop tables.

The stored tables follow the shop's DDL: keys are unique and never null,
required columns are never null, and foreign keys resolve. Spark's file
tables do not enforce any of that, so the constraints are kept here as data
and checked by :mod:`basketry.operators.integrity` before every load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price", MONEY),
    ]
)

# Incoming batches arrive raw: money is a double and nothing is enforced.
INCOMING_CUSTOMERS = CUSTOMERS

INCOMING_PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

INCOMING_ORDERS = SHOP_ORDERS

INCOMING_ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = "id"
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


STORED = {
    "customers": TableSpec(
        "customers", CUSTOMERS, required=("id", "email", "name"), unique=("email",)
    ),
    "products": TableSpec("products", PRODUCTS, required=("id", "name", "price")),
    "shop_orders": TableSpec(
        "shop_orders",
        SHOP_ORDERS,
        required=("id", "customer_id"),
        foreign_keys=(ForeignKey("customer_id", "customers"),),
    ),
    "order_items": TableSpec(
        "order_items",
        ORDER_ITEMS,
        required=("id", "order_id", "product_id", "quantity", "total_price"),
        foreign_keys=(
            ForeignKey("order_id", "shop_orders"),
            ForeignKey("product_id", "products"),
        ),
    ),
}

INCOMING = {
    "incoming_customers": INCOMING_CUSTOMERS,
    "incoming_products": INCOMING_PRODUCTS,
    "incoming_orders": INCOMING_ORDERS,
    "incoming_order_items": INCOMING_ORDER_ITEMS,
}

# Parent tables first: the order in which a load appends.
LOAD_ORDER = ("customers", "products", "shop_orders", "order_items")


def schema_of(name: str) -> T.StructType:
    if name in STORED:
        return STORED[name].schema
    if name in INCOMING:
        return INCOMING[name]
    raise KeyError(f"unknown shop table {name!r}")
