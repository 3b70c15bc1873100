"""Declared schemas of the shop tables.

Every table is read with its declared schema; nothing is inferred. Ids
are ``bigint``; times are ``timestamp_ntz``; money is ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, I, H, B = StringType(), LongType(), IntegerType(), ShortType(), BooleanType()
TS, D, MONEY = TimestampNTZType(), DateType(), DecimalType(10, 2)

SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("user_id", L), ("email", S), ("pwd_hash", S), ("first_name", S),
        ("last_name", S), ("street_name", S), ("street_number", H),
        ("postal_code", S), ("city", S), ("country", S), ("user_type", S),
        ("salt", S), ("is_active", B)),
    "sys_log": _schema(
        ("sys_log_id", L), ("user_id", L), ("ip_address", S), ("email", S),
        ("attempted_at", TS), ("is_authenticated", B)),
    "login_attempts": _schema(
        ("attempt_id", L), ("email", S), ("password", S), ("ip_address", S),
        ("attempted_at", TS)),
    "account_calls": _schema(
        ("call_id", L), ("proc", S), ("called_at", TS), ("user_id", L),
        ("email", S), ("password", S), ("first_name", S), ("last_name", S),
        ("street_name", S), ("street_number", I), ("postal_code", S),
        ("city", S), ("country", S), ("user_type", S), ("is_active", B),
        ("token", S)),
    "shop_orders": _schema(
        ("order_id", L), ("user_id", L), ("total_amount", I),
        ("delivery_option", L), ("order_date", TS), ("fulfillment", B),
        ("payment_method", L)),
    "order_lines": _schema(
        ("order_line_id", L), ("order_id", L), ("product_id", L),
        ("product_name", S), ("quantity", I), ("unit_price", MONEY),
        ("shipped_date", D), ("warehouse_id", L), ("notes", S)),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("supplier_id", L),
        ("color", L), ("product_weight", I), ("unit_price", MONEY),
        ("tax_amt", H), ("is_active", B), ("created_date", TS),
        ("last_edited", TS)),
    "suppliers": _schema(("supplier_id", L), ("org_name", S), ("country", S)),
    "warehouse": _schema(
        ("warehouse_id", L), ("warehouse_name", S), ("street_name", S),
        ("street_number", I), ("postal_code", S), ("city", S), ("country", S),
        ("phone", I), ("email", S)),
    "payment_methods": _schema(("payment_id", L), ("payment_type", S)),
    "delivery_options": _schema(
        ("delivery_id", L), ("delivery_price", H), ("delivery_type", S)),
    "colors": _schema(("color_id", L), ("color_name", S)),
}

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Foreign-key edges: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("sys_log", "user_id", "users", "user_id"),
    ("shop_orders", "user_id", "users", "user_id"),
    ("shop_orders", "delivery_option", "delivery_options", "delivery_id"),
    ("shop_orders", "payment_method", "payment_methods", "payment_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "warehouse_id", "warehouse", "warehouse_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "color", "colors", "color_id"),
]

# Tables whose size does not grow with the data; safe to broadcast.
LOOKUP_TABLES = {"warehouse", "payment_methods", "delivery_options", "colors"}
