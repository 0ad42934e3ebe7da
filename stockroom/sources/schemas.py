"""Declared schemas of the shop tables. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampType()


def _s(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product_categories": _s(
        ("category_id", T.LongType(), False), ("name", T.StringType(), False),
        ("description", T.StringType(), True), ("created_at", TS, False)),
    "catalog_products": _s(
        ("product_id", T.LongType(), False), ("category_id", T.LongType(), False),
        ("sku", T.StringType(), False), ("name", T.StringType(), False),
        ("description", T.StringType(), True), ("price", MONEY, False),
        ("is_active", T.BooleanType(), False), ("created_at", TS, False)),
    "depots": _s(
        ("warehouse_id", T.LongType(), False), ("code", T.StringType(), False),
        ("name", T.StringType(), False), ("city", T.StringType(), False),
        ("country_code", T.StringType(), False), ("is_active", T.BooleanType(), False),
        ("created_at", TS, False)),
    "stock_levels": _s(
        ("product_id", T.LongType(), False), ("warehouse_id", T.LongType(), False),
        ("quantity_on_hand", T.IntegerType(), False), ("quantity_reserved", T.IntegerType(), False)),
    "shoppers": _s(
        ("customer_id", T.LongType(), False), ("email", T.StringType(), False),
        ("first_name", T.StringType(), False), ("last_name", T.StringType(), False),
        ("created_at", TS, False)),
    "purchase_orders": _s(
        ("order_id", T.LongType(), False), ("customer_id", T.LongType(), False),
        ("warehouse_id", T.LongType(), False), ("status", T.StringType(), False),
        ("total_amount", MONEY, False), ("created_at", TS, False)),
    "order_lines": _s(
        ("order_item_id", T.LongType(), False), ("order_id", T.LongType(), False),
        ("product_id", T.LongType(), False), ("quantity", T.IntegerType(), False),
        ("unit_price", MONEY, False)),
    "status_history": _s(
        ("history_id", T.LongType(), False), ("order_id", T.LongType(), False),
        ("old_status", T.StringType(), True), ("new_status", T.StringType(), False),
        ("changed_at", TS, False)),
    "command_log": _s(
        ("request_seq", T.LongType(), False), ("requested_at", TS, False), ("kind", T.StringType(), False),
        ("product_id", T.LongType(), True), ("warehouse_id", T.LongType(), True),
        ("quantity", T.IntegerType(), True), ("customer_id", T.LongType(), True),
        ("items", T.StringType(), True), ("order_id", T.LongType(), True),
        ("new_status", T.StringType(), True)),
    "api_payloads": _s(
        ("payload_id", T.LongType(), False), ("received_at", TS, False),
        ("route", T.StringType(), False), ("body", T.StringType(), True)),
    "staged_orders": _s(
        ("ref", T.LongType(), False), ("customer_email", T.StringType(), False),
        ("warehouse_code", T.StringType(), False), ("status", T.StringType(), False),
        ("created_at", TS, False),
        ("lines", T.ArrayType(T.StructType([
            T.StructField("sku", T.StringType(), True),
            T.StructField("quantity", T.IntegerType(), True)]), True), True)),
    "stock_at_close": _s(
        ("day", T.DateType(), False), ("warehouse_id", T.LongType(), False), ("units_on_hand", T.LongType(), False),
        ("units_reserved", T.LongType(), False), ("open_orders", T.LongType(), False)),
    "observed_statuses": _s(("order_id", T.LongType(), False), ("last_status", T.StringType(), False)),
}

# Schemas are declared non-null where the shop's rules demand it; files are read with
# every column nullable so that bad input reaches the integrity checks instead of failing the scan.
READ_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(f.name, f.dataType, True) for f in s.fields])
    for name, s in SCHEMAS.items()
}

# The eight tables that make up the shop's state.
SHOP_TABLES = ("product_categories", "catalog_products", "depots", "stock_levels",
               "shoppers", "purchase_orders", "order_lines", "status_history")

# Tables whose rows may be delivered more than once; equal keys mean exact copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "order_lines": ("order_item_id",),
    "status_history": ("history_id",),
    "command_log": ("request_seq",),
    "api_payloads": ("payload_id",),
}

# The first column of each shop table, used as the row key in violation reports.
ROW_KEY = {
    "product_categories": ("category_id",),
    "catalog_products": ("product_id",),
    "depots": ("warehouse_id",),
    "stock_levels": ("product_id", "warehouse_id"),
    "shoppers": ("customer_id",),
    "purchase_orders": ("order_id",),
    "order_lines": ("order_item_id",),
    "status_history": ("history_id",),
    "observed_statuses": ("order_id",),
}
