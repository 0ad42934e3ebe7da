"""Integrity rules of the shop tables and cross-table reconciliations.

Spark's Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY rules, so each
rule is a scan (or a join) that returns the rows breaking it. Every check scans a table
once for all its rules: the rules of a row become an array of broken names that is exploded.
Rows count once: tables that may hold redelivered copies drop them by their key
(``Shop.clean``); the others hold no repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ALLOWED_MOVES, STATUSES, distinct_lines, line_value, money_sum
from ..sources.schemas import ROW_KEY, SCHEMAS, SHOP_TABLES
from ..sources.tables import Shop

# Columns that accept NULL; every other column of the shop tables must be filled.
NULLABLE = {("product_categories", "description"), ("catalog_products", "description"),
            ("status_history", "old_status")}

# Row rules: (table, constraint, rule that must not be false). NULL passes, as in SQL.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
SKU_PATTERN = r"\A[A-Z0-9]+(-[A-Z0-9]+)*\z"
CODE_PATTERN = r"\A[A-Z0-9]{2,10}\z"
COUNTRY_PATTERN = r"\A[A-Z]{2}\z"


def not_blank(c: str) -> Column:
    """Not empty after stripping leading and trailing space characters (tabs are kept)."""
    return F.length(F.btrim(F.col(c), F.lit(" "))) > 0


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    return {
        "product_categories": [("categories_name_not_blank", not_blank("name"))],
        "shoppers": [
            ("customers_email_format", F.col("email").rlike(EMAIL_PATTERN)),
            ("customers_first_name_not_blank", not_blank("first_name")),
            ("customers_last_name_not_blank", not_blank("last_name")),
        ],
        "catalog_products": [
            ("products_name_not_blank", not_blank("name")),
            ("products_sku_format", F.col("sku").rlike(SKU_PATTERN)),
            ("products_price_non_negative", F.col("price") >= 0),
        ],
        "depots": [
            ("warehouses_name_not_blank", not_blank("name")),
            ("warehouses_code_format", F.col("code").rlike(CODE_PATTERN)),
            ("warehouses_country_code_format", F.col("country_code").rlike(COUNTRY_PATTERN)),
        ],
        "stock_levels": [
            ("inventory_on_hand_non_negative", F.col("quantity_on_hand") >= 0),
            ("inventory_reserved_non_negative", F.col("quantity_reserved") >= 0),
            ("inventory_reserved_within_on_hand", F.col("quantity_reserved") <= F.col("quantity_on_hand")),
        ],
        "purchase_orders": [
            ("orders_total_amount_non_negative", F.col("total_amount") >= 0),
            ("orders_status_valid", F.col("status").isin(*STATUSES)),
        ],
        "order_lines": [
            ("order_items_quantity_positive", F.col("quantity") > 0),
            ("order_items_unit_price_non_negative", F.col("unit_price") >= 0),
        ],
        "status_history": [
            ("order_status_history_status_changed", ~F.col("old_status").eqNullSafe(F.col("new_status"))),
        ],
    }


def row_key(table: str) -> Column:
    """The row's first column as text; for stock rows, product and warehouse joined by ','."""
    cols = ROW_KEY[table]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat(*[x for c in cols for x in (F.col(c).cast("string"), F.lit(","))][:-1])


def _explode_names(df: DataFrame, table: str, checks: list[tuple[str, Column]], sqlstate: str) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(~rule, F.lit(name)) for name, rule in checks]))
    return (df.select(row_key(table).alias("row_key"), F.explode(names).alias("constraint_name"))
            .select(F.lit(table).alias("table_name"), "constraint_name", F.lit(sqlstate).alias("sqlstate"),
                    "row_key"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(shop: Shop) -> DataFrame:
    """23502: one row per distinct row and NULL value in a column that must be filled."""
    parts = []
    for table in SHOP_TABLES:
        cols = [f.name for f in SCHEMAS[table].fields if (table, f.name) not in NULLABLE]
        rules = [(c, F.col(c).isNotNull()) for c in cols]
        parts.append(_explode_names(shop.clean(table), table, rules, "23502"))
    return _union(parts)


def check_rules(shop: Shop) -> DataFrame:
    """23514: one row per distinct row and broken named row rule."""
    rules = row_rules()
    return _union([_explode_names(shop.clean(t), t, rules[t], "23514") for t in SHOP_TABLES])


# Primary and unique keys: (table, constraint, key expressions).
def unique_keys() -> list[tuple[str, str, list[Column]]]:
    c = F.col
    return [
        ("product_categories", "categories_pkey", [c("category_id")]),
        ("product_categories", "categories_name_key", [F.lower(c("name"))]),
        ("shoppers", "customers_pkey", [c("customer_id")]),
        ("shoppers", "customers_email_key", [F.lower(c("email"))]),
        ("catalog_products", "products_pkey", [c("product_id")]),
        ("catalog_products", "products_sku_key", [c("sku")]),
        ("depots", "warehouses_pkey", [c("warehouse_id")]),
        ("depots", "warehouses_code_key", [c("code")]),
        ("stock_levels", "inventory_pkey", [c("product_id"), c("warehouse_id")]),
        ("purchase_orders", "orders_pkey", [c("order_id")]),
        ("order_lines", "order_items_pkey", [c("order_item_id")]),
        ("order_lines", "order_items_order_product_key", [c("order_id"), c("product_id")]),
        ("status_history", "order_status_history_pkey", [c("history_id")]),
    ]


def check_unique(shop: Shop) -> DataFrame:
    """23505: key values held by more than one distinct row.

    Every table contributes (constraint, key value) pairs for all its keys from one scan;
    a single aggregation over the union counts them, with map-side combining.
    """
    by_table: dict[str, list[tuple[str, list[Column]]]] = {}
    for table, name, exprs in unique_keys():
        by_table.setdefault(table, []).append((name, exprs))
    parts = []
    for table, keys in by_table.items():
        entries = []
        for name, exprs in keys:
            text = F.concat(*[x for e in exprs for x in (e.cast("string"), F.lit(","))][:-1]) \
                if len(exprs) > 1 else exprs[0].cast("string")
            entries.append(F.struct(F.lit(name).alias("c"), text.alias("k")))
        # Whole rows are compared: dropping copies by a key would hide that the key repeats.
        e = shop[table].distinct().select(F.explode(F.array(*entries)).alias("e"))
        parts.append(e.select(F.lit(table).alias("table_name"), F.col("e.c").alias("constraint_name"),
                              F.col("e.k").alias("key_value")).filter(F.col("key_value").isNotNull()))
    counts = _union(parts).groupBy("table_name", "constraint_name", "key_value").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).select("table_name", "constraint_name", F.lit("23505").alias("sqlstate"),
                                                   "key_value", "rows")


# Foreign keys: (child table, constraint, column, parent table).
FOREIGN_KEYS = (
    ("catalog_products", "products_category_id_fkey", "category_id", "product_categories"),
    ("stock_levels", "inventory_product_id_fkey", "product_id", "catalog_products"),
    ("stock_levels", "inventory_warehouse_id_fkey", "warehouse_id", "depots"),
    ("purchase_orders", "orders_customer_id_fkey", "customer_id", "shoppers"),
    ("purchase_orders", "orders_warehouse_id_fkey", "warehouse_id", "depots"),
    ("order_lines", "order_items_order_id_fkey", "order_id", "purchase_orders"),
    ("order_lines", "order_items_product_id_fkey", "product_id", "catalog_products"),
    ("status_history", "order_status_history_order_id_fkey", "order_id", "purchase_orders"),
)


def check_foreign_keys(shop: Shop) -> DataFrame:
    """23503: distinct rows whose non-NULL reference matches no parent row (anti joins)."""
    parts = []
    for child, name, col, parent in FOREIGN_KEYS:
        rows = shop.clean(child).filter(F.col(col).isNotNull())
        orphans = rows.join(shop[parent].select(col).filter(F.col(col).isNotNull()), col, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(name).alias("constraint_name"),
                                    F.lit("23503").alias("sqlstate"), row_key(child).alias("row_key"),
                                    F.col(col).alias("missing_id")))
    return _union(parts)


def all_violations(shop: Shop) -> DataFrame:
    """The rows of the four checks in one table (key_value and missing_id where they apply)."""
    nn = check_not_null(shop).withColumn("check", F.lit("not_null"))
    rr = check_rules(shop).withColumn("check", F.lit("rules"))
    uq = (check_unique(shop).withColumnRenamed("key_value", "row_key").drop("rows")
          .withColumn("check", F.lit("unique")))
    fk = check_foreign_keys(shop).drop("missing_id").withColumn("check", F.lit("foreign_key"))
    return _union([nn, rr, uq, fk])


def violation_counts(violations: DataFrame) -> DataFrame:
    return (violations.groupBy("table_name", "constraint_name", "sqlstate")
            .agg(F.count(F.lit(1)).alias("violations")))


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule that is false (NULL passes), else NULL."""
    out = None
    for name, rule in rules:
        out = F.when(~rule, F.lit(name)) if out is None else out.when(~rule, F.lit(name))
    return out


def guarded_customer_load(shop: Shop) -> DataFrame:
    """Insert customers one at a time in ascending customer_id into an empty, rule-enforcing table.

    Checks in order: a NULL column (23502), email format, blank first and last name (23514),
    customer_id already accepted, then the same lower-cased email already accepted (23505).
    Rows failing the first checks reserve nothing, so among the rows that pass them the first
    of each customer_id, and then the first of each email, is the one accepted.
    """
    from pyspark.sql import Window

    rows = shop["shoppers"]
    cols = [f.name for f in SCHEMAS["shoppers"].fields]
    static = first_failure([(c, F.col(c).isNotNull()) for c in cols])
    rules = first_failure([(n, r) for n, r in row_rules()["shoppers"]])
    state = F.when(static.isNotNull(), F.lit("23502")).when(rules.isNotNull(), F.lit("23514"))
    tagged = rows.withColumn("_c", F.coalesce(static, rules)).withColumn("_s", state)
    order = [F.col(c) for c in cols]
    ok = tagged.filter(F.col("_s").isNull())
    wid = Window.partitionBy("customer_id").orderBy(*order)
    ok = ok.withColumn("_first_id", F.row_number().over(wid) == 1)
    wmail = Window.partitionBy(F.lower(F.col("email"))).orderBy(*order)
    ok_ids = ok.filter("_first_id").withColumn("_first_mail", F.row_number().over(wmail) == 1)
    ok = ok.join(ok_ids.select(*cols, "_first_mail"), cols, "left")
    decided = ok.select(
        "customer_id", *[c for c in cols if c != "customer_id"],
        F.when(~F.col("_first_id"), F.lit("23505")).when(~F.col("_first_mail"), F.lit("23505")).alias("_s"),
        F.when(~F.col("_first_id"), F.lit("customers_pkey"))
        .when(~F.col("_first_mail"), F.lit("customers_email_key")).alias("_c"))
    bad = tagged.filter(F.col("_s").isNotNull()).select(*cols, "_s", "_c")
    out = decided.unionByName(bad)
    return out.select(*cols, F.col("_s").isNull().alias("accepted"), F.col("_s").alias("sqlstate"),
                      F.col("_c").alias("constraint_name"))


def audit_order_totals(shop: Shop) -> DataFrame:
    """Orders whose stored total differs from their distinct lines, and orders without lines."""
    orders = shop["purchase_orders"].select("order_id", "total_amount")
    lines = distinct_lines(shop["order_lines"].join(orders.select("order_id"), "order_id", "left_semi"))
    sums = lines.groupBy("order_id").agg(money_sum(line_value()).alias("lines_total"))
    j = orders.join(sums, "order_id", "left")
    problem = (F.when(F.col("lines_total").isNull(), F.lit("no_lines"))
               .when(F.col("total_amount") != F.col("lines_total"), F.lit("total_mismatch")))
    return (j.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("order_id", "total_amount", "lines_total", "problem"))


def audit_reservations(shop: Shop) -> DataFrame:
    """Stock keys whose reserved units differ from open demand, or open demand without stock."""
    from .reports import open_demand

    demand = open_demand(shop)
    stock = shop.clean("stock_levels").select("product_id", "warehouse_id", "quantity_reserved",
                                              F.lit(True).alias("_has"))
    j = stock.join(demand, ["product_id", "warehouse_id"], "full_outer")
    units = F.coalesce("open_units", F.lit(0).cast("long"))
    bad = (F.col("_has").isNull()) | (F.col("quantity_reserved").cast("long") != units)
    return j.filter(bad).select("product_id", "warehouse_id", "quantity_reserved", units.alias("open_units"))


def audit_history(shop: Shop) -> DataFrame:
    """Orders without a valid creation row (old_status NULL, at created_at, pending or current status)."""
    orders = shop["purchase_orders"].select("order_id", "status", "created_at")
    creations = (shop["status_history"].filter(F.col("old_status").isNull())
                 .select("history_id", "order_id", "new_status", "changed_at", "old_status").distinct())
    j = creations.join(orders, "order_id", "inner")
    valid = ((F.col("changed_at") == F.col("created_at"))
             & ((F.col("new_status") == "pending") | (F.col("new_status") == F.col("status"))))
    per = j.groupBy("order_id").agg(F.count(F.lit(1)).alias("creation_rows"),
                                    F.max(valid.cast("int")).alias("_valid"))
    out = orders.join(per, "order_id", "left")
    return (out.filter(F.coalesce("_valid", F.lit(0)) == 0)
            .select("order_id", "status", F.coalesce("creation_rows", F.lit(0).cast("long")).alias("creation_rows")))


def last_history(shop: Shop) -> DataFrame:
    """Each order's last history row by changed_at, then history_id (a partial aggregate)."""
    return (shop["status_history"].groupBy("order_id")
            .agg(F.max(F.struct("changed_at", "history_id", "new_status")).alias("m"))
            .select("order_id", F.col("m.new_status").alias("last_status")))


def audit_status_consistency(shop: Shop) -> DataFrame:
    orders = shop["purchase_orders"].select("order_id", "status")
    j = orders.join(last_history(shop), "order_id", "left")
    bad = F.col("last_status").isNull() | (F.col("status") != F.col("last_status"))
    return j.filter(bad).select("order_id", "status", "last_status")


def audit_transitions(shop: Shop) -> DataFrame:
    """Distinct history rows recording a move outside the lifecycle (no-ops included)."""
    allowed = F.array(*[F.struct(F.lit(a).alias("o"), F.lit(b).alias("n")) for a, b in ALLOWED_MOVES])
    move = F.struct(F.col("old_status").alias("o"), F.col("new_status").alias("n"))
    h = shop["status_history"].filter(F.col("old_status").isNotNull()).distinct()
    return (h.filter(~F.coalesce(F.array_contains(allowed, move), F.lit(False)))
            .select("history_id", "order_id", "old_status", "new_status"))


__all__ = ["check_not_null", "check_rules", "check_unique", "check_foreign_keys", "all_violations",
           "violation_counts", "guarded_customer_load", "audit_order_totals", "audit_reservations",
           "audit_history", "audit_status_consistency", "audit_transitions"]


# ---------------------------------------------------------------------------------------
# The audits in plain SQL (DuckDB dialect), over views named like the tables.
# ---------------------------------------------------------------------------------------

AUDIT_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price)::DECIMAL(22,2) AS lines_total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT o.order_id, o.total_amount, s.lines_total,
       CASE WHEN s.lines_total IS NULL THEN 'no_lines' ELSE 'total_mismatch' END AS problem
FROM purchase_orders o LEFT JOIN s USING (order_id)
WHERE s.lines_total IS NULL OR s.lines_total <> o.total_amount
"""

AUDIT_RESERVATIONS_SQL = """
WITH d AS (SELECT l.product_id, o.warehouse_id, SUM(l.quantity) AS open_units
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o USING (order_id)
           WHERE o.status IN ('pending', 'paid') GROUP BY 1, 2)
SELECT COALESCE(s.product_id, d.product_id) AS product_id, COALESCE(s.warehouse_id, d.warehouse_id) AS warehouse_id,
       s.quantity_reserved, COALESCE(d.open_units, 0)::BIGINT AS open_units
FROM stock_levels s FULL OUTER JOIN d ON s.product_id = d.product_id AND s.warehouse_id = d.warehouse_id
WHERE s.product_id IS NULL OR s.quantity_reserved <> COALESCE(d.open_units, 0)
"""

AUDIT_HISTORY_SQL = """
SELECT o.order_id, o.status,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM status_history) h
        WHERE h.order_id = o.order_id AND h.old_status IS NULL)::BIGINT AS creation_rows
FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM status_history h WHERE h.order_id = o.order_id AND h.old_status IS NULL
                  AND h.changed_at = o.created_at AND (h.new_status = 'pending' OR h.new_status = o.status))
"""

AUDIT_STATUS_CONSISTENCY_SQL = """
WITH l AS (SELECT order_id, new_status AS last_status FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, history_id DESC) AS rn
             FROM status_history) WHERE rn = 1)
SELECT o.order_id, o.status, l.last_status FROM purchase_orders o LEFT JOIN l USING (order_id)
WHERE l.last_status IS NULL OR l.last_status <> o.status
"""

AUDIT_TRANSITIONS_SQL = """
SELECT DISTINCT history_id, order_id, old_status, new_status FROM status_history
WHERE old_status IS NOT NULL AND (old_status, new_status) NOT IN (
  ('pending', 'paid'), ('pending', 'cancelled'), ('paid', 'cancelled'), ('paid', 'shipped'), ('shipped', 'delivered'))
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'catalog_products' AS table_name, 'products_category_id_fkey' AS constraint_name, '23503' AS sqlstate,
       CAST(product_id AS VARCHAR) AS row_key, category_id AS missing_id
FROM (SELECT DISTINCT * FROM catalog_products) t
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'stock_levels', 'inventory_product_id_fkey', '23503', CAST(product_id AS VARCHAR) || ',' || CAST(warehouse_id AS VARCHAR),
       product_id FROM (SELECT DISTINCT * FROM stock_levels) t
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'stock_levels', 'inventory_warehouse_id_fkey', '23503', CAST(product_id AS VARCHAR) || ',' || CAST(warehouse_id AS VARCHAR),
       warehouse_id FROM (SELECT DISTINCT * FROM stock_levels) t
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM depots WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'purchase_orders', 'orders_customer_id_fkey', '23503', CAST(order_id AS VARCHAR), customer_id
FROM (SELECT DISTINCT * FROM purchase_orders) t
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'purchase_orders', 'orders_warehouse_id_fkey', '23503', CAST(order_id AS VARCHAR), warehouse_id
FROM (SELECT DISTINCT * FROM purchase_orders) t
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM depots WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'order_items_order_id_fkey', '23503', CAST(order_item_id AS VARCHAR), order_id
FROM (SELECT DISTINCT * FROM order_lines) t
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'order_items_product_id_fkey', '23503', CAST(order_item_id AS VARCHAR), product_id
FROM (SELECT DISTINCT * FROM order_lines) t
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'status_history', 'order_status_history_order_id_fkey', '23503', CAST(history_id AS VARCHAR), order_id
FROM (SELECT DISTINCT * FROM status_history) t
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL)
"""
