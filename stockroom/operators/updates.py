"""Guarded changes of stored rows: repaired values under the tables' rules, and deletes that respect references."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.schemas import ROW_KEY
from ..sources.tables import Shop
from .integrity import FOREIGN_KEYS, first_failure, row_rules, unique_keys


def _no_spaces(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" "))


def cleaned_values() -> dict[str, dict[str, Column]]:
    """The clean form of every column that people write in their own way."""
    code = lambda column: F.upper(_no_spaces(column))
    return {
        "product_categories": {"name": _no_spaces("name")},
        "catalog_products": {"name": _no_spaces("name"),
                             "sku": F.btrim(F.regexp_replace(code("sku"), "[^A-Z0-9]+", "-"), F.lit("-"))},
        "depots": {"name": _no_spaces("name"), "code": code("code"), "country_code": code("country_code")},
        "shoppers": {"first_name": _no_spaces("first_name"), "last_name": _no_spaces("last_name")},
        "purchase_orders": {"status": F.lower(_no_spaces("status"))},
    }


def settle_key_changes(changes: DataFrame, kept: DataFrame) -> DataFrame:
    """Whether each change of a unique key applies, as if made one at a time by ascending id: ``changes`` with ``ok``.

    ``changes`` (``constraint_name``, ``id``, ``old``, ``new``) has one change per row of a table, ``kept``
    (``constraint_name``, ``key``) the keys of rows that stay as they are. A key is free once the row that
    had it gave it up, so changes can hang on each other. Each round refuses what is surely held and
    applies what no open earlier change could hold; the earliest open change is always sure.
    """
    state = changes.withColumn("ok", F.lit(None).cast("boolean"))
    kept = kept.select("constraint_name", F.col("key").alias("new"), F.lit(True).alias("kept")).distinct()
    while True:
        least = lambda condition, name: F.min(F.when(condition, F.col("id"))).alias(name)
        holders = state.groupBy("constraint_name", F.col("old").alias("new")).agg(
            F.max("id").alias("last_holder"), least(~F.col("ok"), "stays"), least(F.col("ok").isNull(), "may_stay"))
        takers = state.groupBy("constraint_name", "new").agg(least(F.col("ok"), "taken"), least(F.col("ok").isNull(), "may_take"))
        key = ["constraint_name", "new"]
        seen = state.join(holders, key, "left").join(takers, key, "left").join(kept, key, "left")
        held = F.expr("kept IS NOT NULL OR coalesce(last_holder > id, false) OR coalesce(least(stays, taken) < id, false)")
        maybe = F.expr("coalesce(least(may_stay, may_take) < id, false)")
        ok = F.when(F.col("ok").isNotNull(), F.col("ok")).when(held, F.lit(False)).when(~maybe, F.lit(True))
        state = cut_lineage(seen.select("constraint_name", "id", "old", "new", ok.alias("ok")))
        if state.where("ok IS NULL").isEmpty():
            return state


def clean_shop_values(shop: Shop) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Repair names, codes, SKUs and statuses; report every changed value, and return the changed rows of each table.

    A row gets one update with all its changed values. It is refused as a whole if the new row breaks a
    row rule (23514), or if another row then holds a unique key that the update changes (23505).
    """
    updates, keys, kept = {}, None, None
    for table, columns in cleaned_values().items():
        rows, id_ = shop[table], F.col(ROW_KEY[table][0])
        changed = F.filter(F.array(*[F.when(~new.eqNullSafe(F.col(c)), F.struct(F.lit(c).alias("column_name"), new.alias("new_value")))
                                     for c, new in columns.items()]), lambda x: x.isNotNull())
        old_keys = {name: parts[0] for owner, name, parts in unique_keys() if owner == table and not name.endswith("_pkey")
                    and table != "shoppers"}
        rows = rows.withColumns({"_id": id_, "_changed": changed, "_old": F.lit(None).cast("string"), **{"_old": k for k in old_keys.values()}})
        new = rows.where(F.size("_changed") > 0).withColumns(columns)
        broken = first_failure(sorted(row_rules()[table], key=lambda rule: rule[0]))
        new = cut_lineage(new.withColumns({"_broken": broken, "_new": F.lit(None).cast("string"), **{"_new": k for k in old_keys.values()}}))
        updates[table] = new
        for name in old_keys:
            moving = new.where("_broken IS NULL AND NOT _old <=> _new").select(
                F.lit(name).alias("constraint_name"), F.col("_id").alias("id"), F.col("_old").alias("old"), F.col("_new").alias("new"))
            staying = (rows.join(moving.select(F.col("id").alias("_id")), "_id", "left_anti")
                       .join(moving.select(F.col("new").alias("_old")).distinct(), "_old", "left_semi")
                       .select(F.lit(name).alias("constraint_name"), F.col("_old").alias("key")))
            keys, kept = (moving, staying) if keys is None else (keys.unionByName(moving), kept.unionByName(staying))
    refused = settle_key_changes(keys, kept).where("NOT ok").select("constraint_name", "id")
    report, tables = None, {}
    for table, new in updates.items():
        own = [name for owner, name, _ in unique_keys() if owner == table]
        taken = refused.where(F.col("constraint_name").isin(own)).select(F.col("id").alias("_id"), F.col("constraint_name").alias("_taken"))
        judged = new.join(taken, "_id", "left").withColumn("_why", F.coalesce("_broken", "_taken"))
        tables[table] = judged.where("_why IS NULL").select(*shop[table].columns)
        part = judged.select(F.lit(table).alias("table_name"), F.col("_id").cast("string").alias("row_key"), F.inline("_changed"),
                             "_why", "_broken").select(
            "table_name", "row_key", "column_name", "new_value", F.col("_why").isNull().alias("ok"),
            F.when(F.col("_broken").isNotNull(), "23514").when(F.col("_why").isNotNull(), "23505").alias("sqlstate"),
            F.col("_why").alias("constraint_name"))
        report = part if report is None else report.unionByName(part)
    return report, tables


# References whose rows go with the row they refer to; all others keep it from being deleted.
CASCADES = {"order_items_order_id_fkey", "order_status_history_order_id_fkey"}


@dataclass
class Deletion:
    report: DataFrame   # table_name, row_key, deleted, sqlstate, constraint_name
    shop: Shop          # the tables without the deleted rows
    changed: set[str]


def delete_rows(shop: Shop, table: str, ids: DataFrame) -> Deletion:
    """Delete the rows of ``ids`` (the table's id column) unless another table still refers to them.

    A row that stays is reported with the first reference that keeps it (23001). Rows that belong to a
    deleted one, an order's lines and history, go with it; nothing refers to those.
    """
    key = ROW_KEY[table][0]
    judged, blocked = ids.select(key), F.lit(None).cast("string")
    for child, name, column, parent in FOREIGN_KEYS:
        if parent == table and name not in CASCADES:
            used = shop[child].select(F.col(column).alias(key)).join(ids.select(key), key, "left_semi").distinct()
            judged = judged.join(used.withColumn(f"_{name}", F.lit(True)), key, "left")
            blocked = F.coalesce(blocked, F.when(F.col(f"_{name}"), F.lit(name)))
    judged = cut_lineage(judged.select(key, blocked.alias("constraint_name")))
    gone = judged.where("constraint_name IS NULL").select(key)
    tables = {table: shop[table].join(gone, key, "left_anti").select(*shop[table].columns)}
    for child, name, column, parent in FOREIGN_KEYS:
        if parent == table and name in CASCADES:
            tables[child] = shop[child].join(gone.select(F.col(key).alias(column)), column, "left_anti").select(*shop[child].columns)
    stays = F.col("constraint_name").isNotNull()
    report = judged.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), (~stays).alias("deleted"),
                           F.when(stays, "23001").alias("sqlstate"), "constraint_name")
    return Deletion(report, shop.with_tables(**tables), set(tables))


def retention_purge(shop: Shop, before: Column) -> Deletion:
    """Delete finished orders from before an instant, then master data that is old or inactive and no longer referred to."""
    finished = F.col("status").isin("delivered", "cancelled") & (F.col("created_at") < before)
    old, inactive = F.col("created_at") < before, ~F.col("is_active")
    report, changed = None, set()
    for table, due in (("purchase_orders", finished), ("shoppers", old), ("catalog_products", inactive), ("depots", inactive),
                       ("product_categories", old)):
        done = delete_rows(shop, table, shop[table].where(due).select(ROW_KEY[table][0]))
        report = done.report if report is None else report.unionByName(done.report)
        shop, changed = done.shop, changed | done.changed
    return Deletion(report, shop, changed)
