"""Versioned snapshots of the shop tables and JSON document sinks.

A snapshot folder holds one sub-folder per version (``v=<sortable id>``). Each attempt to write a
version uses a folder of its own, and a ``_COMPLETE`` marker that lists every table's parts is
written last. Readers take the newest version with a marker, so they see either the old tables or
the complete new ones, and an attempt that broke off is simply never listed.

A version need not rewrite what it extends. It can add rows, and it can hold changed rows that
replace those with the same key in earlier parts: readers keep the newest row per key.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_dirs, path_exists, read_marker, shared_dir, write_marker
from .schemas import READ_SCHEMAS, ROW_KEY, SHOP_TABLES
from .tables import Shop, table_path

MARKER = "_COMPLETE"
# A table that grew by more parts than this gets its added parts merged into one.
MOST_PARTS = 50

# Physical layouts: how orders, lines and history are clustered in their files, so that
# Parquet min/max statistics let range and key lookups skip row groups. Order ids grow with
# creation time, so lines sorted by order id follow the orders' time order too.
LAYOUTS = {
    "created_at": {"purchase_orders": ["created_at", "order_id"],
                   "order_lines": ["order_id", "order_item_id"],
                   "status_history": ["order_id", "changed_at"]},
    "customer": {"purchase_orders": ["customer_id", "created_at"],
                 "order_lines": ["order_id", "order_item_id"],
                 "status_history": ["order_id", "changed_at"]},
}


def published_root(spark: SparkSession) -> str:
    """Where the shop's current version is published; ``latest_version`` of it is what other jobs read."""
    return f"{shared_dir(spark)}/published"


def new_version_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version; only versions after it are looked at besides."""
    names = [d for d in list_dirs(spark, root) if d.startswith("v=")]
    return next((f"{root}/{d}" for d in reversed(names) if path_exists(spark, f"{root}/{d}/{MARKER}")), None)


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> None:
    """Write one table; clustered tables are range partitioned and sorted by their keys."""
    if cluster_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], layout: str = "created_at",
                  version: str | None = None, appends: dict[str, DataFrame] | None = None,
                  base: str | None = None, changes: dict[str, DataFrame] | None = None) -> str:
    """Write a new complete version below ``root`` and return its path.

    ``tables`` are written whole. ``appends`` hold only the rows added to a table that only
    grows (orders, lines, history); readers add them to the same table of ``base`` (a data
    folder or an earlier version), so a batch never rewrites the large tables it extends.
    ``changes`` hold whole rows, one per key, that replace those of ``base``. Tables that are not
    named stay as in ``base``. The completion marker is written last.
    """
    if (appends or changes) and base is None:
        raise ValueError("added and changed rows need the base they extend")
    path = f"{root.rstrip('/')}/v={version or new_version_id()}"
    attempt = f"{path}/{uuid.uuid4().hex}"
    order = LAYOUTS[layout]
    parts, changed = (table_parts(spark, base), table_changes(spark, base)) if base is not None else ({}, {})
    for name, df in tables.items():
        write_table(df, f"{attempt}/{name}.parquet", order.get(name))
        parts[name] = [f"{attempt}/{name}.parquet"]
        changed.pop(name, None)
    for name, df in (appends or {}).items():
        write_table(df, f"{attempt}/{name}.parquet", order.get(name))
        parts[name] = [*parts.get(name, []), f"{attempt}/{name}.parquet"]
        if len(parts[name]) > MOST_PARTS:
            merged = f"{attempt}/{name}.merged.parquet"
            write_table(spark.read.schema(READ_SCHEMAS[name]).parquet(*parts[name][1:]), merged, order.get(name))
            parts[name] = [parts[name][0], merged]
    for name, df in (changes or {}).items():
        write_table(df, f"{attempt}/{name}.changed.parquet")
        changed[name] = [*changed.get(name, []), f"{attempt}/{name}.changed.parquet"]
        if len(changed[name]) > MOST_PARTS:
            merged = f"{attempt}/{name}.changes.parquet"
            write_table(newest_rows(spark, name, changed[name]), merged)
            changed[name] = [merged]
    write_marker(spark, f"{path}/{MARKER}", json.dumps({"parts": parts, "changes": changed}, sort_keys=True))
    return path


def write_versions(spark: SparkSession, root: str, versions: dict[int, str], appends: dict[str, DataFrame],
                   changes: dict[str, DataFrame], base: str) -> None:
    """Write several versions, each extending the one before, from rows that name theirs in ``period``.

    ``versions`` gives the version id of each period, in order. All rows are written in one pass per
    table; then each version gets its marker, so readers see the versions appear one by one.
    """
    attempt = f"{root}/rows-{uuid.uuid4().hex}"
    parts, changed = table_parts(spark, base), table_changes(spark, base)
    folders = {}
    for into, tables in ((parts, appends), (changed, changes)):
        for name, rows in tables.items():
            path = f"{attempt}/{name}{'.changed' if into is changed else ''}.parquet"
            rows.repartition("period").write.partitionBy("period").parquet(path)
            folders[path] = (into, name, set(list_dirs(spark, path)))
    for period, version in versions.items():
        for path, (into, name, written) in folders.items():
            if f"period={period}" in written:
                into[name] = [*into.get(name, []), f"{path}/period={period}"]
        write_marker(spark, f"{root}/v={version}/{MARKER}", json.dumps({"parts": parts, "changes": changed}, sort_keys=True))


def newest_rows(spark: SparkSession, name: str, changes: list[str]) -> DataFrame:
    """The newest of the changed rows of each key; later folders hold newer rows."""
    rows = None
    for number, path in enumerate(changes):
        part = spark.read.schema(READ_SCHEMAS[name]).parquet(path).withColumn("_part", F.lit(number))
        rows = part if rows is None else rows.unionByName(part)
    if len(changes) == 1:
        return rows.drop("_part")
    whole = F.struct(*READ_SCHEMAS[name].fieldNames())
    return rows.groupBy(*ROW_KEY[name]).agg(F.max_by(whole, "_part").alias("_newest")).select("_newest.*")


def compact(spark: SparkSession, root: str) -> str | None:
    """Write a version in which the changed rows of the newest one are merged into their tables.

    It sorts right after the version it merges, before any that is written later.
    """
    latest = latest_version(spark, root)
    changed = table_changes(spark, latest) if latest else {}
    if not changed:
        return latest
    shop = read_version(spark, latest)
    return write_version(spark, root, {name: shop[name] for name in changed}, base=latest,
                         version=f"{latest.rsplit('/v=', 1)[1]}-merged")


def table_changes(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The folders of changed rows of each table of a version, oldest first."""
    return json.loads(read_marker(spark, f"{path}/{MARKER}"))["changes"] if path_exists(spark, f"{path}/{MARKER}") else {}


def table_parts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The Parquet folders of each table of a version, or of a plain data folder."""
    if path_exists(spark, f"{path}/{MARKER}"):
        return json.loads(read_marker(spark, f"{path}/{MARKER}"))["parts"]
    return {name: [table_path(path, name)] for name in READ_SCHEMAS if path_exists(spark, table_path(path, name))}


def write_snapshot(shop: Shop, root: str, layout: str = "created_at",
                   tables: tuple[str, ...] = SHOP_TABLES) -> tuple[str, DataFrame]:
    """Write the shop tables, exact copies dropped, as a new version; report rows written.

    Other tables of the version before stay in it.

    The counts are read back from the written files, so they describe what readers will see.
    """
    spark = shop.spark
    frames = {name: shop.clean(name) for name in tables}
    path = write_version(spark, root, frames, layout, base=latest_version(spark, root))
    written, counts = read_version(spark, path), None
    for name in tables:
        c = (written[name].agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("table_name"), "rows_written"))
        counts = c if counts is None else counts.unionByName(c)
    return path, counts


def read_version(spark: SparkSession, path: str) -> Shop:
    """The tables of a version, each one scan over all its parts, with changed rows in place of older ones.

    Only the keys of changed rows are looked up in the large parts, which are neither sorted nor rewritten.
    """
    changed, tables = table_changes(spark, path), {}
    for name, parts in table_parts(spark, path).items():
        tables[name] = spark.read.schema(READ_SCHEMAS[name]).parquet(*parts)
        if name in changed:
            newest = newest_rows(spark, name, changed[name])
            tables[name] = tables[name].join(newest.select(*ROW_KEY[name]), list(ROW_KEY[name]), "left_anti").select(
                *newest.columns).unionByName(newest)
    return Shop(spark, None, tables)


def write_documents(df: DataFrame, path: str, column: str = "document") -> None:
    """Write one JSON document per line (JSON lines text files)."""
    df.select(column).write.mode("errorifexists").text(path)
