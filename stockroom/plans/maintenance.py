"""Jobs that rewrite shop tables; each publishes a new snapshot version below the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import ShopError
from ..functions.columns import utc_instant
from ..functions.ids import max_id
from ..operators import maintenance as M
from ..operators import updates as U
from ..sources.snapshot import published_root, write_version
from .common import materialize, run_dir, shop_of


def _publish(spark: SparkSession, job: str, change: M.Change) -> DataFrame:
    out = run_dir(spark, job)
    report = materialize(change.report, f"{out}/report.parquet")
    write_version(spark, f"{out}/snapshot", change.tables)
    return report


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset each order's total to the sum of its lines and publish the orders."""
    return _publish(spark, "recompute_order_totals", M.recompute_order_totals(shop_of(spark, data_dir)))


def rebuild_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reserved stock to open demand; publish only if every row keeps the stock rule.

    The per-row report is returned either way; when a row breaks the rule nothing is
    published and the written report says so (the job as a whole fails with 23514 when
    called through :func:`publish_rebuilt_reservations`).
    """
    shop = shop_of(spark, data_dir)
    change = M.rebuild_reservations(shop, top_up=False)
    out = run_dir(spark, "rebuild_reservations")
    report = materialize(change.report, f"{out}/report.parquet")
    if report.filter(~F.col("ok")).limit(1).count() == 0:
        write_version(spark, f"{out}/snapshot", {"stock_levels": report.drop("ok")})
    return report


def publish_rebuilt_reservations(spark: SparkSession, data_dir: str) -> str:
    """Strict form: raise ShopError 23514 instead of returning a report with broken rows."""
    shop = shop_of(spark, data_dir)
    change = M.rebuild_reservations(shop, top_up=False)
    out = run_dir(spark, "rebuild_reservations")
    report = materialize(change.report, f"{out}/report.parquet")
    if report.filter(~F.col("ok")).limit(1).count():
        raise ShopError("23514", "rebuilt reservations break inventory_reserved_within_on_hand")
    return write_version(spark, f"{out}/snapshot", {"stock_levels": report.drop("ok")})


def rebuild_reservations_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reserved stock to open demand, raising stock on hand where it would not cover it."""
    return _publish(spark, "rebuild_reservations_top_up",
                    M.rebuild_reservations(shop_of(spark, data_dir), top_up=True))


def purge_inactive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, "purge_inactive_products", M.purge_inactive_products(shop_of(spark, data_dir)))


def purge_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled orders created before 2024 with their lines and history."""
    return _publish(spark, "purge_cancelled_orders",
                    M.purge_cancelled_orders(shop_of(spark, data_dir), "2024-01-01T00:00:00Z"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that share an email but for its case; publish the accounts left and the orders that moved."""
    change = M.merge_duplicate_customers(shop_of(spark, data_dir))
    report = materialize(change.report, f"{run_dir(spark, 'merge_duplicate_customers')}/report.parquet")
    write_version(spark, published_root(spark), {"shoppers": change.tables["shoppers"]}, base=data_dir,
                  changes={"purchase_orders": change.tables["purchase_orders"]})
    return report


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete finished orders from before 2025 and master data no longer needed; publish the changed tables as one version."""
    shop = shop_of(spark, data_dir)
    done = U.retention_purge(shop, utc_instant("2025-01-01T00:00:00Z"))
    report = materialize(done.report, f"{run_dir(spark, 'retention_purge')}/report.parquet")
    write_version(spark, published_root(spark), {table: done.shop[table] for table in sorted(done.changed)}, base=data_dir)
    return report


def clean_shop_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair badly written values; publish the updated rows with a history row per changed status, write refused updates."""
    shop = shop_of(spark, data_dir)
    out = run_dir(spark, "clean_shop_values")
    report, changed = U.clean_shop_values(shop)
    report = materialize(report, f"{out}/report.parquet")
    report.filter(~F.col("ok")).write.parquet(f"{out}/rejects.parquet")
    moved = (changed["purchase_orders"].select("order_id", F.col("status").alias("new_status"))
             .join(shop["purchase_orders"].select("order_id", F.col("status").alias("old_status")), "order_id"))
    # One new row per order: the largest history id plus the order id is new and unique.
    history = moved.select((F.lit(max_id(shop["status_history"], "history_id")) + F.col("order_id")).alias("history_id"), "order_id",
                           "old_status", "new_status", F.current_timestamp().alias("changed_at"))
    write_version(spark, published_root(spark), {}, appends={"status_history": history}, changes=changed, base=data_dir)
    return report


def backfill_creation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing creation rows; the new ids are written once and then reused."""
    shop = shop_of(spark, data_dir)
    out = run_dir(spark, "backfill_creation_history")
    rows = materialize(M.backfill_creation_history(shop).report, f"{out}/report.parquet")
    added = rows.select("history_id", "order_id", F.lit(None).cast("string").alias("old_status"), "new_status",
                        "changed_at")
    write_version(spark, f"{out}/snapshot", {}, appends={"status_history": added}, base=data_dir)
    return rows
