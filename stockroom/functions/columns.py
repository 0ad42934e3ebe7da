"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five order statuses, exactly as stored by valid rows.
STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
# Orders that count as sales.
SOLD_STATUSES = ("paid", "shipped", "delivered")
# Orders whose units are still reserved in stock.
OPEN_STATUSES = ("pending", "paid")
# Lifecycle moves an order may make (from, to).
ALLOWED_MOVES = (("pending", "paid"), ("pending", "cancelled"), ("paid", "cancelled"),
                 ("paid", "shipped"), ("shipped", "delivered"))

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
MAX_MONEY = "9999999999.99"


def is_sold(status: Column) -> Column:
    return status.isin(*SOLD_STATUSES)


def is_open(status: Column) -> Column:
    return status.isin(*OPEN_STATUSES)


def line_value(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price, exact (decimal(23,2))."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast(T.DecimalType(10, 0)) * p


def money_sum(value: Column) -> Column:
    """Sum of money values typed decimal(22,2), the type of a sum of decimal(12,2)."""
    return F.sum(value).cast(MONEY_SUM)


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def utc_instant(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant or the start of a UTC day."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def day_range(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    """Bounds [start 00:00, end + 1 day 00:00) as timestamp literals, so the filter reaches the scan."""
    return utc_instant(start), utc_instant(end + dt.timedelta(days=1))


def iso_millis(ts: Column | str) -> Column:
    """ISO-8601 UTC text with milliseconds and Z, as the web API writes instants."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def money_text(value: Column | str) -> Column:
    """Money as text with exactly two decimals."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(MONEY_SUM).cast("string")


def distinct_lines(joined: DataFrame) -> DataFrame:
    """Drop exact copies of order lines after they were joined on ``order_id``.

    Copies share ``order_item_id``. Deduplicating on ``(order_id, order_item_id)`` lets the
    aggregate reuse the join's hash partitioning on ``order_id`` instead of shuffling the
    largest table a second time.
    """
    return joined.dropDuplicates(["order_id", "order_item_id"])


def ranked(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "rank") -> DataFrame:
    """row_number within small groups (orders, periods, requests)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def bucketed_rank(df: DataFrame, partition_by: list[str], order_by: list[Column], bucket: Column,
                  bucket_descending: bool, name: str = "rank") -> DataFrame:
    """row_number per group that stays parallel when one group is huge.

    ``bucket`` must be a coarsening of the leading sort key (for example the day of a
    timestamp). Rows are numbered inside (group, bucket) slices; each slice then adds the
    number of rows in earlier slices of its group, which comes from a small per-slice count
    table. A customer holding a third of all orders is thus spread over thousands of tasks.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if bucket_descending else F.col("_bucket").asc()
    w = (Window.partitionBy(*partition_by).orderBy(border) if partition_by else Window.orderBy(border)
         ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    numbered = b.withColumn("_rn", F.row_number().over(inner))
    return (numbered.join(offsets, [*partition_by, "_bucket"], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_offset", "_rn"))
