"""Running sums that stay parallel when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values of the ordering column that one slice of a key covers, so also the most rows of it.
SLICE_ROWS = 1 << 16


def running_sum(df: DataFrame, keys: list[str], order_col: str, value_col: str, name: str,
                bucket_width: int = SLICE_ROWS) -> DataFrame:
    """Inclusive running sum of ``value_col`` per ``keys`` in ``order_col`` order.

    A key may hold a third of all rows, so the sum is built in two levels: rows are summed
    inside slices (key, order_col // bucket_width), slices are small and run in parallel,
    and each slice adds the total of the key's earlier slices from a per-slice table that
    is tiny next to the data. ``order_col`` must be an integer that identifies the row
    within its key.
    """
    b = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(bucket_width)))
    totals = b.groupBy(*keys, "_slice").agg(F.sum(value_col).alias("_t"))
    w_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice", F.coalesce(F.sum("_t").over(w_slices), F.lit(0)).alias("_off"))
    w_rows = Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_in", F.sum(value_col).over(w_rows))
    return (inner.join(offsets, [*keys, "_slice"], "inner")
            .withColumn(name, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_slice", "_off", "_in"))


def running_totals(df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column], rows: int | None = None) -> DataFrame:
    """Add a running sum of each value over the earlier rows of its key, 0 for the first row.

    Works in slices like ``running_sum``, for several values in one pass. Where ``rows``, the number of
    rows of ``df``, is known and small enough for one slice, keys need no slicing. Keys must not be
    null, and ``order_col`` identifies a row within its key or its key's equal rows hold no values.
    """
    before = [Window.unboundedPreceding, -1]
    total = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(*before)), F.lit(0))
    if rows is not None and rows <= SLICE_ROWS:
        whole = Window.partitionBy(*keys).orderBy(order_col)
        return df.select("*", *[total(value.cast("long"), whole).alias(name) for name, value in values.items()])
    b = df.withColumns({"_slice": F.floor(F.col(order_col) / F.lit(SLICE_ROWS)),
                        **{f"_{name}": value.cast("long") for name, value in values.items()}})
    slices, within = Window.partitionBy(*keys).orderBy("_slice"), Window.partitionBy(*keys, "_slice").orderBy(order_col)
    offsets = b.groupBy(*keys, "_slice").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in values]).select(
        *keys, "_slice", *[total(f"_{n}", slices).alias(f"_before_{n}") for n in values])
    inner = b.select("*", *[total(f"_{n}", within).alias(f"_within_{n}") for n in values])
    return inner.join(offsets, [*keys, "_slice"]).select(
        *df.columns, *[(F.col(f"_before_{n}") + F.col(f"_within_{n}")).alias(n) for n in values])
