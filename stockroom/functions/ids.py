"""Identity values: dense, increasing ids that continue after the current maximum."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def max_id(df: DataFrame, col: str) -> int:
    """The largest value of ``col`` (0 for an empty table), fetched as one scalar."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order_by: list[str], base: int, name: str,
               partitions: int | None = None) -> DataFrame:
    """Number ``rows`` base+1, base+2, ... by ``order_by``.

    ``order_by`` must identify a row. Rows are range partitioned and sorted, each partition
    numbers its rows in one streaming pass, and a table of per-partition counts (one row per
    partition, so bounded by the partition count) gives each partition its offset. No task
    ever holds more than its own partition.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(parted.schema.fields + [T.StructField("_local", T.LongType(), False)])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for b in batches:
            b = b.copy()
            b["_local"] = range(seen + 1, seen + len(b) + 1)
            seen += len(b)
            yield b

    numbered = parted.mapInPandas(number, schema)
    counts = numbered.groupBy("_pid").agg(F.max("_local").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0).cast("long")).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_pid", "inner")
    return (out.withColumn(name, F.lit(base).cast("long") + F.col("_off") + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def line_ids(lines: DataFrame, seq_col: str, line_col: str, base: int, name: str = "order_item_id") -> DataFrame:
    """New line ids without a global numbering: base + (seq - 1) * width + line number.

    ``width`` is the longest line list, so ids of different orders never collide and all
    lie above ``base``; they are unique and stable, not dense.
    """
    width = lines.agg(F.max(line_col)).first()[0] or 1
    return lines.withColumn(name, F.lit(base) + (F.col(seq_col) - 1) * F.lit(int(width)) + F.col(line_col))
