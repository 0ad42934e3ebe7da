"""Helpers shared by the jobs: loading the shop and materialising intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import bytes_below, ensure_utc, new_run_dir
from ..sources.schemas import READ_SCHEMAS
from ..sources.tables import Shop, load_shop, table_path

# Stored data that one task reads. It gets a quarter as much shuffled data, since joins and aggregations hold many times that in memory.
BYTES_PER_TASK = 16 << 20


def shop_of(spark: SparkSession, data_dir: str) -> Shop:
    """The shop in ``data_dir``. Shuffles are cut finely enough for its size, so larger tables make more tasks, not larger ones."""
    ensure_utc(spark)
    stored = bytes_below(spark, [table_path(data_dir, name) for name in READ_SCHEMAS])
    # One shuffle partition for each share of shuffled data.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * stored // BYTES_PER_TASK)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(BYTES_PER_TASK // 4))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(BYTES_PER_TASK))
    return load_shop(spark, data_dir)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Used after settling requests or assigning ids: later steps read the written result
    instead of recomputing it, which cuts the lineage and keeps every derived table
    consistent with the same outcomes even if executors are lost.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
