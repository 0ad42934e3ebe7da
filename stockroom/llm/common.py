"""Session preparation, table reads and written intermediates of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc, new_run_dir, shared_dir

# Rows per Arrow batch. Texts reach megabytes, so a batch is kept small enough for one worker.
ROWS_PER_BATCH = 500


def prepare(spark: SparkSession) -> None:
    """Settings the jobs rely on; also names the shared folder for checkpoints."""
    ensure_utc(spark)
    shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and continue from the written table.

    Python work is then done once however many branches follow, and a lost executor costs
    the rows it was working on, not the whole lineage.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str):
    """A text column as its UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it; for helper columns beside those of a caller."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
