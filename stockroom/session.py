"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Request bodies may repeat a key; as in the JSON the shop accepts, the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockroom",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Session settings the jobs rely on, and the package shipped to Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their materialised tables and stream checkpoints below it, so a lost
    executor never loses more than a task's worth of work. On a cluster it must be set; a
    local session without it (one machine, so any folder is shared) gets a fresh folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        import tempfile

        path = tempfile.mkdtemp(prefix="stockroom-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's filesystem so it works on any store."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def bytes_below(spark: SparkSession, paths: list[str]) -> int:
    """Size of the files at or below ``paths``; missing ones count nothing."""
    jvm = spark.sparkContext._jvm
    conf, total = spark.sparkContext._jsc.hadoopConfiguration(), 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        total += fs.getContentSummary(p).getLength() if fs.exists(p) else 0
    return total


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a completion marker."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()




_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (Arrow UDFs, folds, stateful streams).

    In local mode the package is zipped once per process and added with ``addPyFile``, so
    jobs run from a source checkout. On a cluster the package is deployed with the
    application (``spark-submit --py-files``) and nothing is shipped here.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="stockroom-")
    archive = os.path.join(folder, "stockroom.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds many branches of a plan (each branch would
    otherwise recompute it, Python UDFs included) and where a lost executor should not
    force recomputation from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_round(df, name: str):
    """Like ``cut_lineage``, for the table that a loop passes from round to round.

    A checkpointed frame keeps all that Spark has inferred about its columns. In a loop that grows with
    every round until planning takes longer than the work, so the table is written and read as a new one.
    The files are left plain, so that their size tells Spark how large a side of a join would be in memory.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small marker file, read through Hadoop's filesystem."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
