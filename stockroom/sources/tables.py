"""Typed reads of the shop tables and the bundle that jobs pass around."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import COPY_KEYS, READ_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(READ_SCHEMAS[name]).parquet(table_path(root, name))


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of exact copies.

    Where copies share a key the shuffle hashes only that key; otherwise the whole row is compared.
    """
    keys = COPY_KEYS.get(name)
    if keys:
        return df.dropDuplicates(list(keys))
    return df.distinct()


class Shop:
    """Lazily read shop tables from one folder.

    ``shop["order_lines"]`` is the raw typed table; ``shop.clean("order_lines")`` has exact
    copies removed. Tables that may receive redelivered rows (lines, history, requests,
    payloads) drop copies by their key; the other tables hold no repeated rows, so their
    clean form is the table itself and costs no shuffle. Nothing is scanned until a job runs an action, and Catalyst prunes the
    columns each job needs straight into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = dict(frames or {})
        self._clean: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.root is None:
                raise KeyError(name)
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        if name not in self._clean:
            self._clean[name] = drop_copies(self[name], name) if name in COPY_KEYS else self[name]
        return self._clean[name]

    def with_tables(self, **frames: DataFrame) -> "Shop":
        """A new bundle where the given tables are replaced."""
        merged = dict(self._raw)
        merged.update(frames)
        out = Shop(self.spark, self.root, merged)
        for k, v in self._clean.items():
            if k not in frames:
                out._clean[k] = v
        return out


def load_shop(spark: SparkSession, root: str) -> Shop:
    return Shop(spark, root)
