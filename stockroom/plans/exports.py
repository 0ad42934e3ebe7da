"""Export jobs: API documents written as JSON lines below the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import exports as X
from ..sources.snapshot import write_documents
from .commands import reserve_outcomes
from .common import materialize, run_dir, shop_of


def _written(df: DataFrame, job: str) -> DataFrame:
    out = run_dir(spark=df.sparkSession, job=job)
    docs = materialize(df, f"{out}/rows.parquet")
    write_documents(docs, f"{out}/documents")
    return docs


def export_customer_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's order list as the customer endpoint returns it."""
    return _written(X.customer_orders_documents(shop_of(spark, data_dir)), "export_customer_orders_json")


def export_best_sellers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-half-2025 best-seller report as the report endpoint returns it."""
    return _written(X.best_sellers_document(shop_of(spark, data_dir), "2025-01-01", "2025-06-30", 10),
                    "export_best_sellers_json")


def export_availability_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability answers for every known pair that reservation requests ask about."""
    return _written(X.availability_documents(shop_of(spark, data_dir)), "export_availability_json")


def export_reservation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of the accepted reservations of the batch."""
    outcomes = reserve_outcomes(spark, data_dir, run_dir(spark, "export_reservation_responses"))
    return _written(X.reservation_documents(outcomes), "export_reservation_responses")


def export_reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP error responses of the rejected reservations of the batch."""
    outcomes = reserve_outcomes(spark, data_dir, run_dir(spark, "export_reject_responses"))
    return _written(X.reject_documents(outcomes), "export_reject_responses")
