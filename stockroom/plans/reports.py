"""Report jobs: each takes (spark, data_dir) and returns the report DataFrame.

``data_dir`` holds one Parquet file per table. The parameters of each job are the ones the
shop's dashboards and pages use; the operator functions accept others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import planning as P
from ..operators import reports as R
from .common import shop_of


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products by units sold in the first half of 2025."""
    return R.best_selling_products(shop_of(spark, data_dir), "2025-01-01", "2025-06-30", 10)


def best_sellers_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 for the day, week, month, quarter and year ending 2026-06-30."""
    return R.best_sellers_periods(shop_of(spark, data_dir), "2026-06-30", 10)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_orders(shop_of(spark, data_dir))


def customer_orders_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the busiest account, customer 1."""
    return R.customer_orders_lookup(shop_of(spark, data_dir), 1)


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_availability(shop_of(spark, data_dir))


def product_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_inventory_summary(shop_of(spark, data_dir))


def inventory_summary_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary row of the best seller's SKU."""
    return R.inventory_summary_by_sku(shop_of(spark, data_dir), "OUTD-000007")


def inventory_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the category named exactly 'Outdoor'."""
    return R.inventory_summary_by_category(shop_of(spark, data_dir), "Outdoor")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_history(shop_of(spark, data_dir))


def open_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.open_demand(shop_of(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customers_without_orders(shop_of(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dataset_profile(shop_of(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_category_sales(shop_of(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_spend_summary(shop_of(spark, data_dir))


def top_customers_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 customers by amount spent on sold orders created in 2025."""
    return R.top_customers(shop_of(spark, data_dir), "2025-01-01", "2025-12-31", 10)


def warehouse_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.warehouse_order_load(shop_of(spark, data_dir))


def orders_created_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created in the first week of June 2026."""
    return R.orders_created_between(shop_of(spark, data_dir), "2026-06-01T00:00:00Z", "2026-06-08T00:00:00Z")


def order_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's status at the start of 2026."""
    return R.order_status_as_of(shop_of(spark, data_dir), "2026-01-01T00:00:00Z")


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_durations(shop_of(spark, data_dir))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_funnel(shop_of(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_cohorts(shop_of(spark, data_dir))


def stock_value_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_value_by_warehouse(shop_of(spark, data_dir))


def fulfilment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fulfilment_lead_times(shop_of(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellation_rates(shop_of(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_buyers(shop_of(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_order_value_quantiles(shop_of(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.heavy_hitter_products(shop_of(spark, data_dir))


def requested_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lists of all customers that order requests name, with rejects for null and unknown ids."""
    shop = shop_of(spark, data_dir)
    return R.requested_customer_orders(shop, shop["command_log"].where(F.col("kind") == "create_order"))


def plan_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between warehouses so that short open orders can ship."""
    return P.plan_stock_transfers(shop_of(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought with each product."""
    return P.bought_together(shop_of(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product expected to be ordered in June 2026."""
    return P.forecast_product_demand(shop_of(spark, data_dir))


def revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their share of revenue."""
    return P.revenue_classes(shop_of(spark, data_dir))
