"""Results as the JSON documents the web API returns.

Documents are built with ``to_json(struct(...))`` inside Spark: keys keep the order of the
struct's fields, money is text with two decimals, instants are ISO-8601 UTC with
milliseconds, ids and counts are numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ERROR_CLASSES, HTTP_STATUS
from ..functions.columns import iso_millis, money_text
from ..sources.tables import Shop
from .reports import availability, best_selling_products, order_units


def customer_orders_documents(shop: Shop) -> DataFrame:
    """One document per customer with orders: {"customerId", "orders": [newest first]}."""
    orders = (shop["purchase_orders"].select("order_id", "customer_id", "status", "total_amount", "created_at")
              .join(shop["shoppers"].select("customer_id"), "customer_id", "left_semi"))
    o = order_units(shop, orders)
    entry = F.struct(
        F.col("created_at").alias("k1"), F.col("order_id").alias("k2"),
        F.struct(F.col("order_id").alias("orderId"), F.col("status").alias("status"),
                 money_text("total_amount").alias("totalAmount"), F.col("item_count").alias("itemCount"),
                 iso_millis("created_at").alias("createdAt")).alias("doc"))
    per = o.groupBy("customer_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("e"))
    doc = F.to_json(F.struct(F.col("customer_id").alias("customerId"),
                             F.transform("e", lambda x: x["doc"]).alias("orders")))
    return per.select("customer_id", doc.alias("document"))


def best_sellers_document(shop: Shop, start="2025-01-01", end="2025-06-30", limit: int = 10) -> DataFrame:
    """One document {"start","end","limit","products":[...]} for the best-seller report."""
    top = best_selling_products(shop, start, end, limit)
    item = F.struct(F.col("rank").alias("k"), F.struct(
        F.col("product_id").alias("productId"), F.col("sku").alias("sku"), F.col("name").alias("name"),
        F.col("units_sold").alias("unitsSold"), money_text("revenue").alias("revenue")).alias("doc"))
    # At most ``limit`` rows reach this single group.
    agg = top.agg(F.sort_array(F.collect_list(item)).alias("p"))
    doc = F.to_json(F.struct(F.lit(str(start)).alias("start"), F.lit(str(end)).alias("end"),
                             F.lit(limit).alias("limit"),
                             F.coalesce(F.transform("p", lambda x: x["doc"]),
                                        F.array().cast("array<struct<productId:bigint,sku:string,name:string,"
                                                       "unitsSold:bigint,revenue:string>>")).alias("products")))
    return agg.select(doc.alias("document"))


def availability_documents(shop: Shop) -> DataFrame:
    """Availability answers for the known pairs that reservation requests ask about."""
    pairs = (shop["command_log"].filter((F.col("kind") == "reserve") & F.col("product_id").isNotNull()
                                        & F.col("warehouse_id").isNotNull())
             .select("product_id", "warehouse_id").distinct())
    a = availability(shop, pairs).filter("ok")
    doc = F.to_json(F.struct(F.col("product_id").alias("productId"), F.col("warehouse_id").alias("warehouseId"),
                             F.col("quantity_on_hand").alias("quantityOnHand"),
                             F.col("quantity_reserved").alias("quantityReserved"),
                             F.col("quantity_available").alias("quantityAvailable")))
    return a.select("product_id", "warehouse_id", doc.alias("document"))


def reservation_documents(outcomes: DataFrame) -> DataFrame:
    """Responses of accepted reservations: product, warehouse, reserved and still available."""
    doc = F.to_json(F.struct(F.col("product_id").alias("productId"), F.col("warehouse_id").alias("warehouseId"),
                             F.col("quantity").alias("reservedQuantity"),
                             F.col("remaining").alias("quantityAvailable")))
    return outcomes.filter("ok").select("request_seq", doc.alias("document"))


def error_class(sqlstate) -> F.Column:
    """Error class of a SQLSTATE (INTERNAL_ERROR for any code not listed)."""
    m = F.create_map(*[x for k, v in ERROR_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[sqlstate], F.lit("INTERNAL_ERROR"))


def http_status(cls) -> F.Column:
    m = F.create_map(*[x for k, v in HTTP_STATUS.items() for x in (F.lit(k), F.lit(v))])
    return m[cls]


def reject_documents(outcomes: DataFrame) -> DataFrame:
    """HTTP error responses of rejected requests: {"error": {"code", "message", "sqlstate"}}."""
    cls = error_class(F.col("sqlstate"))
    doc = F.to_json(F.struct(F.struct(cls.alias("code"), F.col("message").alias("message"),
                                      F.col("sqlstate").alias("sqlstate")).alias("error")))
    return outcomes.filter(~F.col("ok")).select("request_seq", http_status(cls).cast("int").alias("http_status"),
                                                doc.alias("document"))
