"""Reports on orders, sales and stock.

Every report is a function of a :class:`~stockroom.sources.tables.Shop` (plus parameters)
returning a lazy DataFrame. Filters on ``created_at`` compare the bare column with
timestamp literals, so they reach the Parquet scan; order lines are joined to the orders
they belong to before their exact copies are dropped, which reuses the join's partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import ShopError
from ..functions.columns import (MONEY_SUM, bucketed_rank, day_range, distinct_lines, is_open, is_sold,
                                 line_value, money_sum, month_start, ranked, utc_instant)
from ..sources.tables import Shop

LINE_COLS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_report_args(start, end, limit) -> tuple[dt.date, dt.date, int]:
    """Argument rules of the best-seller report; raises ShopError 22023."""
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None or limit is None:
        raise ShopError("22023", "start date, end date and limit must not be NULL")
    if start > end:
        raise ShopError("22023", f"start date {start} is after end date {end}")
    if limit < 1:
        raise ShopError("22023", f"limit must be at least 1, got {limit}")
    return start, end, int(limit)


def sold_lines(shop: Shop, start_ts=None, end_ts=None, order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order lines of sold orders created in [start_ts, end_ts)."""
    orders = shop["purchase_orders"].filter(is_sold(F.col("status")))
    if start_ts is not None:
        orders = orders.filter((F.col("created_at") >= start_ts) & (F.col("created_at") < end_ts))
    orders = orders.select("order_id", *order_cols)
    lines = shop["order_lines"].select(*LINE_COLS)
    return distinct_lines(lines.join(orders, "order_id", "inner"))


def product_sales(lines: DataFrame, *group: str) -> DataFrame:
    return (lines.groupBy(*group, "product_id")
            .agg(F.sum("quantity").alias("units_sold"), money_sum(line_value()).alias("revenue")))


def top_products(sales: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` products by units, revenue, then id, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of ``limit`` rows
    per partition, so no task ever holds more than that.
    """
    order = [F.col("units_sold").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    top = sales.orderBy(*order).limit(limit)
    return ranked(top, [], order).withColumn("rank", F.col("rank").cast("int"))


def best_selling_products(shop: Shop, start="2025-01-01", end="2025-06-30", limit: int = 10) -> DataFrame:
    """Top products by units sold between two inclusive UTC days, with revenue at the prices paid."""
    start, end, limit = check_report_args(start, end, limit)
    lo, hi = day_range(start, end)
    top = top_products(product_sales(sold_lines(shop, lo, hi)), limit)
    products = shop["catalog_products"].select("product_id", "sku", "name")
    # The top side holds at most ``limit`` rows, so broadcasting it is bounded.
    return (products.join(F.broadcast(top), "product_id", "inner")
            .select("rank", "product_id", "sku", "name", "units_sold", "revenue"))


def period_bounds(end: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Start and end day of the day, week, month, quarter and year periods ending on ``end``."""
    def months_back(d: dt.date, n: int) -> dt.date:
        y, m = d.year, d.month - n
        while m < 1:
            m += 12
            y -= 1
        return dt.date(y, m, 1)

    nxt = end + dt.timedelta(days=1)
    return [
        ("day", end, end),
        ("week", end - dt.timedelta(days=6), end),
        ("month", months_back(nxt, 1) if nxt.day == 1 else end.replace(day=1), end),
        ("quarter", months_back(nxt, 3) if nxt.day == 1 else months_back(end.replace(day=1), 2), end),
        ("year", months_back(nxt, 12) if nxt.day == 1 else months_back(end.replace(day=1), 11), end),
    ]


def best_sellers_periods(shop: Shop, end="2026-06-30", limit: int = 10) -> DataFrame:
    """Top sellers for the day, week, month, quarter and year ending on ``end``, in one scan.

    Each sold line is tagged with every period it falls in; one aggregation over
    (period, product) and a top-k per period replace five separate reports.
    """
    end = _as_date(end)
    bounds = period_bounds(end)
    lo = min(b[1] for b in bounds)
    lo_ts, hi_ts = day_range(lo, end)
    lines = sold_lines(shop, lo_ts, hi_ts, ("created_at",))
    tags = F.array_compact(F.array(*[
        F.when((F.col("created_at") >= day_range(s, e)[0]) & (F.col("created_at") < day_range(s, e)[1]),
               F.lit(name)) for name, s, e in bounds]))
    tagged = lines.withColumn("period", F.explode(tags))
    sales = product_sales(tagged, "period")
    order = [F.col("units_sold").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    top = ranked(sales, ["period"], order).filter(F.col("rank") <= limit)
    products = shop["catalog_products"].select("product_id", "sku", "name")
    # At most 5 x limit rows.
    return (products.join(F.broadcast(top), "product_id", "inner")
            .select("period", F.col("rank").cast("int").alias("rank"), "product_id", "sku", "name",
                    "units_sold", "revenue"))


def order_units(shop: Shop, orders: DataFrame) -> DataFrame:
    """``orders`` with item_count (units over distinct lines) and line_count, 0 without lines."""
    lines = shop["order_lines"].select(*LINE_COLS)
    ids = orders.select("order_id")
    per_order = (distinct_lines(lines.join(ids, "order_id", "left_semi"))
                 .groupBy("order_id")
                 .agg(F.sum("quantity").alias("item_count"), F.count(F.lit(1)).alias("line_count")))
    return (orders.join(per_order, "order_id", "left")
            .withColumn("item_count", F.coalesce("item_count", F.lit(0).cast("long")))
            .withColumn("line_count", F.coalesce("line_count", F.lit(0).cast("long"))))


def customer_orders(shop: Shop, customers: DataFrame | None = None) -> DataFrame:
    """Every known customer's orders, or those of ``customers``, newest first, with status, stored total and units."""
    customers = shop["shoppers"] if customers is None else customers
    orders = (shop["purchase_orders"]
              .select("order_id", "customer_id", "status", "total_amount", "created_at")
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    withunits = order_units(shop, orders)
    out = bucketed_rank(withunits, ["customer_id"],
                        [F.col("created_at").desc(), F.col("order_id").desc()],
                        F.date_trunc("day", F.col("created_at")), bucket_descending=True)
    return out.select("customer_id", "rank", "order_id", "status", "total_amount", "item_count", "created_at")


def requested_customer_orders(shop: Shop, asked: DataFrame) -> DataFrame:
    """Answer order-list requests for many customers (``customer_id``) at once.

    A null id (22023) and an unknown one (P0002) give one row each, a customer without orders none.
    """
    ids = asked.select("customer_id").distinct()
    known = shop["shoppers"].select("customer_id")
    found = customer_orders(shop, known.join(ids, "customer_id", "left_semi"))
    refused = ids.join(known, "customer_id", "left_anti").select(
        "customer_id", F.lit(False).alias("ok"), F.when(F.col("customer_id").isNull(), "22023").otherwise("P0002").alias("sqlstate"))
    return found.select("customer_id", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("sqlstate"), "rank", "order_id", "status",
                        "total_amount", "item_count", "created_at").unionByName(refused, allowMissingColumns=True)


def customer_orders_lookup(shop: Shop, customer_id: int | None = 1) -> DataFrame:
    """Orders of one customer, newest first; P0002 if the customer does not exist."""
    if customer_id is None:
        raise ShopError("22023", "customer id must not be NULL")
    found = shop["shoppers"].filter(F.col("customer_id") == F.lit(customer_id)).limit(1).count()
    if not found:
        raise ShopError("P0002", f"customer {customer_id} does not exist")
    orders = (shop["purchase_orders"].filter(F.col("customer_id") == F.lit(customer_id))
              .select("order_id", "customer_id", "status", "total_amount", "created_at"))
    withunits = order_units(shop, orders)
    out = bucketed_rank(withunits, ["customer_id"],
                        [F.col("created_at").desc(), F.col("order_id").desc()],
                        F.date_trunc("day", F.col("created_at")), bucket_descending=True)
    return out.select("rank", "order_id", "status", "total_amount", "item_count", "created_at")


def availability(shop: Shop, pairs: DataFrame) -> DataFrame:
    """Stock of each (product_id, warehouse_id) pair, or the first failing check.

    Checks in order: either id NULL (22023), unknown product, unknown warehouse (P0002).
    Active flags are not consulted. Without a stock row all quantities are 0.
    """
    products = shop["catalog_products"].select("product_id", F.lit(True).alias("_p"))
    depots = shop["depots"].select("warehouse_id", F.lit(True).alias("_w"))
    stock = shop.clean("stock_levels").select("product_id", "warehouse_id", "quantity_on_hand",
                                              "quantity_reserved")
    j = (pairs.join(products, "product_id", "left").join(depots, "warehouse_id", "left")
         .join(stock, ["product_id", "warehouse_id"], "left"))
    sqlstate = (F.when(F.col("product_id").isNull() | F.col("warehouse_id").isNull(), "22023")
                .when(F.col("_p").isNull(), "P0002").when(F.col("_w").isNull(), "P0002"))
    ok = sqlstate.isNull()
    oh = F.coalesce("quantity_on_hand", F.lit(0))
    rs = F.coalesce("quantity_reserved", F.lit(0))
    return j.select(
        "product_id", "warehouse_id", ok.alias("ok"), sqlstate.alias("sqlstate"),
        F.when(ok, oh).alias("quantity_on_hand"), F.when(ok, rs).alias("quantity_reserved"),
        F.when(ok, F.try_subtract(oh, rs)).cast("int").alias("quantity_available"))


def product_availability(shop: Shop) -> DataFrame:
    """Availability of every pair that reservation requests ask about (NULL ids included)."""
    pairs = (shop["command_log"].filter(F.col("kind") == "reserve")
             .select("product_id", "warehouse_id").distinct())
    return availability(shop, pairs)


def stock_per_product(shop: Shop) -> DataFrame:
    return (shop.clean("stock_levels").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("warehouse_count"),
                 F.sum("quantity_on_hand").alias("quantity_on_hand"),
                 F.sum("quantity_reserved").alias("quantity_reserved")))


def product_inventory_summary(shop: Shop) -> DataFrame:
    """One row per product with a known category: price, flag, stocking warehouses, summed stock.

    Stock is aggregated per product before the join, and every output column is a plain
    column of the product or category, so a filter on sku, name or category is pushed
    below the join into the scans.
    """
    products = shop["catalog_products"].select("product_id", "category_id", "sku", "name", "price", "is_active")
    cats = shop["product_categories"].select("category_id", F.col("name").alias("category"))
    j = products.join(cats, "category_id", "inner").join(stock_per_product(shop), "product_id", "left")
    oh = F.coalesce("quantity_on_hand", F.lit(0).cast("long"))
    rs = F.coalesce("quantity_reserved", F.lit(0).cast("long"))
    return j.select("product_id", "sku", "name", "category", "price", "is_active",
                    F.coalesce("warehouse_count", F.lit(0).cast("long")).alias("warehouse_count"),
                    oh.alias("quantity_on_hand"), rs.alias("quantity_reserved"),
                    (oh - rs).alias("quantity_available"))


def filtered_inventory_summary(shop: Shop, sku: str | None = None, category: str | None = None) -> DataFrame:
    """Summary rows of the products picked by SKU or category name (both matched exactly).

    The filter is applied to the catalogue first and the stock rows are semi-joined to the
    chosen products before they are summed, so a selective lookup streams the stock table
    once against a small build side instead of aggregating all of it.
    """
    products = shop["catalog_products"].select("product_id", "category_id", "sku", "name", "price", "is_active")
    cats = shop["product_categories"].select("category_id", F.col("name").alias("category"))
    if sku is not None:
        products = products.filter(F.col("sku") == F.lit(sku))
    if category is not None:
        cats = cats.filter(F.col("category") == F.lit(category))
    chosen = products.join(cats, "category_id", "inner")
    stock = shop.clean("stock_levels").join(chosen.select("product_id"), "product_id", "left_semi")
    per = stock.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("warehouse_count"), F.sum("quantity_on_hand").alias("quantity_on_hand"),
        F.sum("quantity_reserved").alias("quantity_reserved"))
    z = F.lit(0).cast("long")
    j = chosen.join(per, "product_id", "left")
    oh, rs = F.coalesce("quantity_on_hand", z), F.coalesce("quantity_reserved", z)
    return j.select("product_id", "sku", "name", "category", "price", "is_active",
                    F.coalesce("warehouse_count", z).alias("warehouse_count"), oh.alias("quantity_on_hand"),
                    rs.alias("quantity_reserved"), (oh - rs).alias("quantity_available"))


def inventory_summary_by_sku(shop: Shop, sku: str = "OUTD-000007") -> DataFrame:
    return filtered_inventory_summary(shop, sku=sku)


def inventory_summary_by_category(shop: Shop, category: str = "Outdoor") -> DataFrame:
    return filtered_inventory_summary(shop, category=category)


def distinct_history(shop: Shop) -> DataFrame:
    """History rows with exact copies dropped, hash-partitioned by order_id.

    The explicit repartition makes the copy removal and any later per-order window share one
    shuffle.
    """
    h = shop["status_history"].select("history_id", "order_id", "old_status", "new_status", "changed_at")
    return h.repartition("order_id").dropDuplicates(["order_id", "history_id"])


def order_history(shop: Shop) -> DataFrame:
    """Each order's status timeline, numbered by changed_at then history_id."""
    h = distinct_history(shop)
    out = ranked(h, ["order_id"], [F.col("changed_at"), F.col("history_id")])
    return out.select("order_id", F.col("rank").cast("int").alias("rank"), "history_id", "old_status",
                      "new_status", "changed_at")


def open_demand(shop: Shop) -> DataFrame:
    """Units promised to open (pending or paid) orders per warehouse and product."""
    orders = shop["purchase_orders"].filter(is_open(F.col("status"))).select("order_id", "warehouse_id")
    lines = distinct_lines(shop["order_lines"].select(*LINE_COLS).join(orders, "order_id", "inner"))
    return lines.groupBy("warehouse_id", "product_id").agg(F.sum("quantity").alias("open_units"))


def customers_without_orders(shop: Shop) -> DataFrame:
    return (shop["shoppers"].select("customer_id", "email")
            .join(shop["purchase_orders"].select("customer_id"), "customer_id", "left_anti"))


def dataset_profile(shop: Shop) -> DataFrame:
    """Row counts, statuses in use, lines per order and orders per customer, one row per metric."""
    from ..sources.schemas import SHOP_TABLES

    parts = []
    for name in SHOP_TABLES:
        parts.append(shop.clean(name).agg(F.count(F.lit(1)).cast("double").alias("value"))
                     .select(F.lit(f"rows.{name}").alias("metric"), "value", F.lit(None).cast("string").alias("text")))
    statuses = shop["purchase_orders"].select("status").distinct()
    parts.append(statuses.agg(
        F.count("status").cast("double").alias("value"),
        F.array_join(F.array_sort(F.collect_list("status")), ",").alias("text"))
        .select(F.lit("statuses").alias("metric"), "value", "text"))
    per_order = shop.clean("order_lines").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    lpo = per_order.agg(F.min("n").cast("double").alias("mn"), F.max("n").cast("double").alias("mx"))
    parts.append(lpo.select(F.lit("lines_per_order.min").alias("metric"), F.col("mn").alias("value"),
                            F.lit(None).cast("string").alias("text")))
    parts.append(lpo.select(F.lit("lines_per_order.max").alias("metric"), F.col("mx").alias("value"),
                            F.lit(None).cast("string").alias("text")))
    per_cust = shop.clean("purchase_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    opc = per_cust.agg(F.median("n").cast("double").alias("md"), F.max("n").cast("double").alias("mx"))
    parts.append(opc.select(F.lit("orders_per_customer.median").alias("metric"), F.col("md").alias("value"),
                            F.lit(None).cast("string").alias("text")))
    parts.append(opc.select(F.lit("orders_per_customer.max").alias("metric"), F.col("mx").alias("value"),
                            F.lit(None).cast("string").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_category_sales(shop: Shop) -> DataFrame:
    """Units and revenue of sold lines per calendar month and product category."""
    lines = sold_lines(shop, order_cols=("created_at",))
    products = shop["catalog_products"].select("product_id", "category_id")
    cats = shop["product_categories"].select("category_id", F.col("name").alias("category"))
    agg = (lines.join(products, "product_id", "inner")
           .groupBy(month_start("created_at").alias("month"), "category_id")
           .agg(F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("units_sold"),
                money_sum(line_value()).alias("revenue")))
    return (agg.join(cats, "category_id", "left")
            .select("month", "category_id", "category", "orders", "units_sold", "revenue"))


def customer_spend_summary(shop: Shop) -> DataFrame:
    """Orders, sold orders, amount spent and first and last order time per customer."""
    orders = shop["purchase_orders"]
    sold = is_sold(F.col("status"))
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(sold, 1)).alias("sold_orders"),
        money_sum(F.when(sold, F.col("total_amount"))).alias("spent"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    j = shop["shoppers"].select("customer_id").join(per, "customer_id", "left")
    return j.select("customer_id", F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                    F.coalesce("sold_orders", F.lit(0).cast("long")).alias("sold_orders"),
                    F.coalesce("spent", F.lit(0).cast(MONEY_SUM)).alias("spent"),
                    "first_order_at", "last_order_at")


def top_customers(shop: Shop, start="2025-01-01", end="2025-12-31", limit: int = 10) -> DataFrame:
    """Top customers by amount spent on sold orders created between two inclusive days."""
    lo, hi = day_range(_as_date(start), _as_date(end))
    orders = (shop["purchase_orders"]
              .filter(is_sold(F.col("status")) & (F.col("created_at") >= lo) & (F.col("created_at") < hi))
              .join(shop["shoppers"].select("customer_id"), "customer_id", "left_semi"))
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                            money_sum(F.col("total_amount")).alias("spent"))
    order = [F.col("spent").desc(), F.col("orders").desc(), F.col("customer_id").asc()]
    top = ranked(per.orderBy(*order).limit(limit), [], order).withColumn("rank", F.col("rank").cast("int"))
    return (shop["shoppers"].select("customer_id", "email").join(F.broadcast(top), "customer_id", "inner")
            .select("rank", "customer_id", "email", "orders", "spent"))


def warehouse_order_load(shop: Shop) -> DataFrame:
    """Orders, units and stored value per warehouse and status as stored."""
    orders = (shop["purchase_orders"].select("order_id", "warehouse_id", "status", "total_amount")
              .join(shop["depots"].select("warehouse_id"), "warehouse_id", "left_semi"))
    withunits = order_units(shop, orders)
    agg = withunits.groupBy("warehouse_id", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("item_count").alias("units"),
        money_sum(F.col("total_amount")).alias("value"))
    return (agg.join(shop["depots"].select("warehouse_id", "code"), "warehouse_id", "inner")
            .select("warehouse_id", "code", "status", "orders", "units", "value"))


def orders_created_between(shop: Shop, start="2026-06-01T00:00:00Z", end="2026-06-08T00:00:00Z") -> DataFrame:
    """Orders created in [start, end) with their number of distinct lines."""
    orders = (shop["purchase_orders"]
              .filter((F.col("created_at") >= utc_instant(start)) & (F.col("created_at") < utc_instant(end))))
    withunits = order_units(shop, orders)
    return withunits.select("order_id", "customer_id", "warehouse_id", "status", "total_amount", "created_at",
                            F.col("line_count").alias("lines"))


def order_status_as_of(shop: Shop, at="2026-01-01T00:00:00Z") -> DataFrame:
    """Each order's status at an instant, from the history alone (last row by changed_at, history_id)."""
    h = shop["status_history"].filter(F.col("changed_at") <= utc_instant(at))
    last = h.groupBy("order_id").agg(F.max(F.struct("changed_at", "history_id", "new_status")).alias("m"))
    return last.select("order_id", F.col("m.new_status").alias("status"), F.col("m.changed_at").alias("since"))


def status_durations(shop: Shop) -> DataFrame:
    """How long each history row's status lasted until the order's next row."""
    h = distinct_history(shop)
    w = Window.partitionBy("order_id").orderBy("changed_at", "history_id")
    left = F.lead("changed_at").over(w)
    out = h.withColumn("left_at", left)
    secs = F.floor((F.unix_micros("left_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("long")
    return out.select("history_id", "order_id", F.col("new_status").alias("status"),
                      F.col("changed_at").alias("entered_at"), "left_at", secs.alias("seconds"))


def order_funnel(shop: Shop) -> DataFrame:
    """Per creation month: orders created and how many reached each status per their history."""
    from ..functions.columns import STATUSES

    flags = (shop["status_history"].select("order_id", "new_status")
             .groupBy("order_id")
             .agg(*[F.max(F.when(F.col("new_status") == s, 1).otherwise(0)).alias(s) for s in STATUSES]))
    orders = shop["purchase_orders"].select("order_id", month_start("created_at").alias("month"))
    j = orders.join(flags, "order_id", "left")
    return (j.groupBy("month")
            .agg(F.count(F.lit(1)).alias("created"),
                 *[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in STATUSES])
            .select("month", "created", *STATUSES))


def customer_cohorts(shop: Shop) -> DataFrame:
    """Customers of each first-order month who ordered again 0, 1, 2, ... months later."""
    orders = (shop["purchase_orders"].select("customer_id", "created_at")
              .join(shop["shoppers"].select("customer_id"), "customer_id", "left_semi"))
    months = orders.select("customer_id", month_start("created_at").alias("m")).distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = months.join(first, "customer_id", "inner")
    after = F.months_between("m", "cohort").cast("int")
    counts = j.groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("customers"))
    return (counts.join(sizes, "cohort", "inner")
            .select("cohort", "months_after", "customers", "cohort_size"))


def stock_value_by_warehouse(shop: Shop) -> DataFrame:
    """Units held, reserved and available, and value at list price, per depot."""
    stock = shop.clean("stock_levels").join(shop["catalog_products"].select("product_id", "price"),
                                            "product_id", "inner")
    per = stock.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("quantity_on_hand").alias("on_hand"),
        F.sum("quantity_reserved").alias("reserved"),
        F.sum(line_value("quantity_on_hand", "price")).alias("value"))
    j = shop["depots"].select("warehouse_id", "code").join(per, "warehouse_id", "left")
    z = F.lit(0).cast("long")
    return j.select("warehouse_id", "code", F.coalesce("products", z).alias("products"),
                    F.coalesce("on_hand", z).alias("on_hand"), F.coalesce("reserved", z).alias("reserved"),
                    (F.coalesce("on_hand", z) - F.coalesce("reserved", z)).alias("available"),
                    F.coalesce("value", F.lit(0)).cast(T.DecimalType(38, 2)).alias("value"))


def fulfilment_lead_times(shop: Shop) -> DataFrame:
    """Median and max hours from creation to shipment per warehouse and creation month.

    The median is exact without sorting whole months: orders are counted per full hour, and only
    the hours that hold the middle orders are ranked.
    """
    h = shop["status_history"]
    per = h.groupBy("order_id").agg(
        F.min(F.when(F.col("old_status").isNull(), F.col("changed_at"))).alias("created"),
        F.min(F.when(F.col("new_status") == "shipped", F.col("changed_at"))).alias("shipped"))
    per = per.filter(F.col("created").isNotNull() & F.col("shipped").isNotNull())
    orders = shop["purchase_orders"].select("order_id", "warehouse_id", month_start("created_at").alias("month"))
    hours = (F.unix_micros("shipped") - F.unix_micros("created")).cast("double") / F.lit(3_600_000_000.0)
    group = F.struct("warehouse_id", "month").alias("grp")
    j = orders.join(per, "order_id", "inner").select(group, hours.alias("hours"), F.floor(hours).alias("hour"))
    # Equal waits are counted, not listed.
    waits = j.groupBy("grp", "hour", "hours").agg(F.count(F.lit(1)).alias("n"))
    per_hour = waits.groupBy("grp", "hour").agg(F.sum("n").alias("n"), F.max("hours").alias("longest"))
    upto = Window.partitionBy("grp").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    placed = per_hour.select("grp", "hour", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n",
                             F.sum("n").over(Window.partitionBy("grp")).alias("orders"),
                             F.max("longest").over(Window.partitionBy("grp")).alias("max_hours"))
    low, high = "(orders + 1) div 2", "orders div 2 + 1"
    middle = placed.filter(f"before < {high} AND before + n >= {low}").drop("n")
    within = Window.partitionBy("grp", "hour").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    ranked = waits.join(middle, ["grp", "hour"]).withColumn("last", F.col("before") + F.sum("n").over(within))
    holds = lambda rank: F.max(F.expr(f"if(last - n < {rank} AND last >= {rank}, hours, null)"))
    return (ranked.groupBy("grp", "orders", "max_hours").agg(((holds(low) + holds(high)) / 2).alias("median_hours"))
            .select("grp.warehouse_id", "grp.month", "orders", "median_hours", "max_hours"))


def cancellation_rates(shop: Shop) -> DataFrame:
    """Per product: orders containing it, how many were cancelled, and the rate."""
    orders = shop["purchase_orders"].select("order_id", "status")
    pairs = (shop["order_lines"].select("order_id", "product_id").join(orders, "order_id", "inner")
             .dropDuplicates(["order_id", "product_id"]))
    per = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"))
    return per.withColumn("rate", F.col("cancelled").cast("double") / F.col("orders"))


def approx_distinct_buyers(shop: Shop, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct customers per product over sold orders (mergeable HyperLogLog sketches).

    Sketches of 2^14 buckets have a standard error of 0.8 %; small sets are counted exactly.
    """
    orders = shop["purchase_orders"].filter(is_sold(F.col("status"))).select("order_id", "customer_id")
    lines = shop["order_lines"].select("order_id", "product_id").join(orders, "order_id", "inner")
    return (lines.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).cast("double").alias("buyers")))


def approx_order_value_quantiles(shop: Shop, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, p90 and p99 of sold order totals per month (mergeable quantile sketches)."""
    orders = shop["purchase_orders"].filter(is_sold(F.col("status")))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("month", "orders", *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_products(shop: Shop, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all units ordered.

    Units per product come from one aggregation with map-side combine; the grand total is
    summed from that (catalogue-sized) result, and the exchange feeding both is reused, so
    the lines are scanned once.
    """
    per = (shop["order_lines"].select("order_item_id", "order_id", "product_id", "quantity")
           .dropDuplicates(["order_item_id"])
           .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    total = per.agg(F.sum("units").alias("_n")).withColumn("_k", F.lit(1))
    # The total is a single row.
    j = per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "inner")
    return j.filter(F.col("units") > F.lit(share) * F.col("_n")).select("product_id", "units")


# ---------------------------------------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect), over views named like the tables. Tests
# compare the Spark jobs with them.
# ---------------------------------------------------------------------------------------

SOLD_LINES_SQL = """
SELECT DISTINCT l.*, o.created_at, o.customer_id, o.warehouse_id, o.status
FROM order_lines l JOIN purchase_orders o USING (order_id)
WHERE o.status IN ('paid', 'shipped', 'delivered')
"""

BEST_SELLING_PRODUCTS_SQL = f"""
WITH l AS ({SOLD_LINES_SQL}),
s AS (SELECT product_id, SUM(quantity)::BIGINT AS units_sold, SUM(quantity * unit_price)::DECIMAL(22,2) AS revenue
      FROM l WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
      GROUP BY product_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY units_sold DESC, revenue DESC, product_id) AS rank FROM s)
SELECT r.rank::INT AS rank, r.product_id, p.sku, p.name, r.units_sold, r.revenue
FROM r JOIN catalog_products p USING (product_id) WHERE r.rank <= 10
"""

BEST_SELLERS_PERIODS_SQL = f"""
WITH l AS ({SOLD_LINES_SQL}),
p AS (SELECT * FROM (VALUES ('day', DATE '2026-06-30'), ('week', DATE '2026-06-24'), ('month', DATE '2026-06-01'),
                            ('quarter', DATE '2026-04-01'), ('year', DATE '2025-07-01')) t(period, start_day)),
s AS (SELECT p.period, l.product_id, SUM(l.quantity)::BIGINT AS units_sold,
             SUM(l.quantity * l.unit_price)::DECIMAL(22,2) AS revenue
      FROM l JOIN p ON CAST(l.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN p.start_day AND DATE '2026-06-30'
      GROUP BY p.period, l.product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY period ORDER BY units_sold DESC, revenue DESC, product_id) AS rank
      FROM s)
SELECT r.period, r.rank::INT AS rank, r.product_id, c.sku, c.name, r.units_sold, r.revenue
FROM r JOIN catalog_products c USING (product_id) WHERE r.rank <= 10
"""

ORDER_UNITS_SQL = """
SELECT o.*, COALESCE(u.item_count, 0)::BIGINT AS item_count, COALESCE(u.line_count, 0)::BIGINT AS line_count
FROM purchase_orders o LEFT JOIN (
  SELECT order_id, SUM(quantity) AS item_count, COUNT(*) AS line_count FROM (SELECT DISTINCT * FROM order_lines)
  GROUP BY order_id) u USING (order_id)
"""

CUSTOMER_ORDERS_SQL = f"""
SELECT customer_id,
       ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC)::INT AS rank,
       order_id, status, total_amount, item_count, created_at
FROM ({ORDER_UNITS_SQL}) o WHERE customer_id IN (SELECT customer_id FROM shoppers)
"""

REQUESTED_CUSTOMER_ORDERS_SQL = f"""
WITH asked AS (SELECT DISTINCT customer_id FROM command_log WHERE kind = 'create_order')
SELECT customer_id, true AS ok, NULL AS sqlstate,
       ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC)::INT AS rank,
       order_id, status, total_amount, item_count, created_at
FROM ({ORDER_UNITS_SQL}) o WHERE customer_id IN (SELECT customer_id FROM asked) AND customer_id IN (SELECT customer_id FROM shoppers)
UNION ALL
SELECT customer_id, false, CASE WHEN customer_id IS NULL THEN '22023' ELSE 'P0002' END, NULL, NULL, NULL, NULL, NULL, NULL
FROM asked a WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = a.customer_id)
"""

CUSTOMER_ORDERS_LOOKUP_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, order_id DESC)::INT AS rank,
       order_id, status, total_amount, item_count, created_at
FROM ({ORDER_UNITS_SQL}) o WHERE customer_id = 1
"""

PRODUCT_AVAILABILITY_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, warehouse_id FROM command_log WHERE kind = 'reserve'),
j AS (SELECT pairs.*, CASE WHEN pairs.product_id IS NULL OR pairs.warehouse_id IS NULL THEN '22023'
                            WHEN p.product_id IS NULL THEN 'P0002' WHEN w.warehouse_id IS NULL THEN 'P0002' END AS sqlstate,
             s.quantity_on_hand, s.quantity_reserved
      FROM pairs LEFT JOIN catalog_products p ON p.product_id = pairs.product_id
      LEFT JOIN depots w ON w.warehouse_id = pairs.warehouse_id
      LEFT JOIN stock_levels s ON s.product_id = pairs.product_id AND s.warehouse_id = pairs.warehouse_id)
SELECT product_id, warehouse_id, sqlstate IS NULL AS ok, sqlstate,
       CASE WHEN sqlstate IS NULL THEN COALESCE(quantity_on_hand, 0) END::INT AS quantity_on_hand,
       CASE WHEN sqlstate IS NULL THEN COALESCE(quantity_reserved, 0) END::INT AS quantity_reserved,
       CASE WHEN sqlstate IS NULL THEN COALESCE(quantity_on_hand, 0) - COALESCE(quantity_reserved, 0) END::INT
         AS quantity_available
FROM j
"""

PRODUCT_INVENTORY_SUMMARY_SQL = """
SELECT p.product_id, p.sku, p.name, c.name AS category, p.price, p.is_active,
       COUNT(s.warehouse_id)::BIGINT AS warehouse_count,
       COALESCE(SUM(s.quantity_on_hand), 0)::BIGINT AS quantity_on_hand,
       COALESCE(SUM(s.quantity_reserved), 0)::BIGINT AS quantity_reserved,
       (COALESCE(SUM(s.quantity_on_hand), 0) - COALESCE(SUM(s.quantity_reserved), 0))::BIGINT AS quantity_available
FROM catalog_products p JOIN product_categories c ON c.category_id = p.category_id
LEFT JOIN stock_levels s ON s.product_id = p.product_id
GROUP BY p.product_id, p.sku, p.name, c.name, p.price, p.is_active
"""

INVENTORY_SUMMARY_BY_SKU_SQL = f"SELECT * FROM ({PRODUCT_INVENTORY_SUMMARY_SQL}) WHERE sku = 'OUTD-000007'"
INVENTORY_SUMMARY_BY_CATEGORY_SQL = f"SELECT * FROM ({PRODUCT_INVENTORY_SUMMARY_SQL}) WHERE category = 'Outdoor'"

ORDER_HISTORY_SQL = """
SELECT order_id, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at, history_id)::INT AS rank,
       history_id, old_status, new_status, changed_at
FROM (SELECT DISTINCT * FROM status_history)
"""

OPEN_DEMAND_SQL = """
SELECT o.warehouse_id, l.product_id, SUM(l.quantity)::BIGINT AS open_units
FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o USING (order_id)
WHERE o.status IN ('pending', 'paid')
GROUP BY o.warehouse_id, l.product_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, email FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_id = s.customer_id)
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH l AS ({SOLD_LINES_SQL})
SELECT date_trunc('month', l.created_at AT TIME ZONE 'UTC')::DATE AS month, p.category_id, c.name AS category,
       COUNT(DISTINCT l.order_id)::BIGINT AS orders, SUM(l.quantity)::BIGINT AS units_sold,
       SUM(l.quantity * l.unit_price)::DECIMAL(22,2) AS revenue
FROM l JOIN catalog_products p USING (product_id) LEFT JOIN product_categories c ON c.category_id = p.category_id
GROUP BY 1, 2, 3
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT s.customer_id, COUNT(o.order_id)::BIGINT AS orders,
       COUNT(*) FILTER (WHERE o.status IN ('paid', 'shipped', 'delivered'))::BIGINT AS sold_orders,
       COALESCE(SUM(o.total_amount) FILTER (WHERE o.status IN ('paid', 'shipped', 'delivered')), 0)::DECIMAL(22,2)
         AS spent,
       MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at
FROM shoppers s LEFT JOIN purchase_orders o ON o.customer_id = s.customer_id
GROUP BY s.customer_id
"""

TOP_CUSTOMERS_2025_SQL = """
WITH t AS (SELECT o.customer_id, COUNT(*)::BIGINT AS orders, SUM(o.total_amount)::DECIMAL(22,2) AS spent
           FROM purchase_orders o JOIN shoppers s USING (customer_id)
           WHERE o.status IN ('paid', 'shipped', 'delivered')
             AND o.created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
           GROUP BY o.customer_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY spent DESC, orders DESC, customer_id) AS rank FROM t)
SELECT r.rank::INT AS rank, r.customer_id, s.email, r.orders, r.spent
FROM r JOIN shoppers s USING (customer_id) WHERE r.rank <= 10
"""

WAREHOUSE_ORDER_LOAD_SQL = f"""
SELECT o.warehouse_id, d.code, o.status, COUNT(*)::BIGINT AS orders, SUM(o.item_count)::BIGINT AS units,
       SUM(o.total_amount)::DECIMAL(22,2) AS value
FROM ({ORDER_UNITS_SQL}) o JOIN depots d ON d.warehouse_id = o.warehouse_id
GROUP BY o.warehouse_id, d.code, o.status
"""

ORDERS_CREATED_BETWEEN_SQL = f"""
SELECT order_id, customer_id, warehouse_id, status, total_amount, created_at, line_count AS lines
FROM ({ORDER_UNITS_SQL})
WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-08 00:00:00+00'
"""

ORDER_STATUS_AS_OF_SQL = """
SELECT order_id, new_status AS status, changed_at AS since FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, history_id DESC) AS rn
  FROM status_history WHERE changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
"""

STATUS_DURATIONS_SQL = """
SELECT history_id, order_id, new_status AS status, changed_at AS entered_at,
       LEAD(changed_at) OVER w AS left_at,
       FLOOR((epoch_us(LEAD(changed_at) OVER w) - epoch_us(changed_at)) / 1000000.0)::BIGINT AS seconds
FROM (SELECT DISTINCT * FROM status_history)
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, history_id)
"""

ORDER_FUNNEL_SQL = """
WITH f AS (SELECT order_id, BOOL_OR(new_status = 'pending') AS pe, BOOL_OR(new_status = 'paid') AS pa,
                  BOOL_OR(new_status = 'shipped') AS sh, BOOL_OR(new_status = 'delivered') AS de,
                  BOOL_OR(new_status = 'cancelled') AS ca
           FROM status_history GROUP BY order_id)
SELECT date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month, COUNT(*)::BIGINT AS created,
       COUNT(*) FILTER (WHERE f.pe)::BIGINT AS pending, COUNT(*) FILTER (WHERE f.pa)::BIGINT AS paid,
       COUNT(*) FILTER (WHERE f.sh)::BIGINT AS shipped, COUNT(*) FILTER (WHERE f.de)::BIGINT AS delivered,
       COUNT(*) FILTER (WHERE f.ca)::BIGINT AS cancelled
FROM purchase_orders o LEFT JOIN f USING (order_id) GROUP BY 1
"""

CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month
           FROM purchase_orders WHERE customer_id IN (SELECT customer_id FROM shoppers)),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, ((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort))::INT AS months_after,
       COUNT(*)::BIGINT AS customers, ANY_VALUE(z.cohort_size)::BIGINT AS cohort_size
FROM m JOIN c USING (customer_id) JOIN z USING (cohort) GROUP BY 1, 2
"""

STOCK_VALUE_BY_WAREHOUSE_SQL = """
SELECT d.warehouse_id, d.code, COUNT(s.product_id)::BIGINT AS products,
       COALESCE(SUM(s.quantity_on_hand), 0)::BIGINT AS on_hand, COALESCE(SUM(s.quantity_reserved), 0)::BIGINT AS reserved,
       (COALESCE(SUM(s.quantity_on_hand), 0) - COALESCE(SUM(s.quantity_reserved), 0))::BIGINT AS available,
       COALESCE(SUM(s.quantity_on_hand * s.price), 0)::DECIMAL(38,2) AS value
FROM depots d LEFT JOIN (SELECT st.*, p.price FROM stock_levels st JOIN catalog_products p USING (product_id)) s
  ON s.warehouse_id = d.warehouse_id
GROUP BY d.warehouse_id, d.code
"""

FULFILMENT_LEAD_TIMES_SQL = """
WITH h AS (SELECT order_id, MIN(changed_at) FILTER (WHERE old_status IS NULL) AS created,
                  MIN(changed_at) FILTER (WHERE new_status = 'shipped') AS shipped
           FROM status_history GROUP BY order_id),
t AS (SELECT o.warehouse_id, date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month,
             (epoch_us(h.shipped) - epoch_us(h.created)) / 3600000000.0 AS hours
      FROM purchase_orders o JOIN h USING (order_id) WHERE h.created IS NOT NULL AND h.shipped IS NOT NULL)
SELECT warehouse_id, month, COUNT(*)::BIGINT AS orders, MEDIAN(hours)::DOUBLE AS median_hours,
       MAX(hours)::DOUBLE AS max_hours
FROM t GROUP BY 1, 2
"""

CANCELLATION_RATES_SQL = """
WITH p AS (SELECT DISTINCT l.order_id, l.product_id, o.status FROM order_lines l JOIN purchase_orders o USING (order_id))
SELECT product_id, COUNT(*)::BIGINT AS orders, COUNT(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       (COUNT(*) FILTER (WHERE status = 'cancelled'))::DOUBLE / COUNT(*) AS rate
FROM p GROUP BY product_id
"""
