"""Purchasing and selling aids: transfers between warehouses, products bought together, next month's demand."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, bucketed_rank, distinct_lines, is_sold, utc_instant
from ..functions.running import running_totals
from ..session import cut_lineage
from ..sources.tables import Shop
from .reports import LINE_COLS, open_demand, product_sales, sold_lines

# Products of an order are paired in blocks of about this many, so that a bulk order is no task of its own.
PAIR_BLOCK = 32


def plan_stock_transfers(shop: Shop) -> DataFrame:
    """Units to move so that open orders which their own warehouse cannot cover can still be shipped.

    Per product, short warehouses take in ascending id what warehouses with units to spare give in
    ascending id. Both line up as stretches of one running count; where a stretch of each side
    overlaps, units move. One sorted pass over the stretches' ends finds all overlaps.
    """
    nothing = F.lit(0).cast("long")
    supply = shop.clean("stock_levels").select("product_id", "warehouse_id", F.greatest(F.col("quantity_on_hand").cast("long"), nothing).alias("have"))
    rows = (open_demand(shop).select("product_id", "warehouse_id", F.greatest("open_units", nothing).alias("need"))
            .join(supply, ["product_id", "warehouse_id"], "full")
            .withColumn("lack", F.coalesce("need", nothing) - F.coalesce("have", nothing)).where("lack <> 0"))
    # Shortages and spare units are counted up apart.
    upto = Window.partitionBy("product_id", F.col("lack") > 0).orderBy("warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.select("product_id", F.when(F.col("lack") > 0, F.col("warehouse_id")).alias("short"),
                       F.when(F.col("lack") < 0, F.col("warehouse_id")).alias("spare"), F.sum(F.abs("lack")).over(upto).alias("end"))
    order = Window.partitionBy("product_id").orderBy("end", "short", "spare")
    from_here = order.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "product_id", F.first("spare", ignorenulls=True).over(from_here).alias("from_warehouse_id"),
        F.first("short", ignorenulls=True).over(from_here).alias("to_warehouse_id"),
        (F.col("end") - F.lag("end", 1, 0).over(order)).alias("units")).where(
        "units > 0 AND from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL")


def bought_together(shop: Shop, companions: int = 5) -> DataFrame:
    """For every product those most often bought in the same sold order, with their share of its orders."""
    sold = shop["purchase_orders"].where(is_sold(F.col("status"))).select("order_id")
    baskets = cut_lineage(shop["order_lines"].select("order_id", "product_id").join(sold, "order_id", "left_semi").distinct())
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size")).where("size > 1")
    placed = baskets.join(sizes, "order_id").withColumn("blocks", F.ceil(F.col("size") / PAIR_BLOCK).cast("int"))
    one = placed.select("order_id", "product_id", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int").alias("block"))
    other = placed.select("order_id", F.col("product_id").alias("companion_id"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    pairs = one.join(other, ["order_id", "block"]).where("product_id < companion_id").groupBy("product_id", "companion_id").agg(
        F.count("*").alias("orders_together"))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions).join(orders, "product_id")
            .select("product_id", "companion_id", F.col("rank").cast("int").alias("rank"), "orders_together",
                    (F.col("orders_together") / F.col("orders")).alias("share")))


def month_number(month: dt.date) -> int:
    return month.year * 12 + month.month


def revenue_classes(shop: Shop) -> DataFrame:
    """The catalogue ranked by revenue and sorted into classes for stock control.

    Products are A while those ranked before them hold less than 80% of all revenue, B below 95%, else C; products without
    revenue are C and have no share. Rank and running revenue are built in slices, so no task sorts the whole catalogue.
    """
    sales = product_sales(sold_lines(shop)).select("product_id", "revenue")
    earned = cut_lineage(shop["catalog_products"].select("product_id").join(sales, "product_id", "left")
                         .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)))
    total = earned.where("revenue > 0").agg(F.sum("revenue").cast(MONEY_SUM)).first()[0] or 0
    # Sixteen bands per doubling of revenue; the many products without any are told apart by id.
    band = F.expr("""struct(CASE WHEN revenue > 0 THEN floor(log2(revenue) * 16) WHEN revenue = 0 THEN -1000 ELSE -2000 END,
                            if(revenue = 0, -floor(product_id / 65536), 0))""")
    ranked = bucketed_rank(earned, [], [F.desc("revenue"), F.asc("product_id")], band, True)
    summed = running_totals(ranked, [], "rank", {"before": F.greatest(F.col("revenue"), F.lit(0)) * 100})
    before = (F.col("before").cast("decimal(20,0)") / 100).cast(MONEY_SUM)
    kind = (F.when(F.col("revenue") <= 0, "C").when(before * 100 < F.lit(total) * 80, "A")
            .when(before * 100 < F.lit(total) * 95, "B").otherwise("C"))
    share = F.when(F.col("revenue") > 0, (before + F.col("revenue")).cast("double") / F.lit(total).cast("double"))
    return summed.select("product_id", "revenue", "rank", share.alias("cumulative_share"), kind.alias("revenue_class"))


def forecast_product_demand(shop: Shop, month: dt.date = dt.date(2026, 6, 1), learn_months: int = 12, look_back: int = 12) -> DataFrame:
    """Units of every product that customers will order in a month, from the orders before it.

    One linear model for all products tells a month's units from the month before and the means of the
    last 3 and of the last ``look_back`` months. It is fitted by least squares to the ``learn_months``
    before ``month``; Spark adds up the products of its terms, which leaves a system of four equations.
    """
    target, first = month_number(month), month_number(month) - learn_months - look_back
    orders = (shop["purchase_orders"].where((F.col("created_at") < utc_instant(month)) & (F.col("status") != "cancelled"))
              .select("order_id", (F.year("created_at") * 12 + F.month("created_at")).alias("month")).where(F.col("month") >= first))
    units = distinct_lines(shop["order_lines"].select(*LINE_COLS).join(orders, "order_id")).groupBy("product_id", "month").agg(
        F.sum("quantity").cast("double").alias("units"))
    grid = shop["catalog_products"].select("product_id", F.explode(F.sequence(F.lit(first), F.lit(target))).alias("month"))
    before = lambda n: F.avg("units").over(Window.partitionBy("product_id").orderBy("month").rowsBetween(-n, -1))
    rows = (grid.join(units, ["product_id", "month"], "left").fillna(0.0, ["units"])
            .withColumns({"last": before(1), "recent": before(3), "usual": before(look_back), "one": F.lit(1.0)})
            .where(F.col("month") >= target - learn_months))
    rows, terms = cut_lineage(rows), ["last", "recent", "usual", "one"]
    past = rows.where(F.col("month") < target)
    sums = past.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in terms for b in [*terms, "units"]]).first()
    table = np.array(sums, float).reshape(len(terms), len(terms) + 1)
    weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0]
    guess = sum((F.col(t) * float(w) for t, w in zip(terms, weights)), F.lit(0.0))
    return rows.where(F.col("month") == target).select("product_id", F.greatest(guess, F.lit(0.0)).alias("forecast_units"))


# The same analyses in plain SQL (DuckDB dialect), over views named like the tables.

PLAN_STOCK_TRANSFERS_SQL = """
WITH d AS (SELECT l.product_id, o.warehouse_id, GREATEST(SUM(l.quantity), 0) AS need
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o USING (order_id)
           WHERE o.status IN ('pending', 'paid') GROUP BY 1, 2),
b AS (SELECT product_id, warehouse_id, COALESCE(need, 0) - GREATEST(COALESCE(quantity_on_hand, 0), 0) AS lack
      FROM d FULL JOIN stock_levels USING (product_id, warehouse_id)),
s AS (SELECT *, SUM(ABS(lack)) OVER (PARTITION BY product_id, lack > 0 ORDER BY warehouse_id) AS upto FROM b WHERE lack <> 0)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       (LEAST(g.upto, t.upto) - GREATEST(g.upto + g.lack, t.upto - t.lack))::BIGINT AS units
FROM s g JOIN s t ON g.product_id = t.product_id AND g.lack < 0 AND t.lack > 0
WHERE LEAST(g.upto, t.upto) > GREATEST(g.upto + g.lack, t.upto - t.lack)
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE status IN ('paid', 'shipped', 'delivered'))),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id)::INT AS rank FROM p)
SELECT product_id, companion_id, rank, orders_together, orders_together / orders AS share FROM r JOIN n USING (product_id) WHERE rank <= 5
"""

REVENUE_CLASSES_SQL = """
WITH sales AS (
    SELECT product_id, SUM(quantity * unit_price) AS revenue
    FROM (SELECT DISTINCT * FROM order_lines) JOIN purchase_orders USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered') GROUP BY product_id),
ranked AS (
    SELECT product_id, COALESCE(revenue, 0)::DECIMAL(22,2) AS revenue,
           ROW_NUMBER() OVER (ORDER BY COALESCE(revenue, 0) DESC, product_id) AS rank
    FROM catalog_products LEFT JOIN sales USING (product_id)),
summed AS (
    SELECT *, SUM(GREATEST(revenue, 0)) OVER (ORDER BY rank) AS upto, SUM(GREATEST(revenue, 0)) OVER () AS total FROM ranked)
SELECT product_id, revenue, rank::INT AS rank, CASE WHEN revenue > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM summed
"""
