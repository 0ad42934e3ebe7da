"""Request batches: stock reservations, new orders and order status changes.

A batch gives the same outcome as applying its requests one at a time in ``request_seq``
order. Most of that order does not matter: checks against the catalogue are joins, and a
stock key whose total demand fits its available units accepts every request. Only
requests that compete for short stock depend on it: reservations are settled level by level of
the units left, orders and status changes in rounds of bounds on what each request may find.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MAX_MONEY, MONEY, STATUSES, line_value
from ..functions.running import running_sum
from ..session import cut_lineage, cut_round
from ..sources.tables import Shop
from . import rounds
from .requests import parse_order_requests

KEY = ["product_id", "warehouse_id"]


def requests_of(shop: Shop, kind: str) -> DataFrame:
    """Requests of one kind, one row per request_seq (redelivered copies dropped)."""
    return shop.clean("command_log").filter(F.col("kind") == kind)


def stock_available(shop: Shop) -> DataFrame:
    s = shop.clean("stock_levels")
    return s.select(*KEY, "quantity_on_hand", "quantity_reserved",
                    (F.col("quantity_on_hand").cast("long") - F.col("quantity_reserved")).alias("avail0"))


# ---------------------------------------------------------------------------------------
# Reservations
# ---------------------------------------------------------------------------------------

def _settle_short_keys(tail: DataFrame) -> DataFrame:
    """Decide the requests from each key's first shortage on; ``left`` is what the key has left there.

    Works down through powers of two. While a key has at least 2^k and less than 2^(k+1) units left,
    every request below 2^k fits, one of 2^(k+1) or more doesn't, and the level ends with the first
    request that takes the key below 2^k units: a small one by the running sum, or a larger one that
    still fits. So a level is one running sum and one minimum per key, and a key needs at most one
    level for each bit of its stock, whatever the number of its requests.
    """
    columns = ["request_seq", *KEY, "quantity", "ok", "remaining", "available"]
    pending = cut_lineage(tail.select("request_seq", *KEY, "quantity", "left"))
    settled = []
    while (most := pending.agg(F.max("left")).first()[0]) and most > 0:
        low = 1 << (most.bit_length() - 1)
        small = F.col("quantity") < low
        rows = running_sum(pending.filter(F.col("left") >= low).withColumn("taken", F.when(small, F.col("quantity")).otherwise(0)),
                           KEY, "request_seq", "taken", "sum")
        rows = rows.withColumn("available", F.col("left") - F.col("sum") + F.col("taken"))
        after = F.col("available") - F.col("quantity")
        ends = rows.filter((after >= 0) & (after < low)).groupBy(*KEY).agg(
            F.min(F.struct(F.col("request_seq").alias("seq"), after.alias("then"))).alias("end"))
        rows = cut_round(rows.join(ends, KEY, "left").select(
            "request_seq", *KEY, "quantity", "available", F.col("end.seq").alias("seq"), F.col("end.then").alias("then")), "stock_levels_left")
        now = F.col("seq").isNull() | (F.col("request_seq") <= F.col("seq"))
        ok = small | F.coalesce(F.col("request_seq") == F.col("seq"), F.lit(False))
        settled.append(rows.filter(now).withColumn("ok", ok)
                       .withColumn("remaining", F.when(F.col("ok"), after)).select(columns))
        pending = (pending.filter(F.col("left") < low).unionByName(
            rows.filter(~now).select("request_seq", *KEY, "quantity", F.col("then").alias("left"))))
    out = pending.select("request_seq", *KEY, "quantity", F.lit(False).alias("ok"),
                         F.lit(None).cast("long").alias("remaining"), F.col("left").alias("available"))
    for part in settled:
        out = out.unionByName(part)
    return out


def reserve_stock(shop: Shop, requests: DataFrame | None = None) -> DataFrame:
    """Reserve units first come, first served, without partial fills.

    Checks in order: NULL argument or quantity below 1 (22023), unknown product then
    warehouse (P0002), inactive product then warehouse (JD002), shortage (JD001).
    Requests that pass the catalogue checks get a running sum of requested units per stock
    key; while it stays within the available units every request is accepted (this prefix
    is computed in parallel slices). From the first shortage on, a rejection leaves units for
    later, smaller requests; those are settled level by level of the units left, for all keys
    at once.
    """
    reqs = (requests if requests is not None else requests_of(shop, "reserve")).select(
        "request_seq", "product_id", "warehouse_id", "quantity")
    products = shop["catalog_products"].select("product_id", F.col("is_active").alias("_pa"))
    depots = shop["depots"].select("warehouse_id", F.col("is_active").alias("_wa"))
    j = (reqs.join(products, "product_id", "left").join(depots, "warehouse_id", "left")
         .join(stock_available(shop).select(*KEY, "avail0"), KEY, "left"))
    sqlstate = (F.when(F.col("product_id").isNull() | F.col("warehouse_id").isNull() | F.col("quantity").isNull(),
                       "22023")
                .when(F.col("quantity") < 1, "22023")
                .when(F.col("_pa").isNull(), "P0002").when(F.col("_wa").isNull(), "P0002")
                .when(~F.col("_pa"), "JD002").when(~F.col("_wa"), "JD002"))
    p, w, q = F.col("product_id"), F.col("warehouse_id"), F.col("quantity")
    message = (F.when(p.isNull() | w.isNull() | q.isNull(),
                      F.lit("product id, warehouse id and quantity must not be NULL"))
               .when(q < 1, F.format_string("quantity must be positive, got %d", q))
               .when(F.col("_pa").isNull(), F.format_string("product %d does not exist", p))
               .when(F.col("_wa").isNull(), F.format_string("warehouse %d does not exist", w))
               .when(~F.col("_pa"), F.format_string("product %d is not active", p))
               .when(~F.col("_wa"), F.format_string("warehouse %d is not active", w)))
    checked = cut_lineage(j.withColumn("_s", sqlstate).withColumn("message", message)
                          .withColumn("avail0", F.coalesce("avail0", F.lit(0).cast("long"))))
    static_bad = checked.filter(F.col("_s").isNotNull()).select(
        "request_seq", "product_id", "warehouse_id", "quantity", F.lit(False).alias("ok"),
        F.col("_s").alias("sqlstate"), F.lit(None).cast("long").alias("remaining"),
        F.lit(None).cast("long").alias("available"), "message")
    valid = checked.filter(F.col("_s").isNull()).select("request_seq", *KEY, "quantity", "avail0")
    cum = running_sum(valid, KEY, "request_seq", "quantity", "cum")
    prefix = cum.filter(F.col("cum") <= F.col("avail0")).select(
        "request_seq", *KEY, "quantity", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("sqlstate"),
        (F.col("avail0") - F.col("cum")).alias("remaining"),
        (F.col("avail0") - F.col("cum") + F.col("quantity")).alias("available"),
        F.lit(None).cast("string").alias("message"))
    tail = cum.filter(F.col("cum") > F.col("avail0"))
    # Units left at the first shortage of each key; less than one request asks for.
    first = tail.groupBy(*KEY).agg(F.min_by(F.col("avail0") - F.col("cum") + F.col("quantity"),
                                            F.col("request_seq")).alias("left"))
    tail_out = (_settle_short_keys(tail.join(first, KEY, "inner"))
                .select("request_seq", *KEY, "quantity", "ok",
                        F.when(~F.col("ok"), F.lit("JD001")).alias("sqlstate"), "remaining", "available",
                        F.when(~F.col("ok"), F.format_string(
                            "insufficient stock for product %d in warehouse %d: requested %d, available %d",
                            F.col("product_id"), F.col("warehouse_id"), F.col("quantity"), F.col("available")))
                        .alias("message")))
    return static_bad.unionByName(prefix).unionByName(tail_out)


def reserve_outcome_columns(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("request_seq", "ok", "sqlstate", F.col("remaining").cast("int").alias("remaining"))


def moved_stock(shop: Shop, moves: DataFrame, only_changed: bool = False) -> DataFrame:
    """Stock rows after ``moves`` (stock key, ``reserved_delta``, ``on_hand_delta``): all, or only those that moved."""
    s = shop.clean("stock_levels").join(moves.select(*KEY, "reserved_delta", "on_hand_delta"), KEY, "inner" if only_changed else "left")
    after = lambda units, delta: (F.col(units) + F.coalesce(delta, F.lit(0))).cast("int").alias(units)
    return s.select(*KEY, after("quantity_on_hand", "on_hand_delta"), after("quantity_reserved", "reserved_delta"))


def reserved_units(lines: DataFrame) -> DataFrame:
    """Moves of stock that reserving ``quantity`` units of each line makes."""
    return lines.groupBy(*KEY).agg(F.sum("quantity").alias("reserved_delta"), F.lit(0).alias("on_hand_delta"))


def apply_reservations(shop: Shop, outcomes: DataFrame, only_changed: bool = False) -> DataFrame:
    """New stock table: reserved units rise by the accepted requests of each key."""
    return moved_stock(shop, reserved_units(outcomes.filter("ok")), only_changed)


# ---------------------------------------------------------------------------------------
# New orders
# ---------------------------------------------------------------------------------------

@dataclass
class OrderResult:
    outcomes: DataFrame      # request_seq, ok, sqlstate, total_amount, order_id, customer_id, warehouse_id, requested_at
    lines: DataFrame         # request_seq, product_id, quantity, unit_price of accepted requests


def checked_lines(shop: Shop, parsed: DataFrame) -> DataFrame:
    """The lines of valid order requests with price, stock, catalogue errors and what they mean for the request.

    ``failure`` is why the request fails even if its stock suffices: the error of its first bad line in
    ascending product_id, or a total above the money range. ``checked`` is false on lines after that one.
    """
    products = shop["catalog_products"].select("product_id", F.col("is_active").alias("_pa"), "price")
    depots = shop["depots"].select("warehouse_id", F.col("is_active").alias("_wa"))
    lines = (parsed.select("request_seq", "warehouse_id", F.explode("lines").alias("l"))
             .select("request_seq", "warehouse_id", "l.line_no", "l.product_id", "l.quantity")
             .join(products, "product_id", "left").join(depots, "warehouse_id", "left")
             .join(stock_available(shop).drop("avail0"), KEY, "left")
             .withColumn("line_error", F.when(F.col("_pa").isNull(), "P0002").when(F.col("_wa").isNull(), "P0002")
                         .when(~F.col("_pa"), "JD002").when(~F.col("_wa"), "JD002")))
    per_request = lines.groupBy("request_seq").agg(
        F.min("product_id").alias("first_product"),
        F.min(F.when(F.col("line_error").isNotNull(), F.struct("product_id", "line_error"))).alias("first_bad"),
        F.sum(line_value("quantity", "price")).alias("total"))
    too_much = F.col("total") > F.lit(MAX_MONEY).cast("decimal(38,2)")
    return lines.join(per_request, "request_seq").select(
        "request_seq", "warehouse_id", "line_no", "product_id", "quantity", "price", "quantity_on_hand", "quantity_reserved",
        "line_error", "total", (F.col("product_id") == F.col("first_product")).alias("lead"),
        F.coalesce("first_bad.line_error", F.when(too_much, "22003")).alias("failure"),
        (F.col("first_bad").isNull() | (F.col("product_id") <= F.col("first_bad.product_id"))).alias("checked"))


def order_steps(lines: DataFrame, order_key: Column) -> DataFrame:
    """Checked lines as :mod:`rounds` takes them; a request that fails anyway is checked against stock but takes none."""
    units, nothing = F.col("quantity").cast("long"), F.lit(None).cast("long")
    return lines.where("checked").select(
        "request_seq", "lead", order_key.alias("order_key"), F.lit(True).alias("creates"),
        F.lit(None).cast("string").alias("new_status"), F.lit(None).cast("string").alias("current"),
        F.col("failure").alias("if_fits"), F.lit("JD001").alias("if_short"), *KEY, *stock_columns(),
        F.when(F.col("failure").isNull(), units).otherwise(0).alias("reserve_by"), F.lit(0).cast("long").alias("hand_by"),
        nothing.alias("need_reserved"), nothing.alias("need_hand"),
        F.when(F.col("line_error").isNull(), units).alias("need_free"))


def stock_columns() -> list[Column]:
    """Units of a stock key; one without a stock row has none."""
    zero = F.lit(0).cast("long")
    return [F.coalesce(F.col("quantity_reserved").cast("long"), zero).alias("reserved"),
            F.coalesce(F.col("quantity_on_hand").cast("long"), zero).alias("on_hand")]


def create_orders(shop: Shop, requests: DataFrame | None = None) -> OrderResult:
    """Create orders all or nothing, in request_seq order.

    Checks: the item checks (22023), unknown customer (P0002), then line by line in
    ascending product_id: unknown product, unknown warehouse (P0002), inactive product,
    inactive warehouse (JD002), shortage (JD001); finally a total above the money range
    (22003). Everything but shortages follows from joins; shortages are settled in rounds.
    """
    reqs = (requests if requests is not None else requests_of(shop, "create_order")).select(
        "request_seq", "requested_at", "customer_id", "warehouse_id", "items")
    parsed = parse_order_requests(reqs)
    customers = shop["shoppers"].select("customer_id", F.lit(True).alias("_c"))
    parsed = cut_lineage(parsed.join(customers, "customer_id", "left").withColumn(
        "_pre", F.when(F.col("error").isNotNull(), F.lit("22023")).when(F.col("_c").isNull(), F.lit("P0002"))))
    lines = cut_lineage(checked_lines(shop, parsed.filter(F.col("_pre").isNull())))
    verdicts = rounds.settle(order_steps(lines, F.col("request_seq")), status_changes=False)
    out = (parsed.select("request_seq", "requested_at", "customer_id", "warehouse_id", "_pre")
           .join(verdicts.select("request_seq", "verdict"), "request_seq", "left")
           .join(lines.where("lead").select("request_seq", "total"), "request_seq", "left"))
    sqlstate = F.coalesce(F.col("_pre"), F.when(F.col("verdict") != rounds.APPLIED, F.col("verdict")))
    ok = sqlstate.isNull()
    outcomes = out.select(
        "request_seq", ok.alias("ok"), sqlstate.alias("sqlstate"),
        F.when(ok, F.col("total").cast(MONEY)).alias("total_amount"),
        "customer_id", "warehouse_id", "requested_at")
    accepted_lines = (lines.join(verdicts.filter(F.col("verdict") == rounds.APPLIED), "request_seq", "left_semi")
                      .select("request_seq", "warehouse_id", "line_no", "product_id", "quantity",
                              F.col("price").alias("unit_price")))
    return OrderResult(outcomes, accepted_lines)


# ---------------------------------------------------------------------------------------
# Status changes
# ---------------------------------------------------------------------------------------

@dataclass
class StatusResult:
    outcomes: DataFrame   # request_seq, ok, sqlstate, previous_status, order_id, new_status, requested_at, effect


def order_line_totals(shop: Shop, orders: DataFrame) -> DataFrame:
    """Units per (order, product) over distinct lines, at the order's warehouse."""
    from ..functions.columns import distinct_lines

    lines = distinct_lines(shop["order_lines"].select("order_item_id", "order_id", "product_id", "quantity")
                           .join(orders.select("order_id", "warehouse_id"), "order_id", "inner"))
    return lines.groupBy("order_id", "warehouse_id", "product_id").agg(F.sum("quantity").alias("quantity"))


def units_per_order(totals: DataFrame) -> DataFrame:
    """Per order its ``lines`` (product, warehouse, quantity, stock) and whether one lacks a stock row (``missing``)."""
    return totals.groupBy("order_id").agg(
        F.collect_list(F.struct(*KEY, F.col("quantity").cast("long").alias("quantity"), "quantity_on_hand",
                                "quantity_reserved")).alias("lines"),
        F.bool_or(F.col("quantity_on_hand").isNull()).alias("missing"))


def status_steps(changes: DataFrame, units: DataFrame) -> DataFrame:
    """Status changes (request_seq, order_id, new_status, current) as :mod:`rounds` takes them.

    Cancelling releases an order's reserved units, shipping also takes them from stock; no stock row
    may end below zero or with more reserved than there is.
    """
    j = changes.join(units, "order_id", "left").withColumn(
        "missing", F.col("new_status").isin("cancelled", "shipped") & F.coalesce("missing", F.lit(False)))
    moving = F.when(F.col("new_status").isin("cancelled", "shipped") & ~F.col("missing"), F.col("lines"))
    rows = j.select("request_seq", "order_id", "new_status", "current", "missing", F.posexplode_outer(moving).alias("no", "l"))
    ship, units_ = F.col("new_status") == "shipped", F.col("l.quantity")
    some = F.col("l").isNotNull()
    zero, nowhere = F.lit(0).cast("long"), F.lit(-1).cast("long")
    return rows.select(
        "request_seq", (F.coalesce("no", F.lit(0)) == 0).alias("lead"), F.col("order_id").alias("order_key"),
        F.lit(False).alias("creates"), "new_status", "current", F.when(F.col("missing"), "22000").alias("if_fits"),
        F.lit("23514").alias("if_short"), F.coalesce("l.product_id", nowhere).alias("product_id"),
        F.coalesce("l.warehouse_id", nowhere).alias("warehouse_id"),
        F.coalesce(F.col("l.quantity_reserved").cast("long"), zero).alias("reserved"),
        F.coalesce(F.col("l.quantity_on_hand").cast("long"), zero).alias("on_hand"),
        F.coalesce(-units_, zero).alias("reserve_by"), F.when(some & ship, -units_).otherwise(0).alias("hand_by"),
        units_.alias("need_reserved"), F.when(some, F.when(ship, units_).otherwise(0)).alias("need_hand"),
        F.when(some, F.when(ship, F.lit(0)).otherwise(-units_)).alias("need_free"))


def update_order_status(shop: Shop, requests: DataFrame | None = None) -> StatusResult:
    """Apply status changes under the lifecycle rules, in request_seq order.

    Checks: NULL argument, unknown status (22023), unknown order (P0002); the same status
    succeeds with no effect; a move outside the lifecycle is JD003; cancelling or shipping
    an order with a line lacking a stock row is 22000, and one that would leave a touched
    stock row negative or over-reserved is 23514. The order of the requests matters only to
    the last three, which are settled in rounds.
    """
    reqs = (requests if requests is not None else requests_of(shop, "set_status")).select(
        "request_seq", "requested_at", "order_id", "new_status")
    orders = shop["purchase_orders"].select("order_id", "status", "warehouse_id")
    j = reqs.join(orders, "order_id", "left")
    sqlstate = (F.when(F.col("order_id").isNull() | F.col("new_status").isNull(), "22023")
                .when(~F.col("new_status").isin(*STATUSES), "22023")
                .when(F.col("status").isNull(), "P0002"))
    j = cut_lineage(j.withColumn("_s", sqlstate))
    valid = j.filter(F.col("_s").isNull()).withColumnRenamed("status", "current")
    moving = valid.filter(F.col("new_status").isin("cancelled", "shipped")).select("order_id").distinct()
    totals = order_line_totals(shop, orders.join(moving, "order_id", "left_semi"))
    units = units_per_order(totals.join(shop.clean("stock_levels"), KEY, "left"))
    verdicts = rounds.settle(status_steps(valid, units))
    verdict, applied = F.col("verdict"), F.col("verdict") == rounds.APPLIED
    sqlstate = F.coalesce("_s", F.when(~verdict.isin(rounds.APPLIED, rounds.UNCHANGED), verdict))
    return StatusResult(j.join(verdicts, "request_seq", "left").select(
        "request_seq", sqlstate.isNull().alias("ok"), sqlstate.alias("sqlstate"),
        F.when(sqlstate.isNull(), F.col("previous_status")).alias("previous_status"), "order_id", "new_status", "requested_at",
        F.when(applied & (F.col("new_status") == "cancelled"), "cancel")
        .when(applied & (F.col("new_status") == "shipped"), "ship").alias("effect")))


def stock_effects(shop: Shop, outcomes: DataFrame) -> DataFrame:
    """Net stock movement of accepted cancellations and shipments per stock key."""
    changes = outcomes.filter(F.col("ok") & F.col("effect").isNotNull()).select("order_id", "effect")
    orders = shop["purchase_orders"].select("order_id", "warehouse_id").join(changes, "order_id", "inner")
    units = order_line_totals(shop, orders).join(changes, "order_id", "inner")
    q = F.col("quantity").cast("long")
    return units.groupBy(*KEY).agg(
        (-F.sum(q)).alias("reserved_delta"),
        (-F.sum(F.when(F.col("effect") == "ship", q).otherwise(0))).alias("on_hand_delta"),
        F.sum(F.when(F.col("effect") == "cancel", q).otherwise(0)).alias("cancelled_units"),
        F.sum(F.when(F.col("effect") == "ship", q).otherwise(0)).alias("shipped_units"))


def final_statuses(outcomes: DataFrame) -> DataFrame:
    """Each changed order's status after the batch (its last accepted request)."""
    return (outcomes.filter("ok").groupBy("order_id")
            .agg(F.max_by("new_status", "request_seq").alias("new_status")))


def changed_orders(shop: Shop, finals: DataFrame) -> DataFrame:
    """The orders of ``finals`` (order_id, new_status) with their new status."""
    orders = shop["purchase_orders"]
    return orders.join(finals, "order_id").select(
        *[F.col("new_status").alias("status") if c == "status" else F.col(c) for c in orders.columns])


def change_rows(outcomes: DataFrame) -> DataFrame:
    """History rows of real changes: old = previous status, new, at requested_at."""
    return (outcomes.filter(F.col("ok") & (F.col("previous_status") != F.col("new_status")))
            .select("request_seq", "order_id", F.col("previous_status").alias("old_status"), "new_status",
                    F.col("requested_at").alias("changed_at")))


def direct_status_updates(shop: Shop, requests: DataFrame | None = None) -> DataFrame:
    """Status updates that skip the lifecycle rules; one history row per real change.

    Valid updates of an order are ordered by request_seq; each compares with the previous
    valid update's status (or the stored one), which is a per-order window.
    """
    from pyspark.sql import Window

    reqs = (requests if requests is not None else requests_of(shop, "set_status")).select(
        "request_seq", "requested_at", "order_id", "new_status")
    orders = shop["purchase_orders"].select("order_id", "status")
    valid = (reqs.filter(F.col("new_status").isin(*STATUSES)).join(orders, "order_id", "inner"))
    w = Window.partitionBy("order_id").orderBy("request_seq")
    prev = F.coalesce(F.lag("new_status").over(w), F.col("status"))
    return (valid.withColumn("old_status", prev).filter(F.col("old_status") != F.col("new_status"))
            .select("request_seq", "order_id", "old_status", "new_status",
                    F.col("requested_at").alias("changed_at")))
