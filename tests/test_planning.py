"""Transfers and pairs on made-up shops, and the forecast against months that are known."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.operators import planning as P
from stockroom.sources.tables import load_shop

from .shopdata import D, T0, make_shop


def shop_of_orders(spark, lines, stock=()):
    """One order per entry of ``lines``: (status, warehouse, {product: quantity})."""
    orders = [{"order_id": i, "customer_id": 1, "warehouse_id": w, "status": s, "total_amount": D(1), "created_at": T0} for i, (s, w, _) in enumerate(lines)]
    rows = [{"order_item_id": 1000 * i + p, "order_id": i, "product_id": p, "quantity": q, "unit_price": D(1)}
            for i, (_, _, items) in enumerate(lines) for p, q in items.items()]
    return make_shop(spark, purchase_orders=orders, order_lines=rows, stock_levels=[
        {"product_id": p, "warehouse_id": w, "quantity_on_hand": n, "quantity_reserved": 0} for p, w, n in stock])


def test_transfers_equal_handing_out_unit_by_unit(spark):
    rnd = random.Random(47)
    orders = [(rnd.choice(["pending", "paid", "shipped"]), rnd.randint(1, 9), {p: rnd.randint(-1, 9) for p in rnd.sample(range(1, 6), 2)}) for _ in range(150)]
    stock = [(p, w, rnd.choice([-3, 0, 5, 40])) for p in range(1, 7) for w in range(1, 10) if rnd.random() < 0.8]
    need, have = Counter(), Counter({(p, w): max(n, 0) for p, w, n in stock})
    for status, w, items in orders:
        for p, q in items.items():
            need[p, w] += q * (status != "shipped")
    moved = Counter()
    for p in range(1, 7):
        spare = [w for w in range(1, 10) for _ in range(have[p, w] - max(need[p, w], 0))]
        short = [w for w in range(1, 10) for _ in range(max(need[p, w], 0) - have[p, w])]
        moved.update((p, a, b) for a, b in zip(spare, short))
    found = P.plan_stock_transfers(shop_of_orders(spark, orders, stock)).collect()
    assert {tuple(r)[:3]: r.units for r in found} == dict(moved) and len(found) == len(moved)


def test_pairs_of_bulk_orders_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(P, "PAIR_BLOCK", 3)
    baskets = [("paid", 1, {p: 1 for p in range(1, 30)}), ("paid", 1, {3: 1, 29: 2}), ("cancelled", 1, {3: 1, 29: 1}), ("paid", 1, {29: 1})]
    found = {(r.product_id, r.rank): (r.companion_id, r.orders_together, r.share) for r in P.bought_together(shop_of_orders(spark, baskets)).collect()}
    assert len(found) == 29 * 5
    assert found[3, 1] == (29, 2, 1.0) and found[29, 1] == (3, 2, 2 / 3) and found[29, 2] == (1, 1, 1 / 3) and found[1, 5] == (6, 1, 1.0)


@pytest.mark.parametrize("month", [dt.date(2026, 4, 1), dt.date(2026, 5, 1), dt.date(2026, 6, 1)])
def test_forecast_beats_repeating_the_last_month(spark, data_root, month):
    shop = load_shop(spark, f"{data_root}/sf0.01")
    orders = shop["purchase_orders"].where("status <> 'cancelled'").select("order_id", F.date_trunc("month", "created_at").cast("date").alias("month"))
    units = {(r.product_id, r.month): r.units for r in shop.clean("order_lines").join(orders, "order_id").groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units")).collect()}
    last = (month - dt.timedelta(days=1)).replace(day=1)
    rows = P.forecast_product_demand(shop, month).collect()
    error = sum((r.forecast_units - units.get((r.product_id, month), 0)) ** 2 for r in rows)
    naive = sum((max(0, units.get((r.product_id, last), 0)) - units.get((r.product_id, month), 0)) ** 2 for r in rows)
    assert len(rows) == shop["catalog_products"].count() and min(r.forecast_units for r in rows) >= 0
    assert error <= 0.85 * naive


def test_forecast_without_orders_is_zero(spark):
    from .shopdata import catalog

    assert {r.forecast_units for r in P.forecast_product_demand(make_shop(spark, **catalog(3))).collect()} == {0.0}
