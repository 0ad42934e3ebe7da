"""Order creation and status changes equal a one-request-at-a-time model."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from stockroom.operators import commands as C

from .shopdata import T0, D, catalog, customers, make_shop, ts

ALLOWED = {("pending", "paid"), ("pending", "cancelled"), ("paid", "cancelled"), ("paid", "shipped"),
           ("shipped", "delivered")}


def test_eight_orders_for_three_units(spark):
    tables = catalog(2, price=10)
    tables["shoppers"] = customers(1)
    tables["stock_levels"] = [{"product_id": p, "warehouse_id": 1, "quantity_on_hand": 3, "quantity_reserved": 0}
                              for p in (1, 2)]
    items = json.dumps([{"product_id": 1, "quantity": 1}, {"product_id": 2, "quantity": 1}])
    tables["command_log"] = [{"request_seq": s, "requested_at": T0, "kind": "create_order", "customer_id": 1,
                              "warehouse_id": 1, "items": items} for s in range(1, 9)]
    res = C.create_orders(make_shop(spark, **tables))
    oks = sorted(r["request_seq"] for r in res.outcomes.collect() if r["ok"])
    assert oks == [1, 2, 3]
    assert res.lines.count() == 6


def serial_status(orders, lines, stock, requests):
    status = {o: s for o, (s, _) in orders.items()}
    st = dict(stock)
    out = {}
    for seq, oid, new in sorted(requests):
        if oid is None or new is None or new not in ("pending", "paid", "shipped", "delivered", "cancelled"):
            out[seq] = (False, "22023", None)
            continue
        if oid not in orders:
            out[seq] = (False, "P0002", None)
            continue
        cur = status[oid]
        if new == cur:
            out[seq] = (True, None, cur)
            continue
        if (cur, new) not in ALLOWED:
            out[seq] = (False, "JD003", None)
            continue
        if new in ("cancelled", "shipped"):
            wh = orders[oid][1]
            ls = lines.get(oid, {})
            if any((p, wh) not in st for p in ls):
                out[seq] = (False, "22000", None)
                continue
            new_st, bad = {}, False
            for p, q in ls.items():
                oh, r = st[(p, wh)]
                oh2, r2 = (oh, r - q) if new == "cancelled" else (oh - q, r - q)
                bad |= r2 < 0 or oh2 < 0 or r2 > oh2
                new_st[(p, wh)] = (oh2, r2)
            if bad:
                out[seq] = (False, "23514", None)
                continue
            st.update(new_st)
        status[oid] = new
        out[seq] = (True, None, cur)
    return out, st


def test_status_changes_match_serial_model(spark):
    rnd = random.Random(11)
    orders = {o: (rnd.choice(["pending", "paid", "shipped"]), 1 if o % 3 else 2) for o in range(1, 30)}
    lines = {o: {p: rnd.randint(1, 3) for p in rnd.sample([1, 2, 3], 2)} for o in orders}
    stock = {(p, w): (rnd.randint(0, 12), rnd.randint(0, 8)) for p in (1, 2, 3) for w in (1, 2)}
    del stock[(3, 2)]
    reqs = [(s, rnd.choice(list(orders) + [99]), rnd.choice(["paid", "shipped", "cancelled", "delivered", "Paid"]))
            for s in range(1, 90)]
    tables = {
        "purchase_orders": [{"order_id": o, "customer_id": 1, "warehouse_id": w, "status": s, "total_amount": D(1),
                             "created_at": T0} for o, (s, w) in orders.items()],
        "order_lines": [{"order_item_id": o * 10 + p, "order_id": o, "product_id": p, "quantity": q,
                         "unit_price": D(1)} for o, ls in lines.items() for p, q in ls.items()],
        "stock_levels": [{"product_id": p, "warehouse_id": w, "quantity_on_hand": oh, "quantity_reserved": r}
                         for (p, w), (oh, r) in stock.items()],
        "command_log": [{"request_seq": s, "requested_at": ts(s), "kind": "set_status", "order_id": o,
                         "new_status": n} for s, o, n in reqs],
    }
    shop = make_shop(spark, **tables)
    outcomes = C.update_order_status(shop).outcomes
    got = {r["request_seq"]: (r["ok"], r["sqlstate"], r["previous_status"]) for r in outcomes.collect()}
    want, final_stock = serial_status(orders, lines, stock, reqs)
    assert got == want
    new_stock = C.moved_stock(shop, C.stock_effects(shop, outcomes)).collect()
    assert {(r["product_id"], r["warehouse_id"]): (r["quantity_on_hand"], r["quantity_reserved"])
            for r in new_stock} == final_stock


def test_failing_order_is_checked_against_stock_left_by_earlier_orders(spark):
    tables = catalog(2, price=10)
    tables["shoppers"] = customers(1)
    tables["stock_levels"] = [{"product_id": 1, "warehouse_id": 1, "quantity_on_hand": 5, "quantity_reserved": 0}]
    items = [json.dumps([{"product_id": 1, "quantity": 5}]),
             json.dumps([{"product_id": 1, "quantity": 3}, {"product_id": 9, "quantity": 1}]),
             json.dumps([{"product_id": 1, "quantity": 1}])]
    tables["command_log"] = [{"request_seq": s, "requested_at": T0, "kind": "create_order", "customer_id": 1,
                              "warehouse_id": 1, "items": i} for s, i in enumerate(items, start=1)]
    got = {r["request_seq"]: r["sqlstate"] for r in C.create_orders(make_shop(spark, **tables)).outcomes.collect()}
    assert got == {1: None, 2: "JD001", 3: "JD001"}
