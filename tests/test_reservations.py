"""Reservation batches equal applying the requests one at a time in request_seq order."""

from __future__ import annotations

import random

from stockroom.operators import commands as C

from .shopdata import T0, catalog, make_shop


def serial_reserve(stock, products, depots, requests):
    """Reference model: one request at a time."""
    avail = {k: oh - r for k, (oh, r) in stock.items()}
    out = {}
    for seq, p, w, q in sorted(requests):
        if p is None or w is None or q is None or q < 1:
            out[seq] = (False, "22023", None)
        elif p not in products:
            out[seq] = (False, "P0002", None)
        elif w not in depots:
            out[seq] = (False, "P0002", None)
        elif not products[p]:
            out[seq] = (False, "JD002", None)
        elif not depots[w]:
            out[seq] = (False, "JD002", None)
        elif q > avail.get((p, w), 0):
            out[seq] = (False, "JD001", None)
        else:
            avail[(p, w)] -= q
            out[seq] = (True, None, avail[(p, w)])
    return out


def run(spark, stock, requests):
    tables = catalog(5, inactive=(5,))
    tables["stock_levels"] = [{"product_id": p, "warehouse_id": w, "quantity_on_hand": oh, "quantity_reserved": r}
                              for (p, w), (oh, r) in stock.items()]
    tables["command_log"] = [{"request_seq": s, "requested_at": T0, "kind": "reserve", "product_id": p,
                              "warehouse_id": w, "quantity": q} for s, p, w, q in requests]
    shop = make_shop(spark, **tables)
    rows = C.reserve_stock(shop).collect()
    got = {r["request_seq"]: (r["ok"], r["sqlstate"], r["remaining"]) for r in rows}
    products = {p["product_id"]: p["is_active"] for p in tables["catalog_products"]}
    depots = {d["warehouse_id"]: d["is_active"] for d in tables["depots"]}
    return got, serial_reserve(stock, products, depots, requests), shop, rows


def test_rejection_leaves_units_for_smaller_requests(spark):
    got, want, _, _ = run(spark, {(1, 1): (5, 0)}, [(1, 1, 1, 4), (2, 1, 1, 3), (3, 1, 1, 1)])
    assert [got[i][0] for i in (1, 2, 3)] == [True, False, True]
    assert got == want


def test_checks_in_order(spark):
    reqs = [(1, None, 1, 1), (2, 1, 1, 0), (3, 99, 1, 1), (4, 1, 99, 1), (5, 5, 1, 1), (6, 1, 3, 1), (7, 2, 1, 1)]
    got, want, _, rows = run(spark, {(1, 1): (5, 0)}, reqs)
    assert got == want
    msgs = {r["request_seq"]: r["message"] for r in rows}
    assert msgs[7] == "insufficient stock for product 2 in warehouse 1: requested 1, available 0"
    assert msgs[3] == "product 99 does not exist"


def test_twelve_requests_for_five_units(spark):
    got, want, shop, rows = run(spark, {(1, 1): (5, 0)}, [(i, 1, 1, 1) for i in range(1, 13)])
    assert sum(ok for ok, _, _ in got.values()) == 5
    assert got == want
    spark_rows = C.apply_reservations(shop, spark.createDataFrame(rows)).collect()
    assert spark_rows[0]["quantity_reserved"] == 5


def test_random_logs_match_serial_model(spark):
    rnd = random.Random(7)
    for _ in range(3):
        stock = {(p, w): (rnd.randint(0, 12), rnd.randint(0, 3)) for p in range(1, 5) for w in (1, 2)}
        reqs = [(s, rnd.choice([1, 2, 3, 4, 5, 6]), rnd.choice([1, 2, 3]), rnd.choice([1, 1, 2, 3, 5, 0]))
                for s in range(1, 120)]
        got, want, _, _ = run(spark, stock, reqs)
        assert got == want


def test_hot_key_with_many_units_left_at_its_first_shortage(spark):
    rnd = random.Random(29)
    stock = {(1, 1): (5000, 100), (2, 1): (1023, 0), (3, 2): (64, 0), (4, 1): (0, 0)}
    reqs = [(s, rnd.choice([1, 1, 1, 2, 3, 4]), rnd.choice([1, 1, 1, 2]), int(2 ** rnd.uniform(0, 11.5))) for s in range(1, 900)]
    reqs.append((0, 1, 1, 4000))
    got, want, _, _ = run(spark, stock, reqs)
    assert got == want
