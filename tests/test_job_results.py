"""Results of reports, checks, loads and exports on small made-up shops, worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict
from statistics import median

import duckdb
from stockroom.operators import exports as E
from stockroom.operators import integrity as I
from stockroom.operators import reports as R
from stockroom.operators.commands import direct_status_updates
from stockroom.sources.tables import load_shop

from .shopdata import D, T0, catalog, customers, make_shop, ts


def order(i, status="paid", at=T0, warehouse=1, customer=1, total=10):
    return {"order_id": i, "customer_id": customer, "warehouse_id": warehouse, "status": status,
            "total_amount": D(total), "created_at": at}


def line(i, order_id, product=1, quantity=1, price=10):
    return {"order_item_id": i, "order_id": order_id, "product_id": product, "quantity": quantity, "unit_price": D(price)}


def change(i, order_id, old, new, at=T0):
    return {"history_id": i, "order_id": order_id, "old_status": old, "new_status": new, "changed_at": at}


def command(seq, kind, **values):
    return {"request_seq": seq, "requested_at": ts(seq), "kind": kind, **values}


def test_median_waits_of_any_group_size(spark):
    rng = random.Random(5)
    waits = defaultdict(list)
    orders, history = [], []
    for i in range(1, 160):
        depot, hours = rng.randrange(1, 12), rng.choice([-3.5, 0, 1, 1.25, 1.5, 30, 31.75, 400])
        waits[depot].append(hours)
        orders.append(order(i, warehouse=depot))
        history += [change(2 * i, i, None, "pending"), change(2 * i + 1, i, "paid", "shipped", ts(hours=hours))]
    found = R.fulfilment_lead_times(make_shop(spark, purchase_orders=orders, status_history=history + history[:9])).collect()
    assert {r.warehouse_id: (r.orders, r.median_hours, r.max_hours) for r in found} == {
        depot: (len(w), median(w), max(w)) for depot, w in waits.items()}
    assert {r.month for r in found} == {dt.date(2025, 3, 1)}


def test_missing_values_are_found_and_counted(spark):
    people = customers(3)
    people[1]["email"] = people[2]["email"] = people[2]["last_name"] = None
    shop = make_shop(spark, shoppers=people, status_history=[change(1, 7, None, None), change(1, 7, None, None)],
                     stock_levels=[(1, 2, None, 0)], catalog_products=[{"sku": "OUTD-000001"}])
    found = Counter(tuple(r) for r in I.check_not_null(shop).collect())
    expected = [("shoppers", "email", "2"), ("shoppers", "email", "3"), ("shoppers", "last_name", "3"),
                ("status_history", "new_status", "1"), ("stock_levels", "quantity_on_hand", "1,2")]
    expected += [("catalog_products", c, None) for c in ("product_id", "category_id", "name", "price", "is_active", "created_at")]
    assert found == Counter((table, column, "23502", key) for table, column, key in expected)
    counts = {tuple(r)[:2]: r[-1] for r in I.violation_counts(I.check_not_null(shop)).collect()}
    assert counts["shoppers", "email"] == 2 and sum(counts.values()) == len(expected)


def test_customers_enter_one_by_one(spark):
    people = customers(7)
    people[0]["first_name"] = " "
    people[1]["email"] = people[0]["email"].upper()  # the first row was rejected, so its email is free
    people[2]["email"] = people[0]["email"]
    people[3]["email"] = "no address"
    people[4]["last_name"] = None
    found = {r.customer_id: (r.accepted, r.sqlstate, r.constraint_name)
             for r in I.guarded_customer_load(make_shop(spark, shoppers=people)).collect()}
    taken = (True, None, None)
    assert found == {1: (False, "23514", "customers_first_name_not_blank"), 2: taken, 3: (False, "23505", "customers_email_key"),
                     4: (False, "23514", "customers_email_format"), 5: (False, "23502", "last_name"), 6: taken, 7: taken}


def test_direct_updates_log_real_changes(spark):
    wanted = [(1, 1, "delivered"), (2, 1, "delivered"), (3, 1, "lost"), (4, 1, "pending"), (5, 9, "paid"), (6, None, "paid"), (7, 2, "paid")]
    log = [command(seq, "set_status", order_id=o, new_status=s) for seq, o, s in wanted]
    shop = make_shop(spark, purchase_orders=[order(1), order(2)], command_log=log + log[:1])
    found = sorted((r.request_seq, r.order_id, r.old_status, r.new_status) for r in direct_status_updates(shop).collect())
    assert found == [(1, 1, "paid", "delivered"), (4, 1, "delivered", "pending")]


def test_profile_of_a_small_shop(spark):
    shop = make_shop(spark, purchase_orders=[order(1), order(2, "pending"), order(3, customer=2)],
                     order_lines=[line(1, 1), line(2, 1), line(2, 1), line(3, 2)])
    found = {r.metric: (r.value, r.text) for r in R.dataset_profile(shop).collect()}
    assert found["rows.order_lines"] == (3, None) and found["rows.shoppers"] == (0, None)
    assert found["statuses"] == (2, "paid,pending")
    assert [found[m][0] for m in ("lines_per_order.min", "lines_per_order.max", "orders_per_customer.median", "orders_per_customer.max")] == [1, 2, 1.5, 2]


def test_responses_as_json(spark):
    log = [command(1, "reserve", product_id=1, warehouse_id=1), command(2, "reserve", product_id=2, warehouse_id=3),
           command(3, "reserve", product_id=99, warehouse_id=1), command(4, "set_status", product_id=3, warehouse_id=1)]
    shop = make_shop(spark, **catalog(), stock_levels=[(1, 1, 5, 7)], command_log=log)
    found = {r.document for r in E.availability_documents(shop).collect()}
    assert found == {'{"productId":1,"warehouseId":1,"quantityOnHand":5,"quantityReserved":7,"quantityAvailable":-2}',
                     '{"productId":2,"warehouseId":3,"quantityOnHand":0,"quantityReserved":0,"quantityAvailable":0}'}
    outcomes = spark.createDataFrame(
        [(1, 1, 2, 3, True, 4, None, None), (2, 1, 2, 3, False, None, "JD001", 'only "4" left'), (3, 1, 2, 3, False, None, "XX000", "?")],
        "request_seq long, product_id long, warehouse_id long, quantity int, ok boolean, remaining int, sqlstate string, message string")
    assert [tuple(r) for r in E.reservation_documents(outcomes).collect()] == [
        (1, '{"productId":1,"warehouseId":2,"reservedQuantity":3,"quantityAvailable":4}')]
    errors = {r.request_seq: json.loads(r.document)["error"] for r in E.reject_documents(outcomes).collect()}
    assert errors == {2: {"code": "INSUFFICIENT_STOCK", "message": 'only "4" left', "sqlstate": "JD001"},
                      3: {"code": "INTERNAL_ERROR", "message": "?", "sqlstate": "XX000"}}


def test_estimates_lie_within_their_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    shop = load_shop(spark, folder)
    totals = defaultdict(list)
    for month, total in duckdb.sql(f"""SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE, total_amount
                                       FROM '{folder}/purchase_orders.parquet' WHERE status IN ('paid', 'shipped', 'delivered')""").fetchall():
        totals[month].append(total)
    found = {r.month: r for r in R.approx_order_value_quantiles(shop).collect()}
    assert found.keys() == totals.keys()
    for month, values in totals.items():
        values.sort()
        assert found[month].orders == len(values)
        for share, value in zip((0.5, 0.9, 0.99), found[month][2:]):
            rank, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
            assert any(abs(i - rank) <= slack for i, v in enumerate(values, 1) if v == value)
    units = dict(duckdb.sql(f"""SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM '{folder}/order_lines.parquet')
                                GROUP BY 1""").fetchall())
    often = {p: u for p, u in units.items() if u > 0.01 * sum(units.values())}
    assert {r.product_id: r.units for r in R.heavy_hitter_products(shop).collect()} == often


def stored(shop, folder):
    """Write a small shop's tables as a data folder."""
    for name in ("product_categories", "catalog_products", "depots", "stock_levels", "shoppers", "purchase_orders", "order_lines", "status_history",
                 "command_log", "api_payloads", "staged_orders"):
        shop[name].write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
