"""Reports and exports on small shops built in the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

from stockroom.operators import exports as X
from stockroom.operators import integrity as I
from stockroom.operators import reports as R

from .shopdata import D, catalog, customers, make_shop

UTC = dt.timezone.utc


def at(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def order(oid, status, when, cust=1, wh=1, total=0):
    return {"order_id": oid, "customer_id": cust, "warehouse_id": wh, "status": status, "total_amount": D(total),
            "created_at": when}


def line(iid, oid, pid, qty, price):
    return {"order_item_id": iid, "order_id": oid, "product_id": pid, "quantity": qty, "unit_price": D(price)}


def test_best_sellers_of_any_range_equal_plain_sums(spark):
    """Orders of every status, clean or not, lie around both ends of each range; a third of the lines is repeated."""
    rnd = random.Random(31)
    days = [at(2024, 2, 28) + dt.timedelta(days=d) for d in range(4)]
    moments = [d + offset for d in days for offset in (dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(hours=23, minutes=59, seconds=59))]
    orders = {o: (rnd.choice(["pending", "paid", "shipped", "delivered", "cancelled", "Paid", "lost"]), m)
              for o, m in enumerate(moments * 5, start=1)}
    lines = [line(i, rnd.choice(list(orders)), rnd.randint(1, 6), rnd.randint(1, 9), rnd.randint(1, 400) / 4) for i in range(1, 200)]
    shop = make_shop(spark, **catalog(6), purchase_orders=[order(o, s, m) for o, (s, m) in orders.items()],
                     order_lines=lines + lines[::3])
    for first, last in ((0, 3), (1, 1), (2, 3)):
        sums = {}
        for x in lines:
            status, moment = orders[x["order_id"]]
            if status in ("paid", "shipped", "delivered") and days[first].date() <= moment.date() <= days[last].date():
                units, revenue = sums.get(x["product_id"], (0, 0))
                sums[x["product_id"]] = (units + x["quantity"], revenue + x["quantity"] * x["unit_price"])
        found = R.best_selling_products(shop, days[first].date().isoformat(), days[last].date().isoformat(), 10).collect()
        assert {r["product_id"]: (r["units_sold"], r["revenue"]) for r in found} == sums


def test_best_sellers_order_by_units_then_revenue_then_id(spark):
    t = catalog(4)
    t["purchase_orders"] = [order(1, "paid", at(2025, 3, 2))]
    t["order_lines"] = [line(1, 1, 1, 2, 1), line(2, 1, 2, 5, 1), line(3, 1, 3, 2, 9), line(4, 1, 4, 2, 1)]
    rows = R.best_selling_products(make_shop(spark, **t), "2025-03-01", "2025-03-31", 10).collect()
    assert [r["product_id"] for r in sorted(rows, key=lambda r: r["rank"])] == [2, 3, 1, 4]
    assert sorted(rows, key=lambda r: r["rank"])[1]["revenue"] == D(18)


def test_customer_orders_units_and_ties(spark):
    t = catalog(3)
    t["shoppers"] = customers(2)
    same = at(2025, 5, 1, 10)
    t["purchase_orders"] = [order(10, "paid", same, total=3), order(11, "paid", same), order(12, "paid", at(2025, 4, 1)),
                            order(13, "paid", at(2025, 4, 1), cust=99)]
    t["order_lines"] = [line(1, 10, 1, 2, 1), line(2, 10, 2, 1, 1)]
    rows = {r["order_id"]: r for r in R.customer_orders(make_shop(spark, **t)).collect()}
    assert set(rows) == {10, 11, 12}
    assert rows[11]["rank"] == 1 and rows[10]["rank"] == 2 and rows[12]["rank"] == 3
    assert rows[10]["item_count"] == 3 and rows[11]["item_count"] == 0


def test_inventory_summary_equals_plain_sums(spark):
    rnd = random.Random(37)
    stock = {(p, w): (rnd.choice([0, 0, 1, 250]), rnd.choice([0, 1, 90])) for p in range(1, 9) for w in (1, 2, 3) if rnd.random() < 0.5}
    shop = make_shop(spark, **catalog(9, inactive=(2, 9)), stock_levels=[
        {"product_id": p, "warehouse_id": w, "quantity_on_hand": oh, "quantity_reserved": r} for (p, w), (oh, r) in stock.items()])
    found = {r["product_id"]: r for r in R.product_inventory_summary(shop).collect()}
    assert set(found) == set(range(1, 10))
    for p, r in found.items():
        rows = [units for (product, _), units in stock.items() if product == p]
        on_hand, reserved = sum(oh for oh, _ in rows), sum(rs for _, rs in rows)
        assert (r["warehouse_count"], r["quantity_on_hand"], r["quantity_reserved"], r["quantity_available"]) == (
            len(rows), on_hand, reserved, on_hand - reserved)
    assert [r.asDict() for r in R.inventory_summary_by_sku(shop, "OUTD-000003").collect()] == [found[3].asDict()]


def test_row_rules_fire_on_planted_faults(spark):
    # Made-up rows with deliberately broken values.
    t = catalog(2)
    # Every combination of parts, good and bad; an address is well formed if each of its parts is.
    parts = list(itertools.product(["ada", "", "a da", "å.b"], ["@", "", "@@"], ["dom", "", "d\n"], [".", ""], ["example", ""]))
    good = {i for i, (name, sign, host, dot, end) in enumerate(parts)
            if name in ("ada", "å.b") and sign == "@" and host == "dom" and dot and end}
    t["shoppers"] = [{"customer_id": i, "email": "".join(p), "first_name": "A", "last_name": "B", "created_at": at(2025, 1, 1)}
                     for i, p in enumerate(parts)]
    t["catalog_products"][0]["sku"] = "lower-case"
    t["depots"][0]["country_code"] = "FIN"
    t["depots"][1]["code"] = "WH02\n"
    t["product_categories"].append({"category_id": 2, "name": "OUTDOOR", "created_at": at(2025, 1, 1)})
    shop = make_shop(spark, **t)
    broken = {(r["constraint_name"], r["row_key"]) for r in I.check_rules(shop).collect()}
    assert {int(key) for name, key in broken if name == "customers_email_format"} == set(range(len(parts))) - good
    assert ("products_sku_format", "1") in broken
    assert ("warehouses_country_code_format", "1") in broken and ("warehouses_code_format", "2") in broken
    dup = {(r["constraint_name"], r["key_value"]) for r in I.check_unique(shop).collect()}
    assert ("categories_name_key", "outdoor") in dup
    assert I.check_not_null(make_shop(spark, **catalog(2))).count() == 0


def test_json_documents(spark):
    t = catalog(2)
    t["catalog_products"][0]["name"] = "Tröja \"Ö\""
    t["shoppers"] = customers(1)
    t["purchase_orders"] = [order(1, "paid", at(2025, 3, 2, 10), total=174.8)]
    t["order_lines"] = [line(1, 1, 1, 2, 87.4)]
    shop = make_shop(spark, **t)
    doc = X.best_sellers_document(shop, "2025-01-01", "2025-06-30", 10).collect()[0]["document"]
    assert doc.startswith('{"start":"2025-01-01","end":"2025-06-30","limit":10,"products":[{"productId":1,')
    assert json.loads(doc)["products"][0] == {"productId": 1, "sku": "OUTD-000001", "name": "Tröja \"Ö\"",
                                              "unitsSold": 2, "revenue": "174.80"}
    assert "Tröja" in doc
    cust = X.customer_orders_documents(shop).collect()[0]["document"]
    assert json.loads(cust) == {"customerId": 1, "orders": [{"orderId": 1, "status": "paid", "totalAmount": "174.80",
                                                            "itemCount": 2, "createdAt": "2025-03-02T10:00:00.000Z"}]}


def test_estimated_buyers_lie_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F
    from stockroom.sources.tables import load_shop

    shop = load_shop(spark, f"{data_root}/sf0.01")
    exact = (shop["order_lines"].join(shop["purchase_orders"].where("status IN ('paid', 'shipped', 'delivered')"), "order_id")
             .groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")))
    both = R.approx_distinct_buyers(shop).join(exact, "product_id", "full")
    assert both.where("buyers IS NULL OR n IS NULL OR abs(buyers - n) > 0.05 * n").count() == 0


def test_unique_check_finds_repeated_line_ids(spark):
    from stockroom.operators import integrity

    t = catalog(2)
    t["order_lines"] = [line(1, 1, 1, 2, 1), line(1, 2, 1, 2, 1), line(3, 3, 1, 2, 1), line(3, 3, 1, 2, 1)]
    found = [(r["constraint_name"], r["key_value"], r["rows"]) for r in integrity.check_unique(make_shop(spark, **t)).collect()]
    assert found == [("order_items_pkey", "1", 2)]
