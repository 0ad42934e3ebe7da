"""Guarded updates and deletes against models that take one row at a time. All rows are made up for the tests."""

from __future__ import annotations

import random
import re

from stockroom.functions.columns import utc_instant
from stockroom.operators import updates as U

from .shopdata import D, T0, make_shop, ts


def test_chains_of_key_changes_equal_one_change_at_a_time(spark):
    rnd = random.Random(43)
    rows = [{"product_id": i, "category_id": 1, "name": rnd.choice([" Jar", "Jar", "Jar ", "  ", "\tJar"]), "price": D(1), "is_active": True,
             "created_at": T0, "sku": rnd.choice(["a{}", "A{}", " A{}", "A-{}", "a {}", "--A{}-", "!!"]).format(rnd.randint(1, 30))} for i in range(1, 150)]
    # A chain: each row takes the key that the one before gives up.
    rows += [{**rows[0], "product_id": 200 + i, "name": "Jar", "sku": " " * (i % 2) + f"{'b' if i % 3 else 'B'}{i // 2}"} for i in range(40)]
    depots = [{"warehouse_id": i, "code": c, "name": "Yard", "city": "Town", "country_code": "fi", "is_active": True, "created_at": T0}
              for i, c in enumerate(["ab", "AB ", "cd", " CD", "x", "X"], start=1)]
    report, changed = U.clean_shop_values(make_shop(spark, catalog_products=rows, depots=depots))
    found = {(r.table_name, int(r.row_key), r.column_name): (r.new_value, r.sqlstate, r.constraint_name) for r in report.collect()}

    want, held = {}, {r["product_id"]: r["sku"] for r in rows}
    for r in rows:
        name, sku = r["name"].strip(" "), re.sub("[^A-Z0-9]+", "-", r["sku"].strip(" ").upper()).strip("-")
        new = {c: v for c, v in (("name", name), ("sku", sku)) if v != r[c]}
        why = None
        if not name:
            why = ("23514", "products_name_not_blank")
        elif not sku:
            why = ("23514", "products_sku_format")
        elif sku != r["sku"] and any(k == sku for i, k in held.items() if i != r["product_id"]):
            why = ("23505", "products_sku_key")
        elif new:
            held[r["product_id"]] = sku
        want |= {("catalog_products", r["product_id"], c): (v, *(why or (None, None))) for c, v in new.items()}
    want |= {("depots", i, "country_code"): ("FI", *why) for i, why in enumerate(
        [(None, None), ("23505", "warehouses_code_key"), (None, None), ("23505", "warehouses_code_key"), ("23514", "warehouses_code_format"),
         ("23514", "warehouses_code_format")], start=1)}
    want |= {("depots", i, "code"): (code, *want["depots", i, "country_code"][1:]) for i, code in ((1, "AB"), (2, "AB"), (3, "CD"), (4, "CD"), (5, "X"))}
    assert found == want
    assert {r.product_id: r.sku for r in changed["catalog_products"].collect()} == {
        i: held[i] for table, i, _ in want if table == "catalog_products" and want[table, i, _][1] is None}


def test_purge_keeps_what_is_still_referred_to(spark):
    day, old = ts(), ts(-400)
    order = lambda i, customer, depot, status, when: {"order_id": i, "customer_id": customer, "warehouse_id": depot, "status": status,
                                                      "total_amount": D(1), "created_at": when}
    product = lambda i, category, active: {"product_id": i, "category_id": category, "sku": f"S{i}", "name": "Jar", "price": D(1), "is_active": active,
                                           "created_at": old}
    depot = lambda i, active: {"warehouse_id": i, "code": f"W{i}", "name": "Yard", "city": "Town", "country_code": "FI", "is_active": active, "created_at": old}
    line = lambda i, o, p: {"order_item_id": i, "order_id": o, "product_id": p, "quantity": 1, "unit_price": D(1)}
    shop = make_shop(
        spark, purchase_orders=[order(1, 1, 1, "delivered", old), order(2, 2, 1, "cancelled", old), order(3, 2, 2, "paid", old), order(4, 3, 3, "delivered", day),
                                order(5, 1, 1, "Delivered", day)],
        order_lines=[line(1, 1, 1), line(2, 2, 2), line(3, 3, 3), line(4, 1, 4)],
        status_history=[{"history_id": o, "order_id": o, "new_status": "paid", "changed_at": old} for o in (1, 2, 3, 4)],
        shoppers=[{"customer_id": i, "email": "a", "first_name": "a", "last_name": "a", "created_at": day if i == 5 else old} for i in range(1, 6)],
        catalog_products=[product(1, 1, False), product(2, 1, False), product(3, 2, False), product(4, 3, True)],
        stock_levels=[{"product_id": p, "warehouse_id": w, "quantity_on_hand": 1, "quantity_reserved": 0} for p, w in ((2, 4), (3, 1))],
        depots=[depot(1, True), depot(2, False), depot(4, False), depot(5, False)],
        product_categories=[{"category_id": i, "name": str(i), "created_at": old} for i in (1, 2, 3, 4)])
    done = U.retention_purge(shop, utc_instant("2025-01-01T00:00:00Z"))
    found = {(r.table_name, int(r.row_key)): r.constraint_name for r in done.report.collect()}
    assert found == {
        ("purchase_orders", 1): None, ("purchase_orders", 2): None,
        ("shoppers", 1): "orders_customer_id_fkey", ("shoppers", 2): "orders_customer_id_fkey", ("shoppers", 3): "orders_customer_id_fkey", ("shoppers", 4): None,
        ("catalog_products", 1): None, ("catalog_products", 2): "inventory_product_id_fkey", ("catalog_products", 3): "inventory_product_id_fkey",
        ("depots", 2): "orders_warehouse_id_fkey", ("depots", 4): "inventory_warehouse_id_fkey", ("depots", 5): None,
        ("product_categories", 1): "products_category_id_fkey", ("product_categories", 2): "products_category_id_fkey",
        ("product_categories", 3): "products_category_id_fkey", ("product_categories", 4): None}
    left = lambda table, column: sorted(r[0] for r in done.shop[table].select(column).collect())
    assert left("order_lines", "order_id") == [3] and left("status_history", "order_id") == [3, 4]
    assert left("purchase_orders", "order_id") == [3, 4, 5] and left("depots", "warehouse_id") == [1, 2, 4]
    assert left("stock_levels", "product_id") == [2, 3] and left("shoppers", "customer_id") == [1, 2, 3, 5]
