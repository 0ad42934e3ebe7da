"""Generated data satisfy every shop rule; snapshots read back exactly; ids are dense."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from stockroom.functions.ids import assign_ids
from stockroom.operators import integrity as I
from stockroom.sources.snapshot import latest_version, read_version, write_snapshot, write_version

from .shopdata import T0, catalog, make_shop


def test_snapshot_round_trip_and_appends(spark):
    tables = catalog(3)
    tables["purchase_orders"] = [{"order_id": i, "customer_id": 1, "warehouse_id": 1, "status": "paid",
                                  "total_amount": None, "created_at": T0} for i in range(1, 6)]
    shop = make_shop(spark, **tables)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, counts = write_snapshot(shop, f"{root}/shop")
    assert dict((r["table_name"], r["rows_written"]) for r in counts.collect())["purchase_orders"] == 5
    back = read_version(spark, path)
    assert back["purchase_orders"].schema == shop["purchase_orders"].schema
    assert back["purchase_orders"].exceptAll(shop["purchase_orders"]).count() == 0
    extra = shop["purchase_orders"].limit(1).withColumn("order_id", F.lit(99).cast("long"))
    v2 = write_version(spark, f"{root}/shop", {}, appends={"purchase_orders": extra}, base=path)
    assert latest_version(spark, f"{root}/shop") == v2
    assert read_version(spark, v2)["purchase_orders"].count() == 6


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    out = assign_ids(df, ["k"], 500, "new_id", partitions=7).collect()
    pairs = sorted((r["k"], r["new_id"]) for r in out)
    assert [p[1] for p in pairs] == list(range(501, 1501))


def test_a_broken_off_attempt_does_not_stop_the_next_one(spark, tmp_path):
    stock = catalog(2)["depots"]
    root = f"{tmp_path}/shop"
    shop = make_shop(spark, depots=stock)
    shop["depots"].write.parquet(f"{root}/v=1/half/depots.parquet")  # a crash left tables but no marker
    assert latest_version(spark, root) is None
    path = write_version(spark, root, {"depots": shop["depots"]}, version="1")
    assert latest_version(spark, root) == path
    assert read_version(spark, path)["depots"].count() == len(stock)


def test_many_appended_versions_read_as_one_table(spark, tmp_path, monkeypatch):
    from stockroom.sources import snapshot

    monkeypatch.setattr(snapshot, "MOST_PARTS", 4)
    depots = make_shop(spark, depots=catalog(2)["depots"])["depots"]
    path = write_version(spark, f"{tmp_path}/shop", {"depots": depots.limit(1)}, version="00")
    for i in range(1, 12):
        path = write_version(spark, f"{tmp_path}/shop", {}, version=f"{i:02d}", appends={"depots": depots.limit(1)}, base=path)
    assert read_version(spark, path)["depots"].count() == 12
    assert len(snapshot.table_parts(spark, path)["depots"]) <= 4


def test_changed_rows_replace_older_ones_and_compact_away(spark, tmp_path, monkeypatch):
    from stockroom.sources import snapshot

    monkeypatch.setattr(snapshot, "MOST_PARTS", 3)
    root = f"{tmp_path}/shop"
    stock = lambda rows: make_shop(spark, stock_levels=[
        {"product_id": p, "warehouse_id": 1, "quantity_on_hand": n, "quantity_reserved": 0} for p, n in rows.items()])["stock_levels"]
    now = {p: 0 for p in range(20)}
    path = write_version(spark, root, {"stock_levels": stock(now), "depots": make_shop(spark, **catalog(2))["depots"]}, version="00")
    for i in range(1, 9):
        some = {p: i for p in range(i, 20, i + 1)}
        now |= some | {100 + i: i}
        path = write_version(spark, root, {}, version=f"{i:02d}", base=path, changes={"stock_levels": stock(some)},
                             appends={"stock_levels": stock({100 + i: i})})
    units = lambda version: {r.product_id: r.quantity_on_hand for r in read_version(spark, version)["stock_levels"].collect()}
    assert units(path) == now and len(snapshot.table_changes(spark, path)["stock_levels"]) <= 3
    merged = snapshot.compact(spark, root)
    assert merged != path and units(merged) == now and snapshot.table_changes(spark, merged) == {}
    assert read_version(spark, merged)["depots"].count() == 3 and snapshot.compact(spark, root) == merged
