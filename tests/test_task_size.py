"""Tasks stay small however large the tables are."""

from __future__ import annotations

from stockroom.plans import common


def test_larger_tables_make_more_tasks(spark, data_root, monkeypatch):
    parts = lambda: int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    common.shop_of(spark, f"{data_root}/sf0.001")
    assert parts() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(common, "BYTES_PER_TASK", 1 << 12)
    common.shop_of(spark, f"{data_root}/sf0.001")
    few = parts()
    common.shop_of(spark, f"{data_root}/sf0.01")
    assert parts() > 3 * few
    monkeypatch.undo()
    common.shop_of(spark, f"{data_root}/sf0.001")


def test_tasks_get_less_shuffled_than_stored_data(spark, data_root):
    common.shop_of(spark, f"{data_root}/sf0.001")
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) <= common.BYTES_PER_TASK // 4
