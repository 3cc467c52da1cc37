"""Test table maintenance: rewriting, deleting and archiving stored orders."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, rows
from tillwise import scratch
from tillwise.jobs import layout, maintenance
from tillwise.plans.shop import Shop
from tillwise.session import settings
from tillwise.sources.statements import run_statement


def test_rewrite_layout_enables_partition_pruning_and_shuffle_free_joins(
    spark, sample_data, namespace, many_tasks
):
    rewritten = layout.rewrite_layout(
        Shop.in_folder(spark, sample_data), namespace, buckets=4
    )
    plan = get_final_plan(rewritten["completed_orders"])
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(status" in plan
    assert "SelectedBucketsCount: 1 out of 4" in get_final_plan(
        rewritten["completed_orders"].filter("order_id = '7'")
    )
    for path in rewritten["orders"].inputFiles():
        order_dates = pq.read_table(path.removeprefix("file://"))[
            "order_date"
        ].to_pylist()
        assert order_dates == sorted(order_dates)


def test_rewrite_layout_handles_unusual_statuses_and_skewed_orders(
    spark, odd_data, namespace, many_tasks
):
    source_tables = Shop.in_folder(spark, odd_data)
    layout.rewrite_layout(source_tables, namespace)
    items_df = scratch.checkpoint(source_tables["order_items"].repartition(4))
    tables = Shop.of(orders=source_tables["orders"], order_items=items_df)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000}):
        rewritten = layout.rewrite_layout(tables, namespace, buckets=8)
    for name in ("orders", "order_items"):
        assert_same_rows(rewritten[name], rows(tables[name]))
    skewed_order_df = rewritten["order_items"].filter("order_id = '9'")
    assert skewed_order_df.select(F.input_file_name()).distinct().count() > 1
    plan = get_final_plan(rewritten["completed_orders"])
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(status" in plan


def test_delete_orders_reports_counts_and_is_idempotent(spark, odd_data, tmp_path):
    tables = Shop.in_folder(spark, odd_data)
    condition = F.col("order_id") == "9"
    first = maintenance.delete_orders(tables, condition, f"{tmp_path}/first")
    assert first.deleted_orders == 1
    assert first.deleted_items == tables["order_items"].filter(condition).count() > 100
    second = maintenance.delete_orders(first.remaining, condition, f"{tmp_path}/second")
    assert (second.deleted_orders, second.deleted_items) == (0, 0)
    with pytest.raises(ValueError, match="overwrite its own input"):
        maintenance.delete_orders(first.remaining, condition, f"{tmp_path}/first")
    assert first.remaining["orders"].count() == tables["orders"].count() - 1


def test_archive_orders_is_idempotent(spark, odd_data, namespace):
    Shop.in_folder(spark, odd_data).publish("orders")
    archive_table = maintenance.create_archive(spark, namespace)
    cutoff_date = date(2024, 1, 1)
    counts = [
        maintenance.archive_orders(spark, archive_table, "completed", cutoff_date)
        for _ in range(2)
    ]
    assert counts == [spark.table(archive_table).count(), 0]
    assert counts[0] > 0
    assert (
        run_statement(spark, f"INSERT INTO {archive_table} SELECT * FROM orders")
        is None
    )
