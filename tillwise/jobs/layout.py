"""Optimize the Parquet layout of orders and items as a substitute for database indexes.

Both tables are bucketed by order id, so they join without a shuffle. Orders are partitioned by
status and sorted by date, enabling partition pruning and row group skipping. Bloom filters let
lookups by customer or product skip row groups that do not contain the key.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillwise.operators.joins import have_same_rows
from tillwise.plans.customers import compute_revenue_since
from tillwise.plans.shop import Shop
from tillwise.schemas import ORDER_STATUSES
from tillwise.session import run_concurrently
from tillwise.sources import catalog

_ITEMS_PER_BUCKET = 10_000_000
# Not every string is a valid directory name, so all unknown statuses share this partition.
_OTHER_STATUS = "other"


def rewrite_layout(tables: Shop, namespace: str, buckets: int | None = None) -> Shop:
    """Write both tables to another namespace, overwriting existing copies, and return them.

    Raises ``RuntimeError`` if revenue per customer differs between the source and new tables.
    """
    spark = tables["orders"].sparkSession
    if buckets is None:
        min_buckets = math.ceil(tables["order_items"].count() / _ITEMS_PER_BUCKET)
        buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
    catalog.create_namespace(spark, namespace)
    writers = {"orders": _write_orders, "order_items": _write_items}
    run_concurrently(
        spark,
        (partial(writers[name], tables[name], namespace, buckets) for name in writers),
    )
    rewritten = Shop.in_namespace(spark, namespace)
    if not have_same_rows(
        compute_revenue_since(tables), compute_revenue_since(rewritten)
    ):
        raise RuntimeError(
            f"The tables in {namespace} give other revenues than their source"
        )
    return rewritten


def _write_orders(orders: DataFrame, namespace: str, buckets: int) -> None:
    """Write ``orders_by_status`` and create a view that supports partition pruning by status."""
    status = F.col("status")
    table_name = catalog.table_name(namespace, "orders_by_status")
    partition_col = F.when(status.isin(*ORDER_STATUSES), status).otherwise(
        _OTHER_STATUS
    )
    writer = _create_bucketed_writer(
        orders.withColumn("status_folder", partition_col), buckets, "customer_id"
    )
    writer.partitionBy("status_folder").sortBy("order_date").saveAsTable(table_name)
    orders.sparkSession.sql(f"""
        CREATE OR REPLACE VIEW {catalog.table_name(namespace, "orders")} AS
        SELECT order_id, customer_id, order_date, status_folder AS status
        FROM {table_name} WHERE status_folder != '{_OTHER_STATUS}'
        UNION ALL
        SELECT order_id, customer_id, order_date, status
        FROM {table_name} WHERE status_folder = '{_OTHER_STATUS}'
    """)


def _write_items(items: DataFrame, namespace: str, buckets: int) -> None:
    writer = _create_bucketed_writer(items, buckets, "product_id").sortBy("order_id")
    writer.saveAsTable(catalog.table_name(namespace, "order_items"))


def _create_bucketed_writer(
    df: DataFrame, buckets: int, bloom_filter_col: str
) -> DataFrameWriter:
    """Return a writer that sends each bucket to one task, unless Spark splits an oversized one."""
    bucket_id = F.pmod(F.hash("order_id"), buckets)
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
    writer = (
        rebalanced_df.write.format("parquet")
        .mode("overwrite")
        .bucketBy(buckets, "order_id")
    )
    writer = writer.option(f"parquet.bloom.filter.enabled#{bloom_filter_col}", True)
    return writer.option("parquet.bloom.filter.adaptive.enabled", True)
