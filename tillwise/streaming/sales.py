"""Aggregate monthly sales from a stream of order items."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise import scratch
from tillwise.functions.dates import month_start
from tillwise.functions.numbers import MONEY_TYPE
from tillwise.operators.key_ranges import filter_by_key_ranges
from tillwise.plans.sales import filter_completed_orders, compute_order_totals
from tillwise.schemas import ORDER_ITEMS
from tillwise.sources.upserts import (
    Delivery,
    KeyedTable,
    UpsertFolder,
    increment_totals,
)
from tillwise.streaming.runner import Inbox, start_upsert_stream

MONTHLY_SALES = KeyedTable(
    "monthly_sales",
    ("month",),
    f"month date, revenue {MONEY_TYPE}, orders bigint, units bigint",
    small=True,
)
_COUNTED_ORDERS = KeyedTable("counted_orders", ("order_id",), "order_id string")


def start_monthly_sales(orders: DataFrame, inbox: Inbox, output: str) -> StreamingQuery:
    """Incrementally update :data:`MONTHLY_SALES` in ``output`` as items of known orders arrive.

    Each order must be counted once, no matter how far apart its items arrive. The set of counted
    order IDs is unbounded, so it is stored in a table rather than in the executors' state store.
    Each micro-batch prunes that table by its own order ID ranges. The same pruning applies to
    ``orders`` if it is clustered by ID.
    """
    items = inbox.read(orders.sparkSession, ORDER_ITEMS.schema)
    return start_upsert_stream(
        items,
        inbox,
        output,
        partial(_upsert_monthly_sales, filter_completed_orders(orders)),
    )


def _upsert_monthly_sales(
    orders: DataFrame, folder: UpsertFolder, delivery: Delivery, items: DataFrame
) -> None:
    counted_orders = folder.read_matching(_COUNTED_ORDERS, items).withColumn(
        "was_counted", F.lit(True)
    )
    orders = filter_by_key_ranges(orders, items, "order_id")
    order_totals = (
        compute_order_totals(items)
        .join(
            orders.select("order_id", month_start("order_date").alias("month")),
            "order_id",
        )
        .join(counted_orders, "order_id", "left")
    )
    with scratch.materialized(order_totals) as sales:
        is_new_order = F.col("was_counted").isNull()
        new_order_count = is_new_order.cast("bigint").alias("orders")
        increments = sales.select(
            "month", F.col("amount").alias("revenue"), new_order_count, "units"
        )
        changes = {
            MONTHLY_SALES: lambda: increment_totals(folder, MONTHLY_SALES, increments),
            _COUNTED_ORDERS: lambda: sales.filter(is_new_order),
        }
        folder.upsert(delivery, changes)
