"""Revenue over time and by category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.aggregates import distinct_estimate
from tillwise.functions.dates import month_start
from tillwise.functions.numbers import to_money
from tillwise.operators.columns import union_all
from tillwise.operators.timeseries import (
    DAY,
    MONTH,
    cumulative_sum,
    fill_missing_periods,
    moving_average,
)
from tillwise.plans.shop import Shop
from tillwise.schemas import COMPLETED
from tillwise.sources.statements import run_query

# Default start date for reports on recent activity.
REPORTING_START = date(2024, 1, 1)

ITEM_AMOUNT_EXPR = "quantity * unit_price"

_MONTHLY_REVENUE_SQL = """
    WITH chosen AS (
        SELECT order_id, trunc(order_date, 'month') AS month
        FROM orders
        WHERE status = :status AND order_date >= :start_date
    ), totals AS (
        SELECT order_id, sum(quantity * unit_price) AS amount FROM order_items GROUP BY order_id
    )
    SELECT month, CAST(sum(amount) AS decimal(38,2)) AS revenue
    FROM chosen JOIN totals USING (order_id)
    GROUP BY month
    ORDER BY month
"""


def compute_monthly_revenue(
    spark: SparkSession, status: str = COMPLETED, start_date: date = REPORTING_START
) -> DataFrame:
    """Compute monthly revenue for one status from the session's ``orders`` and ``order_items``."""
    return run_query(
        spark, _MONTHLY_REVENUE_SQL, {"status": status, "start_date": start_date}
    )


def monthly_trend(shop: Shop) -> DataFrame:
    """Compute gap-filled monthly revenue with its cumulative sum and seven-month moving average.

    The date range covers orders of any status, so a final month with no revenue is still included.
    """
    return compute_revenue_trend(
        union_all([shop.sales(), shop["orders"].select("order_date")])
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute the monthly trend from rows with an ``order_date`` and a ``revenue`` (null for non-sales)."""
    by_month = orders.groupBy(month_start("order_date").alias("month"))
    monthly_revenue = by_month.agg(F.sum("revenue").alias("revenue"))
    return _add_trend_metrics(
        fill_missing_periods(monthly_revenue, "month", MONTH)
    ).orderBy("month")


def compute_product_monthly_trend(shop: Shop) -> DataFrame:
    """Compute :func:`monthly_trend` for each product with sales, over a shared date range."""
    month = month_start("order_date")
    bounds = tuple(
        shop["orders"].agg(agg_fn(month)).scalar() for agg_fn in (F.min, F.max)
    )
    monthly_revenue = (
        shop["order_items"]
        .join(filter_completed_orders(shop["orders"]), "order_id")
        .groupBy("product_id", month.alias("month"))
        .agg(F.sum(F.expr(ITEM_AMOUNT_EXPR)).alias("revenue"))
    )
    return _add_trend_metrics(
        fill_missing_periods(monthly_revenue, "month", MONTH, ["product_id"], bounds),
        "product_id",
    )


def daily_moving_average(shop: Shop) -> DataFrame:
    """Compute revenue and its seven-day moving average for every day from the first sale to the last."""
    daily_revenue = (
        shop.sales().groupBy("order_date").agg(F.sum("revenue").alias("revenue"))
    )
    moving_avg = moving_average("revenue", Window.orderBy("order_date"))
    return (
        fill_missing_periods(daily_revenue, "order_date", DAY)
        .select(
            "order_date",
            to_money("revenue").alias("revenue"),
            moving_avg.alias("moving_avg_7d"),
        )
        .orderBy("order_date")
    )


def category_summary(shop: Shop, min_revenue: int = 100) -> DataFrame:
    """Aggregate orders, units, revenue and item prices for categories above ``min_revenue``."""
    # Pre-aggregate by order and category to avoid a distinct count and reduce skew from large orders.
    order_category_totals = (
        _add_product_category(shop["order_items"], shop)
        .groupBy("order_id", "category")
        .agg(
            F.count("*").alias("item_rows"),
            F.sum("quantity").alias("units"),
            F.sum(F.expr(ITEM_AMOUNT_EXPR)).alias("amount"),
            F.sum("unit_price").alias("prices"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
    )
    return (
        order_category_totals.join(
            filter_completed_orders(shop["orders"]), "order_id", "left_semi"
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            to_money(F.sum("amount")).alias("revenue"),
            (F.sum("prices").cast("double") / F.sum("item_rows")).alias(
                "avg_item_price"
            ),
            F.min("lowest").alias("min_item_price"),
            F.max("highest").alias("max_item_price"),
        )
        .filter(F.col("revenue") > min_revenue)
        .orderBy(F.desc("revenue"), "category")
    )


def compute_category_metrics(shop: Shop) -> DataFrame:
    """Compute exact revenue and approximate distinct order and customer counts per category and month."""
    return (
        _add_product_category(
            shop["order_items"].join(
                filter_completed_orders(shop["orders"]), "order_id"
            ),
            shop,
        )
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            to_money(F.sum(F.expr(ITEM_AMOUNT_EXPR))).alias("revenue"),
            distinct_estimate("order_id").alias("orders_estimate"),
            distinct_estimate("customer_id").alias("customers_estimate"),
        )
    )


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate order items into ``item_rows``, ``units`` and ``amount`` per order id."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.sum("quantity").alias("units"),
        to_money(F.sum(F.expr(ITEM_AMOUNT_EXPR))).alias("amount"),
    )


def join_orders_with_totals(shop: Shop) -> DataFrame:
    """Full outer join orders to their item totals, retaining the order ids of orphaned items."""
    measures = ("item_rows", "units", "amount")
    joined_df = shop["orders"].join(
        compute_order_totals(shop["order_items"]), "order_id", "full"
    )
    return joined_df.withColumns({name: F.zeroifnull(name) for name in measures})


def compute_status_totals(shop: Shop) -> DataFrame:
    """Compute the order count, item count and total amount per status and month."""
    return (
        join_orders_with_totals(shop)
        .filter("status IS NOT NULL")
        .groupBy("status", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("amount").alias("amount"),
        )
    )


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders, which are the ones that count as revenue."""
    return orders.filter(F.col("status") == COMPLETED)


def _add_product_category(items: DataFrame, shop: Shop) -> DataFrame:
    return items.join(shop["products"].select("product_id", "category"), "product_id")


def _add_trend_metrics(monthly_revenue: DataFrame, *partition_by: str) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy("month")
    return monthly_revenue.select(
        *partition_by,
        "month",
        to_money("revenue").alias("revenue"),
        to_money(cumulative_sum("revenue", window)).alias("cumulative_revenue"),
        moving_average("revenue", window).alias("seven_month_average"),
    )
