"""Customer analytics: revenue rankings, purchase histories and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_diff, month_start
from tillwise.functions.numbers import to_money, rounded_ratio
from tillwise.operators import ordering
from tillwise.operators.ordering import ordered_window, rank_descending
from tillwise.plans.sales import REPORTING_START, filter_completed_orders
from tillwise.plans.shop import Shop
from tillwise.sources.statements import run_query


def get_top_customers(spark: SparkSession, limit: int = 10) -> DataFrame:
    """Return the top customers in the session's ``customer_revenue`` view, breaking ties by lowest id."""
    query = (
        "SELECT * FROM customer_revenue ORDER BY revenue DESC, customer_id LIMIT :limit"
    )
    return run_query(spark, query, {"limit": limit})


def top_customers_ranked(shop: Shop, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by revenue with their ranks, breaking ties by lowest id."""
    sort_keys = (F.desc("revenue"), "customer_id")
    names = shop["customers"].select("customer_id", "first_name", "last_name")
    top_customers = (
        names.join(_aggregate_by_customer(shop.sales()), "customer_id")
        .orderBy(*sort_keys)
        .limit(k)
    )
    # A rank depends only on rows with higher revenue, so it is safe to rank after the limit.
    revenue_window = Window.orderBy(F.desc("revenue"))
    return top_customers.withColumns(
        {
            "revenue_rank": F.rank().over(revenue_window).cast("bigint"),
            "dense_revenue_rank": F.dense_rank().over(revenue_window).cast("bigint"),
        }
    ).orderBy(*sort_keys)


def rank_customers_by_revenue(shop: Shop) -> DataFrame:
    """Return the revenue, rank and dense rank of every customer with sales."""
    customer_totals = _aggregate_by_customer(shop.sales()).join(
        shop["customers"], "customer_id", "left_semi"
    )
    revenues = customer_totals.select("customer_id", "revenue")
    return rank_descending(revenues, "revenue", "revenue_rank", "dense_revenue_rank")


def compute_revenue_since(shop: Shop, since: date = REPORTING_START) -> DataFrame:
    """Compute revenue per customer from orders on or after ``since``, highest first."""
    totals = _aggregate_by_customer(shop.sales().filter(F.col("order_date") >= since))
    return totals.select("customer_id", "revenue").orderBy(
        F.desc("revenue"), "customer_id"
    )


def above_average_customers(shop: Shop) -> DataFrame:
    """Return customers whose revenue exceeds the mean across all customers with sales."""
    revenues = _aggregate_by_customer(shop.sales()).select("customer_id", "revenue")
    totals = revenues.selectExpr(
        "struct(count(*) AS buyers, sum(revenue) AS revenue)"
    ).scalar()
    # Multiplying instead of dividing keeps the comparison exact.
    return revenues.filter(F.col("revenue") * totals["buyers"] > totals["revenue"])


def purchase_sequence(shop: Shop) -> DataFrame:
    """Return each sale with the customer's running total, purchase number, previous revenue and next order date."""
    sales = shop.sales().select(
        "order_id", "customer_id", "order_date", to_money("revenue").alias("revenue")
    )
    return ordered_window(
        sales,
        ["customer_id"],
        ["order_date", "order_id"],
        customer_running_total=ordering.running_total("revenue"),
        purchase_number=ordering.row_number(),
        previous_order_revenue=ordering.lag("revenue"),
        next_order_date=ordering.lead("order_date"),
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention from completed orders, with cohorts defined by first purchase month."""
    # Each set holds at most one entry per calendar month, regardless of the customer's order count.
    active_months = (
        filter_completed_orders(shop["orders"])
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
    )
    # The aggregate has one row per cohort and month, so it fits in a single partition.
    retention_counts = (
        active_months.selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .groupBy(
            "cohort_month", month_diff("month", "cohort_month").alias("month_number")
        )
        .agg(F.count("*").alias("retained_customers"))
        .coalesce(1)
    )
    # Every cohort member orders in month 0, so the maximum count equals the cohort size.
    cohort_size = F.max("retained_customers").over(Window.partitionBy("cohort_month"))
    return (
        retention_counts.withColumn("cohort_customers", cohort_size)
        .withColumn(
            "retention_rate", rounded_ratio("retained_customers", "cohort_customers", 4)
        )
        .orderBy("cohort_month", "month_number")
    )


def _aggregate_by_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        to_money(F.sum("revenue")).alias("revenue"),
        F.count("*").alias("completed_orders"),
    )
