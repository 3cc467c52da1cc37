"""Generate all business reports in one run."""

from collections.abc import Callable
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.functions.numbers import to_money
from tillwise.operators.columns import union_all
from tillwise.plans import customers, sales
from tillwise.plans.shop import Shop, create_views
from tillwise.sources.parquet import write_results

REPORTS: dict[str, Callable[[Shop], DataFrame]] = {
    "monthly_sales": itemgetter("monthly_sales"),
    "customer_revenue": itemgetter("customer_revenue"),
    "product_performance": itemgetter("product_performance"),
    "category_summary": sales.category_summary,
    "purchase_sequence": customers.purchase_sequence,
    "above_average_customers": customers.above_average_customers,
    "monthly_trend": sales.monthly_trend,
    "top_customers_ranked": customers.top_customers_ranked,
    "daily_moving_average": sales.daily_moving_average,
    "cohort_retention": customers.cohort_retention,
}


def refresh_reports(spark: SparkSession, namespace: str, output_dir: str) -> DataFrame:
    """Create the namespace's views and overwrite each report at ``<output_dir>/<name>``.

    All reports read the same snapshot of the tables and share one join of items to orders.
    Returns each written report's row count and total revenue for reconciliation.
    """
    create_views(spark, namespace)
    snapshot = Shop.in_namespace(spark, namespace).snapshot()
    with scratch.materialized(snapshot["completed_orders"]) as completed_orders:
        tables = snapshot.using(completed_orders=completed_orders)
        plans = {
            name: partial(build_report, tables)
            for name, build_report in REPORTS.items()
        }
        written_dfs = write_results(spark, output_dir, plans)
    return union_all(_compute_totals(name, df) for name, df in written_dfs.items())


def _compute_totals(name: str, report_df: DataFrame) -> DataFrame:
    revenue = (
        F.zeroifnull(F.sum("revenue"))
        if "revenue" in report_df.columns
        else F.lit(None)
    )
    return report_df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        to_money(revenue).alias("revenue_total"),
    )
