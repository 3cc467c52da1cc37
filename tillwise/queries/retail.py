"""Reporting and maintenance queries on the stored retail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.jobs import layout, maintenance, reporting
from tillwise.operators.columns import create_local_dataframe
from tillwise.plans import customers, integrity, listings, sales
from tillwise.plans.sales import REPORTING_START
from tillwise.plans.shop import Shop
from tillwise.schemas import CANCELLED, COMPLETED, RETAIL_TABLES
from tillwise.sources import catalog, datasets
from tillwise.sources.statements import SqlParams, run_query

REPEAT_BUYER_SPEND_SQL = """
    WITH spend AS (
        SELECT customer_id, category, sum(quantity * item.unit_price) AS amount
        FROM order_items AS item JOIN orders USING (order_id) JOIN products USING (product_id)
        WHERE status = :status AND order_date >= :since
        GROUP BY ALL
    )
    SELECT country, category, count(*) AS repeat_buyers, sum(amount) AS amount
    FROM spend JOIN customer_revenue USING (customer_id) JOIN customers USING (customer_id)
    WHERE completed_orders >= :min_orders
    GROUP BY ALL
"""
REPEAT_BUYER_PARAMS = {"status": COMPLETED, "since": REPORTING_START, "min_orders": 2}
# The last status is a SQL injection payload and must not match any rows.
ARCHIVED_STATUSES = ("cancelled", "refunded", "x' OR '1'='1")


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the most recent completed orders."""
    return listings.get_recent_orders(Shop.in_folder(spark, data_dir))


def orders_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recent completed orders with their page numbers."""
    return listings.paginate_recent_orders(Shop.in_folder(spark, data_dir))


def customer_orders_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's email."""
    return listings.join_orders_with_email(Shop.in_folder(spark, data_dir))


def customer_orders_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their orders, keeping customers with no orders."""
    return listings.join_customers_with_orders(Shop.in_folder(spark, data_dir))


def product_orders_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to the orders that contain them, keeping unsold products."""
    return listings.join_products_with_orders(Shop.in_folder(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view of revenue, orders and units per month."""
    return _read_published_view(spark, data_dir, "monthly_sales")


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view of revenue and completed orders per customer."""
    return _read_published_view(spark, data_dir, "customer_revenue")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view of units sold and revenue per product."""
    return _read_published_view(spark, data_dir, "product_performance")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers in ``customer_revenue``, with the limit as a bind parameter."""
    Shop.in_folder(spark, data_dir).publish("customer_revenue")
    return customers.get_top_customers(spark)


def monthly_revenue_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue for recent completed orders, parameterized by status and date."""
    Shop.in_folder(spark, data_dir).publish("orders", "order_items")
    return sales.compute_monthly_revenue(spark)


def adhoc_bound_query(
    spark: SparkSession,
    data_dir: str,
    query: str = REPEAT_BUYER_SPEND_SQL,
    values: SqlParams = REPEAT_BUYER_PARAMS,
) -> DataFrame:
    """Run an ad hoc parameterized SELECT on the tables and views (default: repeat buyer spend)."""
    Shop.in_folder(spark, data_dir).publish()
    return run_query(spark, query, values)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, units, revenue and item prices for categories above a revenue threshold."""
    return sales.category_summary(Shop.in_folder(spark, data_dir))


def category_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and approximate distinct order and buyer counts per category and month."""
    return sales.compute_category_metrics(Shop.in_folder(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per calendar month, with a running total and seven-month moving average."""
    return sales.monthly_trend(Shop.in_folder(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap-filled monthly trend for each product with sales."""
    return sales.compute_product_monthly_trend(Shop.in_folder(spark, data_dir))


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per calendar day, with a seven-day moving average."""
    return sales.daily_moving_average(Shop.in_folder(spark, data_dir))


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's completed orders in sequence, with running totals and lag/lead values."""
    return customers.purchase_sequence(Shop.in_folder(spark, data_dir))


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose revenue exceeds the average revenue per buyer."""
    return customers.above_average_customers(Shop.in_folder(spark, data_dir))


def top_customers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by revenue, with their ranks."""
    return customers.top_customers_ranked(Shop.in_folder(spark, data_dir))


def customer_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's rank and dense rank by revenue."""
    return customers.rank_customers_by_revenue(Shop.in_folder(spark, data_dir))


def customer_revenue_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent revenue per buyer."""
    return customers.compute_revenue_since(Shop.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(Shop.in_folder(spark, data_dir))


def retail_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row, key and foreign key constraint violations in each stored table."""
    return integrity.audit(Shop.in_folder(spark, data_dir))


def retail_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all business reports and return the row count and total revenue of each."""
    namespace = catalog.create_scratch_namespace(spark)
    for table in RETAIL_TABLES:
        path = datasets.get_table_path(data_dir, f"shop_{table.name}")
        catalog.register_external_table(spark, namespace, table, path)
    return reporting.refresh_reports(spark, namespace, scratch.create_temp_dir(spark))


def retail_layout_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite orders and items for fast filters and joins; return totals by status and month."""
    shop = layout.rewrite_layout(
        Shop.in_folder(spark, data_dir), catalog.create_scratch_namespace(spark)
    )
    return sales.compute_status_totals(shop)


def orders_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete cancelled orders and their items from a copy; return the remaining orders."""
    shop = Shop.in_folder(spark, data_dir)
    output_dir = scratch.create_temp_dir(spark)
    delete_result = maintenance.delete_orders(
        shop, F.col("status") == CANCELLED, output_dir
    )
    return sales.join_orders_with_totals(delete_result.remaining).select(
        "order_id", "status", "item_rows", "amount"
    )


def orders_bound_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old orders with one parameterized INSERT per status; return row counts per run."""
    Shop.in_folder(spark, data_dir).publish("orders")
    archive_table = maintenance.create_archive(
        spark, catalog.create_scratch_namespace(spark)
    )
    runs = []
    for run_no, status in enumerate(ARCHIVED_STATUSES, start=1):
        affected_rows = maintenance.archive_orders(
            spark, archive_table, status, REPORTING_START
        )
        runs.append((run_no, status, affected_rows, spark.table(archive_table).count()))
    schema = "run_no int, status string, affected_rows bigint, table_rows bigint"
    return create_local_dataframe(spark, runs, schema)


def _read_published_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    Shop.in_folder(spark, data_dir).publish(view)
    return spark.table(view)
