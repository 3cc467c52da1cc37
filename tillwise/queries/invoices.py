"""Queries on the raw invoice export."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.jobs.reload import quarantine
from tillwise.plans import customers, invoices, normalize
from tillwise.plans.shop import Shop
from tillwise.sources import datasets


def invoice_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid invoice lines with typed columns and cancellations flagged."""
    return invoices.clean_lines(_read_raw_lines(spark, data_dir))


def invoice_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by the load and return the reason for each."""
    rejected_df = quarantine(
        _read_raw_lines(spark, data_dir), scratch.create_temp_path(spark, "quarantine")
    )
    return rejected_df.select("line_no", "reason", "raw_value")


def invoice_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the customers table from the export."""
    return normalize.derive_customers(invoice_lines_clean(spark, data_dir))


def invoice_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the products table from the export."""
    return normalize.derive_products(invoice_lines_clean(spark, data_dir))


def invoice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the orders table from the export."""
    return normalize.derive_orders(invoice_lines_clean(spark, data_dir))


def invoice_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the order items table from the export, assigning consecutive IDs."""
    return normalize.derive_order_items(invoice_lines_clean(spark, data_dir))


def export_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue trend directly from the export."""
    return normalize.monthly_trend(invoice_lines_clean(spark, data_dir))


def export_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention directly from the export."""
    return customers.cohort_retention(Shop.of(orders=invoice_orders(spark, data_dir)))


def export_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how merging duplicate lines at their first price changes the export's amounts."""
    return normalize.revenue_reconciliation(invoice_lines_clean(spark, data_dir))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.repartition_if_needed(
        datasets.read_table(spark, data_dir, "invoice_lines"), "line_no"
    )
