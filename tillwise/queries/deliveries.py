"""Data quality checks for staged retail files and contact form submissions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import contacts, integrity, listings
from tillwise.plans.shop import Shop
from tillwise.sources import datasets


def staged_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the staged files."""
    return integrity.missing_values(_load_staged_tables(spark, data_dir))


def staged_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged prices, quantities and statuses that violate a validation rule."""
    return integrity.broken_rules(_load_staged_tables(spark, data_dir))


def staged_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and emails that would be duplicated if the staged files were loaded."""
    return integrity.repeated_keys(
        _load_staged_tables(spark, data_dir), Shop.in_folder(spark, data_dir)
    )


def staged_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders and items whose foreign keys match no staged or stored row."""
    return integrity.missing_parents(
        _load_staged_tables(spark, data_dir), Shop.in_folder(spark, data_dir)
    )


def customer_orders_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged orders with stored customers, keeping unmatched rows from both sides."""
    customers_df = Shop.in_folder(spark, data_dir)["customers"]
    return listings.reconcile_orders(
        customers_df, _load_staged_tables(spark, data_dir)["orders"]
    )


def contact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact form submission with all of its validation errors."""
    submissions_df = datasets.read_table(spark, data_dir, "contact_submissions")
    return contacts.validate_contacts(submissions_df).drop("submitted_at")


def _load_staged_tables(spark: SparkSession, data_dir: str) -> Shop:
    return Shop.in_folder(spark, data_dir, prefix="staged_")
