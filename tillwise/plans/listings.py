"""Row-level order listings and joins to customers and products."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import skew_safe_full_join, skew_safe_left_join
from tillwise.operators.ordering import paginate, add_surrogate_key
from tillwise.plans.sales import REPORTING_START, filter_completed_orders
from tillwise.plans.shop import Shop


def get_recent_orders(
    shop: Shop, since: date = REPORTING_START, limit: int = 10, offset: int = 0
) -> DataFrame:
    """Return one page of completed orders on or after ``since``, newest first."""
    return paginate(
        _get_completed_orders_since(shop, since),
        _newest_first_sort_keys(),
        limit,
        offset,
    )


def paginate_recent_orders(
    shop: Shop, since: date = REPORTING_START, page_size: int = 10
) -> DataFrame:
    """Return all pages of :func:`get_recent_orders`, with ``sort_position`` and ``page_no``."""
    numbered_df = add_surrogate_key(
        _get_completed_orders_since(shop, since),
        _newest_first_sort_keys(),
        "sort_position",
    )
    return numbered_df.withColumn(
        "page_no", F.expr(f"(sort_position - 1) DIV {page_size:d} + 1")
    )


def join_orders_with_email(shop: Shop) -> DataFrame:
    """Inner join orders to customers to add the customer's email."""
    joined_df = shop["customers"].join(shop["orders"], "customer_id")
    return joined_df.select("customer_id", "email", "order_id", "order_date")


def join_customers_with_orders(shop: Shop) -> DataFrame:
    """Left join customers to orders. Customers with no orders appear once."""
    joined_df = skew_safe_left_join(shop["customers"], shop["orders"], "customer_id")
    return joined_df.select("customer_id", "email", "order_id")


def join_products_with_orders(shop: Shop) -> DataFrame:
    """Left join products to order items. Products that were never ordered appear once."""
    products = shop["products"].select("product_id", "product_name")
    return skew_safe_left_join(
        products, shop["order_items"].select("product_id", "order_id"), "product_id"
    )


def reconcile_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join incoming orders to known customers, labelling each row with its source ``side``."""
    side = (
        F.when(~F.col("has_child"), "customer_only")
        .when(F.col("customer_id").isNull(), "order_only")
        .otherwise("both")
    )
    joined_df = skew_safe_full_join(
        customers.select("customer_id"), orders, "customer_id"
    )
    return joined_df.select("customer_id", "order_id", side.alias("side"))


def _get_completed_orders_since(shop: Shop, since: date) -> DataFrame:
    return filter_completed_orders(shop["orders"]).filter(F.col("order_date") >= since)


def _newest_first_sort_keys() -> list[Column]:
    return [F.desc("order_date"), F.desc("order_id")]
