"""Test the retail reports against hand-calculated results for seven orders."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from tests.support import assert_same_rows, get_final_plan, rows, run_sql
from tillwise.jobs.reporting import REPORTS, refresh_reports
from tillwise.operators.columns import create_local_dataframe
from tillwise.plans import customers, listings, sales
from tillwise.plans.shop import Shop
from tillwise.queries import retail
from tillwise.queries.definitions import load_definitions
from tillwise.schemas import RETAIL_TABLES
from tillwise.sources import catalog
from tillwise.sources.statements import run_query

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)

# PRODUCTS maps ID to (category, price); ORDERS maps ID to (customer, date, status, quantity by product).
PRODUCTS = {
    "101": ("Accessories", 89),
    "102": ("Accessories", 39),
    "103": ("Displays", 249),
    "104": ("Furniture", 329),
    "105": ("Accessories", 79),
}
ORDERS = {
    "1001": ("1", date(2024, 1, 21), "completed", {"101": 1, "102": 1}),
    "1002": ("2", date(2024, 1, 25), "completed", {"103": 1}),
    "1003": ("1", date(2024, 2, 5), "completed", {"104": 1}),
    "1004": ("3", date(2024, 2, 12), "completed", {"105": 2}),
    "1005": ("4", date(2024, 2, 21), "cancelled", {"101": 1}),
    "1006": ("5", date(2024, 3, 15), "completed", {"103": 1, "102": 2}),
    "1007": ("2", date(2024, 3, 20), "completed", {"104": 1}),
}


@pytest.fixture
def shop(spark):
    line_items = [
        (order_id, *item)
        for order_id, order in ORDERS.items()
        for item in order[3].items()
    ]
    tables = {
        "customers": [
            (customer_id, "", "", f"{customer_id}@shop.test", JAN, "CL")
            for customer_id in "12345"
        ],
        "products": [
            (product_id, "", category, Decimal(1))
            for product_id, (category, _) in PRODUCTS.items()
        ],
        "orders": [(order_id, *order[:3]) for order_id, order in ORDERS.items()],
        "order_items": [
            (i, *item, Decimal(PRODUCTS[item[1]][1]))
            for i, item in enumerate(line_items)
        ],
    }
    return Shop.of(
        **{
            t.name: create_local_dataframe(spark, tables[t.name], t.schema)
            for t in RETAIL_TABLES
        }
    )


def test_recent_orders_are_paginated_newest_first(shop):
    assert rows(listings.get_recent_orders(shop, limit=2), "order_id") == [
        ("1007",),
        ("1006",),
    ]
    second_page = listings.get_recent_orders(
        shop, since=date(2024, 2, 12), limit=2, offset=2
    )
    assert rows(second_page, "order_id") == [("1004",)]


def test_category_summary_min_revenue_is_exclusive(shop):
    expected = [
        ("Furniture", 2, 2, 658, 329, 329, 329),
        ("Displays", 2, 2, 498, 249, 249, 249),
        ("Accessories", 3, 6, 364, 61.5, 39, 89),
    ]
    assert rows(sales.category_summary(shop)) == expected
    assert rows(sales.category_summary(shop, min_revenue=498)) == expected[:1]


def test_purchase_sequence(shop):
    assert_same_rows(
        customers.purchase_sequence(shop).drop("customer_id", "order_date", "revenue"),
        [
            ("1001", 128, 1, None, date(2024, 2, 5)),
            ("1002", 249, 1, None, date(2024, 3, 20)),
            ("1003", 457, 2, 128, None),
            ("1004", 158, 1, None, None),
            ("1006", 327, 1, None, None),
            ("1007", 578, 2, 249, None),
        ],
    )


def test_customer_rankings(spark, shop):
    assert_same_rows(customers.above_average_customers(shop), [("1", 457), ("2", 578)])
    ranked_df = customers.top_customers_ranked(shop, k=3).drop(
        "first_name", "last_name"
    )
    assert rows(ranked_df) == [
        ("2", 578, 2, 1, 1),
        ("1", 457, 2, 2, 2),
        ("5", 327, 1, 3, 3),
    ]
    assert rows(customers.compute_revenue_since(shop, date(2024, 3, 15))) == [
        ("2", 329),
        ("5", 327),
    ]
    shop.publish("customer_revenue")
    assert [
        row.customer_id for row in customers.get_top_customers(spark).collect()
    ] == list("21534")


def test_trends(shop):
    assert rows(sales.monthly_trend(shop)) == [
        (JAN, 377, 377, 377),
        (FEB, 487, 864, 432),
        (MAR, 656, 1520, pytest.approx(506.666667)),
    ]
    averages = [average for _, _, average in rows(sales.daily_moving_average(shop))]
    assert len(averages) == 60
    assert [averages[day] for day in (0, 4, 6, 7, 59)] == pytest.approx(
        [128, 75.4, 53.857143, 35.571429, 93.714286]
    )


def test_cohort_retention(shop):
    assert rows(customers.cohort_retention(shop)) == [
        (JAN, 0, 2, 2, 1),
        (JAN, 1, 1, 2, 0.5),
        (JAN, 2, 1, 2, 0.5),
        (FEB, 0, 1, 1, 1),
        (MAR, 0, 1, 1, 1),
    ]


def test_views_include_customers_without_revenue(shop):
    assert_same_rows(
        shop["monthly_sales"], [(JAN, 377, 2, 3), (FEB, 487, 2, 3), (MAR, 656, 2, 4)]
    )
    assert_same_rows(
        shop["customer_revenue"].select("customer_id", "revenue", "completed_orders"),
        [("1", 457, 2), ("2", 578, 2), ("3", 158, 1), ("4", 0, 0), ("5", 327, 1)],
    )
    assert_same_rows(
        shop["product_performance"].select("product_id", "units_sold", "revenue"),
        [
            ("101", 1, 89),
            ("102", 3, 117),
            ("103", 2, 498),
            ("104", 2, 658),
            ("105", 2, 158),
        ],
    )


def test_bound_parameters_prevent_sql_injection(spark, shop):
    shop.publish("orders", "order_items")
    assert rows(sales.compute_monthly_revenue(spark, "cancelled", FEB)) == [(FEB, 89)]
    # The injection payloads are synthetic test data.
    assert rows(sales.compute_monthly_revenue(spark, "x' OR '1'='1")) == []
    for value in ("x' OR '1'='1", "\\' --", ":value", "${env:HOME}", "{orders}", '"\n'):
        assert rows(run_query(spark, "SELECT :value -- echo", {"value": value})) == [
            (value,)
        ]


def test_run_query_is_read_only(spark, shop):
    shop.publish()
    with pytest.raises(ParseException):
        run_query(spark, "DROP VIEW orders")
    assert rows(run_query(spark, "SELECT count(*) FROM orders;")) == [(7,)]


def test_refresh_publishes_views_and_overwrites_reports(
    spark, shop, namespace, tmp_path
):
    catalog.create_tables(spark, namespace)
    assert {
        count for _, count, _ in rows(refresh_reports(spark, namespace, tmp_path))
    } == {0}
    with catalog.StagedLoad(spark, namespace) as load:
        load.write(lambda name: shop[name])
        load.switch()
    totals = {
        name: total
        for name, _, total in rows(refresh_reports(spark, namespace, tmp_path))
    }
    expected_overrides = {"above_average_customers": 1035, "cohort_retention": None}
    assert totals == dict.fromkeys(REPORTS, 1520) | expected_overrides
    assert spark.newSession().table(f"{namespace}.customer_revenue").count() == 5


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = get_final_plan(retail.customer_revenue_since(spark, sample_data))
    assert (
        "EqualTo(status,completed), GreaterThanOrEqual(order_date,2024-01-01)" in plan
    )
    assert (
        "ReadSchema: struct<order_id:string,quantity:int,unit_price:decimal(12,2)>"
        in plan
    )


def test_approx_order_and_customer_counts_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(load_definitions()["category_orders_exact"], data_dir)
    estimated = sorted(rows(retail.category_orders_approx(spark, data_dir)))
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)
