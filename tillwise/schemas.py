"""Schemas for all tables, and constraints on the four retail tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

PRICE_TYPE = "decimal(12,2)"

COMPLETED = "completed"
CANCELLED = "cancelled"
# All valid order statuses.
ORDER_STATUSES = ("pending", "completed", "cancelled", "refunded")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and constraints of a retail table.

    Every column is required, and the first one is the primary key. ``rules`` maps a column to
    a SQL check constraint. ``references`` maps a foreign key column to its parent table.
    """

    name: str
    columns: Mapping[str, str]
    also_unique: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, TableSpec] = field(default_factory=dict)
    comments: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def unique(self) -> tuple[str, ...]:
        return (self.key, *self.also_unique)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "signup_date": "date",
        "country": "string",
    },
    also_unique=("email",),
)
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": PRICE_TYPE,
    },
    rules={"unit_price": "unit_price >= 0"},
)
ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "status": "string",
    },
    rules={"status": f"status IN {ORDER_STATUSES}"},
    references={"customer_id": CUSTOMERS},
)
ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
    },
    rules={
        "quantity": "quantity BETWEEN 1 AND 2147483647",
        "unit_price": "unit_price >= 0",
    },
    references={"order_id": ORDERS, "product_id": PRODUCTS},
    comments={
        "unit_price": "What the buyer paid per unit. Revenue uses this, not the list price."
    },
)
# In dependency order: parent tables come before the tables that reference them.
RETAIL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

INVOICE_LINES_SCHEMA = """
    line_no bigint, invoice string, stock_code string, description string, quantity string,
    invoice_date string, price string, customer_id string, country string
"""
SUBSCRIBERS_SCHEMA = """
    row_no bigint, customer_id string, head_count int, country string, province string,
    city string, zip_code int, lat_long string, latitude double, longitude double,
    gender string, senior_citizen string, partner string, dependents string,
    tenure_months string, phone_service string, multiple_lines string, internet_service string,
    online_security string, online_backup string, device_protection string, tech_support string,
    streaming_tv string, streaming_movies string, contract string, paperless_billing string,
    payment_method string, monthly_charges double, total_charges string, churn_label string,
    churn_value int, churn_score int, cltv int, churn_reason string
"""
WORKBOOK_FILES_SCHEMA = "workbook_id bigint, file_name string, file_bytes binary"
CONTACT_SUBMISSIONS_SCHEMA = """
    submission_id bigint, submitted_at timestamp_ntz, sender_name string, email string,
    message string
"""
