"""Parsing and validation of flat invoice exports into typed invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import DEFAULT_TIMESTAMP_FORMATS, coerce_timestamp
from tillwise.functions.numbers import extract_number_text
from tillwise.functions.text import strip
from tillwise.operators.columns import with_pushdown_barrier
from tillwise.schemas import CANCELLED, COMPLETED, PRICE_TYPE

# Invoice number prefix that marks a cancellation (case-sensitive).
CANCELLATION_PREFIX = "C"
# Sum quantities as decimals, because floating-point sums depend on row order.
EXACT_QUANTITY_TYPE = "decimal(27,18)"

# Rules in reporting order, as (rejection reason, raw field, condition the parsed values must
# satisfy). Numbers with a magnitude of 1e9 or more are treated as scanning errors.
_VALIDATION_RULES = (
    ("missing_invoice", "invoice", "order_id != ''"),
    ("missing_stock_code", "stock_code", "product_id != ''"),
    ("bad_date", "invoice_date", "invoiced_at IS NOT NULL"),
    ("bad_quantity", "quantity", "abs(quantity_number) < 1e9"),
    ("bad_price", "price", "abs(price_number) < 1e9"),
    ("zero_quantity", "quantity", "quantity_number != 0"),
    ("bad_customer", "customer_id", "abs(customer_number) < 1e9"),
)


def clean_lines(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the valid lines with typed columns. Requires no shuffle and supports streaming.

    Returned items are kept with a positive quantity; only the invoice number prefix marks a
    cancellation. Negative prices pass through and are left for table constraints to reject.
    ``date_formats`` are tried in order as fallbacks for dates the default formats cannot parse.
    """
    is_valid = " AND ".join(condition for _, _, condition in _VALIDATION_RULES)
    return (
        _parse_raw_lines(raw_df, date_formats)
        .filter(is_valid)
        .select(_build_typed_columns())
    )


def validate_lines(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return all lines, typed where possible, with a rejection ``reason`` that is null for valid lines."""
    reason = _get_first_validation_error()["reason"].alias("reason")
    return _parse_raw_lines(raw_df, date_formats).select(
        *_build_typed_columns(), reason
    )


def get_rejected_lines(
    raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the lines that :func:`clean_lines` drops, with the ``reason`` and offending ``raw_value``."""
    validated_df = _parse_raw_lines(raw_df, date_formats).withColumn(
        "failure", _get_first_validation_error()
    )
    return validated_df.filter("failure IS NOT NULL").select(
        *raw_df.columns, "failure.*"
    )


def derive_order_status() -> Column:
    """Derive the order status from the ``order_id`` prefix."""
    is_cancellation = F.col("order_id").startswith(CANCELLATION_PREFIX)
    return F.when(is_cancellation, CANCELLED).otherwise(COMPLETED)


def _build_typed_columns() -> list[Column | str]:
    return [
        "line_no",
        "order_id",
        "product_id",
        "description",
        F.abs("quantity_number").alias("quantity"),
        "invoiced_at",
        _round_price_to_cents().alias("unit_price"),
        F.expr(
            "CAST(try_cast(rint(customer_number) AS bigint) AS string) AS customer_id"
        ),
        "country",
        derive_order_status().alias("status"),
    ]


def _get_first_validation_error() -> Column:
    """Return the ``reason`` and ``raw_value`` for the first validation rule that a line fails."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN struct('{reason}' AS reason, {field} AS raw_value)"
        for reason, field, condition in _VALIDATION_RULES
    )
    return F.expr(f"CASE {when_clauses} END")


def _parse_raw_lines(raw_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    return with_pushdown_barrier(
        raw_df.withColumn("price_text", extract_number_text("price")),
        {
            "order_id": strip("invoice"),
            "product_id": strip("stock_code"),
            "invoiced_at": coerce_timestamp(
                "invoice_date", (*DEFAULT_TIMESTAMP_FORMATS, *date_formats)
            ),
            "quantity_number": extract_number_text("quantity").cast("double"),
            "price_number": F.col("price_text").cast("double"),
            "customer_number": extract_number_text("customer_id").cast("double"),
        },
    )


def _round_price_to_cents() -> Column:
    """Round the price from its string form, because 1.005 as a double falls just below the midpoint."""
    # Guard against passing extreme exponents, such as 0e99, to the decimal parser.
    is_in_range = "abs(price_number) >= 0.001 AND abs(price_number) < 1e9"
    return F.expr(f"CAST(IF({is_in_range}, price_text, '0') AS {PRICE_TYPE})")
