"""Strict numeric parsing and report rounding rules."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.functions.text import strip_if_matches

MONEY_TYPE = "decimal(38,2)"

# ASCII decimal notation. A plain cast would also accept "12d", "0x1p3", "NaN" and "Infinity".
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def extract_number_text(text: Column | str) -> Column:
    """Return the trimmed string if ``text`` is numeric, otherwise null."""
    return strip_if_matches(text, NUMBER_PATTERN)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    not_nan = F.nanvl(column(number), F.lit(None))
    return F.nullif(F.nullif(not_nan, F.lit(math.inf)), F.lit(-math.inf))


def coerce_number(text: Column | str) -> Column:
    """Parse ``text`` as a double, returning null if it is not a finite number."""
    return finite_or_null(extract_number_text(text).cast("double"))


def format_number(number: Column) -> Column:
    """Format a double as a spreadsheet would, omitting the decimal part for integers."""
    int_value = number.try_cast("bigint")
    return F.when(int_value == number, int_value.cast("string")).otherwise(
        number.cast("string")
    )


def round_half_even(number: Column, scale: int) -> Column:
    """Round a double half to even, matching NumPy. ``bround`` differs on values like 1.015."""
    return F.rint(number * 10**scale) / 10**scale


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two counts and round half up, using decimals so that ties like 57/800 are exact."""
    ratio = column(numerator).cast("decimal(19,0)") / column(denominator).cast(
        "decimal(19,0)"
    )
    return ratio.cast(f"decimal({scale + 1},{scale})")


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used by all reports."""
    return column(amount).cast(MONEY_TYPE)
