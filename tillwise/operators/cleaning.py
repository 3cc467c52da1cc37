"""Cleaning for manually maintained tables: deduplication, casting, imputation and label parsing."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column, quoted
from tillwise.functions.numbers import coerce_number, finite_or_null, round_half_even
from tillwise.functions.text import map_values, strip
from tillwise.operators.columns import numeric_columns, text_columns

# Placeholder level for null strings in model features.
MISSING_LEVEL = "NA"
# Supported string encodings of a binary label.
BINARY_DIGIT_LABELS = {"0": 0, "1": 1, "0.0": 0, "1.0": 1}
YES_NO_LABELS = {"No": 0, "Yes": 1}


def deduplicate_with_counts(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``order_col`` and counting occurrences in ``_copies``.

    Partial aggregation merges duplicates before the shuffle, so repeated rows do not cause skew.
    """
    group_cols = [quoted(name) for name in df.columns if name != order_col]
    min_order = F.min(column(order_col)).alias(order_col)
    deduplicated_df = df.groupBy(*group_cols).agg(
        min_order, F.count("*").alias("_copies")
    )
    return deduplicated_df.select(*map(quoted, df.columns), "_copies")


def drop_duplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the row with its lowest value."""
    return deduplicate_with_counts(df, order_col).drop("_copies")


def coerce_numbers(df: DataFrame, text_cols: Collection[str]) -> DataFrame:
    """Parse ``text_cols`` as doubles and replace NaN and infinity with null in float columns."""
    coerced_cols = {}
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            coerced_cols[name] = finite_or_null(name)
        elif name in text_cols:
            coerced_cols[name] = coerce_number(column(name).cast("string"))
    return df.withColumns(coerced_cols)


def impute_product(df: DataFrame, target: str, rate: str, periods: str) -> DataFrame:
    """Impute a null ``target`` as ``rate`` times ``periods``, rounded to two decimal places."""
    estimate = finite_or_null(round_half_even(column(rate) * column(periods), 2))
    return df.withColumn(target, F.coalesce(column(target), estimate))


def fill_nulls(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Fill nulls in ``columns`` with 0 for numeric types and ``MISSING_LEVEL`` for strings."""
    defaults = dict.fromkeys(numeric_columns(df), 0)
    defaults |= dict.fromkeys(text_columns(df), MISSING_LEVEL)
    return df.fillna({quoted(name): defaults[name] for name in columns})


def normalize_label(df: DataFrame, label: str) -> tuple[Column, Column]:
    """Return the label as text and as 0/1, inferring its encoding from the whole column."""
    if label in numeric_columns(df):
        return parse_numeric_label(column(label))
    text = strip(column(label).cast("string"))
    all_binary_digits = ~df.filter(~is_binary_digit(text)).exists()
    return parse_text_label(text, all_binary_digits)


def is_binary_digit(text: Column) -> Column:
    """Check whether a trimmed label is one of ``BINARY_DIGIT_LABELS``."""
    return text.isin(*BINARY_DIGIT_LABELS)


def parse_numeric_label(number: Column) -> tuple[Column, Column]:
    """Truncate a numeric label to an integer and return it as both a string and an int."""
    binary = number.try_cast("int")
    return binary.cast("string"), binary


def parse_text_label(text: Column, all_binary_digits: Column) -> tuple[Column, Column]:
    """Parse trimmed labels as 0/1 digits if ``all_binary_digits`` is true, otherwise as Yes/No.

    In Yes/No mode, any other value, including a digit, keeps its text and gets a null binary value.
    """
    binary_to_text = {
        label_text: binary for label_text, binary in YES_NO_LABELS.items()
    }
    digit_to_text = {
        digit: binary_to_text[binary] for digit, binary in BINARY_DIGIT_LABELS.items()
    }
    label_text = F.when(all_binary_digits, map_values(text, digit_to_text)).otherwise(
        text
    )
    return label_text, map_values(label_text, YES_NO_LABELS)
