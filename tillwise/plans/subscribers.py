"""Cleaning and column role detection for the wide subscriber table.

Header spelling varies between sheets, so columns are matched by name, ignoring case, spaces and
underscores. A step is skipped if any column it requires is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.operators import cleaning
from tillwise.operators.columns import (
    find_columns_containing,
    find_column,
    numeric_columns,
    strip_headers,
    text_columns,
)

ROW_KEY = "row_no"
LABEL_TEXT_COLUMN = "churn"
LABEL_COLUMN = "churn_binary"

# Normalized headers (lowercase, no spaces) of the columns with a special role.
ID_HEADERS = ("customerid",)
TENURE_HEADERS = ("tenure", "tenuremonths")
MONTHLY_HEADERS = ("monthlycharges",)
TOTAL_HEADERS = ("totalcharges",)
# The first header containing this keyword is the label. Later matches are target leakage.
LABEL_KEYWORD = "churn"


@dataclass(frozen=True)
class ColumnRoles:
    """Maps each special role to the matching column names in a table, where present."""

    keys: tuple[str, ...]
    customer_id: str | None
    head_count: str | None
    tenure: str | None
    monthly: str | None
    total: str | None
    contract: str | None
    churn_like: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> ColumnRoles:
        row_keys = (ROW_KEY, "workbook_id", "sheet_row")
        return cls(
            keys=tuple(name for name in row_keys if name in df.columns),
            customer_id=find_column(df, *ID_HEADERS),
            head_count=find_column(df, "count", "headcount"),
            tenure=find_column(df, *TENURE_HEADERS),
            monthly=find_column(df, *MONTHLY_HEADERS),
            total=find_column(df, *TOTAL_HEADERS),
            contract=find_column(df, "contract"),
            churn_like=tuple(find_columns_containing(df, LABEL_KEYWORD)),
        )

    @property
    def identifiers(self) -> tuple[str, ...]:
        return (*self.keys, self.customer_id) if self.customer_id else self.keys


def clean_subscribers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows, parse numbers, impute missing totals and normalize the label.

    Deduplication compares the raw values, before any cleaning, and keeps the first occurrence.
    """
    raw_df = strip_headers(raw_df)
    return clean_charges(cleaning.drop_duplicate_rows(raw_df, ROW_KEY)).withColumns(
        _build_label_columns(raw_df)
    )


def clean_values(raw_df: DataFrame) -> DataFrame:
    """Clean values like :func:`clean_subscribers`, but skip deduplication to avoid a shuffle.

    Use this only when duplicates cannot affect the result.
    """
    raw_df = strip_headers(raw_df)
    return clean_charges(raw_df).withColumns(_build_label_columns(raw_df))


def preview_subscribers(raw_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of :func:`clean_subscribers`."""
    return clean_subscribers(raw_df).orderBy(ROW_KEY).limit(n)


def clean_charges(df: DataFrame) -> DataFrame:
    """Parse tenure and charges, and impute missing totals. Supports streaming DataFrames."""
    roles = ColumnRoles.of(df)
    return _impute_total_charges(_parse_numbers(df, roles), roles)


def compute_cleaning_metrics(raw_df: DataFrame) -> DataFrame:
    """Count, in one row, what :func:`clean_subscribers` drops, imputes and leaves unresolved."""
    raw_df = strip_headers(raw_df)
    roles = ColumnRoles.of(raw_df)
    total_charges = column(roles.total)
    parsed_df = _parse_numbers(cleaning.deduplicate_with_counts(raw_df, ROW_KEY), roles)
    imputed_df = _impute_total_charges(
        parsed_df.withColumn("_no_total", total_charges.isNull()), roles
    )
    counts_by_id_df = (
        imputed_df.withColumns(_build_label_columns(raw_df))
        .groupBy(column(roles.customer_id).alias("id"))
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.expr("sum(_copies - 1) AS repeated_rows"),
            F.count("*").alias("clean_rows"),
            F.count_if(column(roles.tenure).isNull()).alias("missing_tenures"),
            F.count_if(F.col("_no_total") & total_charges.isNotNull()).alias(
                "imputed_totals"
            ),
            F.count_if(total_charges.isNull()).alias("missing_totals"),
            F.count_if(F.col(LABEL_COLUMN).isNull()).alias("unlabelled_rows"),
        )
    )
    return counts_by_id_df.selectExpr(
        *(
            f"zeroifnull(sum({name})) AS {name}"
            for name in counts_by_id_df.columns
            if name != "id"
        ),
        "count_if(id IS NOT NULL AND clean_rows > 1) AS repeated_ids",
    )


def get_numeric_data_columns(cleaned_df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding row keys."""
    return numeric_columns(cleaned_df, exclude=ColumnRoles.of(cleaned_df).keys)


def get_feature_columns(cleaned_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and string feature columns, excluding identifiers and churn columns."""
    roles = ColumnRoles.of(cleaned_df)
    excluded = (*roles.identifiers, *roles.churn_like)
    return numeric_columns(cleaned_df, excluded), text_columns(cleaned_df, excluded)


def filter_labelled(cleaned_df: DataFrame) -> DataFrame:
    """Return the subscribers with a known churn label."""
    return cleaned_df.filter(F.col(LABEL_COLUMN).isin(0, 1))


def _parse_numbers(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    return cleaning.coerce_numbers(df, (roles.tenure, roles.monthly, roles.total))


def _impute_total_charges(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    required_columns = (roles.total, roles.monthly, roles.tenure)
    return (
        cleaning.impute_product(df, *required_columns) if all(required_columns) else df
    )


def _build_label_columns(raw_df: DataFrame) -> dict[str, Column]:
    candidates = find_columns_containing(raw_df, LABEL_KEYWORD)
    if not candidates:
        return {}
    label_text, label_binary = cleaning.normalize_label(raw_df, candidates[0])
    return {LABEL_TEXT_COLUMN: label_text, LABEL_COLUMN: label_binary}
