"""Queries for cleaning and profiling the subscriber table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.operators import distributions, frequencies, profiling
from tillwise.operators.columns import text_columns
from tillwise.operators.correlation import correlation_matrix
from tillwise.plans import subscribers
from tillwise.plans.subscribers import (
    LABEL_COLUMN,
    LABEL_TEXT_COLUMN,
    ROW_KEY,
    get_numeric_data_columns,
)
from tillwise.sources import datasets, delimited
from tillwise.sources.parquet import write_parquet

# Maps the generic operators' output columns to subscriber-specific names.
_OUTPUT_COLUMN_NAMES = {
    "frequency": "subscriber_count",
    "positive_rows": "churned_rows",
    "rate": "churn_rate",
    "rank": "reason_rank",
    "point": "charge",
}


def load_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table without materializing it, for queries that read it only once."""
    return subscribers.clean_subscribers(_read_raw_subscribers(spark, data_dir))


def write_cleaned_subscribers(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned table to ``<base_path>.parquet`` and return the base path."""
    base_path = scratch.create_temp_path(spark, "subscribers")
    write_parquet(load_cleaned_subscribers(spark, data_dir), f"{base_path}.parquet")
    return base_path


def churn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated table, with numbers parsed and the label normalized."""
    return write_parquet(
        load_cleaned_subscribers(spark, data_dir),
        scratch.create_temp_path(spark, "subscribers.parquet"),
    )


def churn_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning metrics: rows dropped, values imputed and issues left unresolved."""
    return subscribers.compute_cleaning_metrics(_read_raw_subscribers(spark, data_dir))


def churn_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the cleaned table."""
    return subscribers.preview_subscribers(_read_raw_subscribers(spark, data_dir), n)


def churn_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV, convert it to Parquet, and cast to the original types."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    base_path = scratch.create_temp_path(spark, "subscribers")
    delimited.write_csv(cleaned_df, f"{base_path}.csv")
    parquet_df = delimited.csv_to_parquet(
        spark, f"{base_path}.csv", f"{base_path}.parquet"
    )
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in cleaned_df.dtypes
    )
    return parquet_df.selectExpr(*cast_exprs)


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's size, column types and non-null counts."""
    stored_df, _ = delimited.read_preferred(
        spark, write_cleaned_subscribers(spark, data_dir)
    )
    return profiling.table_info(stored_df.drop(ROW_KEY))


def churn_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return profiling.describe_numeric(cleaned_df, get_numeric_data_columns(cleaned_df))


def churn_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return profiling.estimate_quartiles(
        cleaned_df, get_numeric_data_columns(cleaned_df)
    )


def churn_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return profiling.describe_text(cleaned_df, text_columns(cleaned_df))


def churn_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct count of each string column."""
    cleaned_df = subscribers.clean_values(_read_raw_subscribers(spark, data_dir))
    return profiling.compute_cardinality(cleaned_df, text_columns(cleaned_df))


def churn_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each string column."""
    cleaned_df = subscribers.clean_values(_read_raw_subscribers(spark, data_dir))
    return profiling.estimate_cardinality(cleaned_df, text_columns(cleaned_df))


def churn_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of each categorical column, with stable codes."""
    cleaned_df = subscribers.clean_values(_read_raw_subscribers(spark, data_dir))
    return profiling.encode_category_levels(
        cleaned_df, text_columns(cleaned_df, exclude=["customer_id"])
    )


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return correlation_matrix(cleaned_df, get_numeric_data_columns(cleaned_df))


def churn_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of tenure and monthly charges."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    histogram_df = distributions.histogram(
        cleaned_df, ["tenure_months", "monthly_charges"]
    )
    return histogram_df.withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def churn_charge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of monthly charges for each churn class."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    density_df = distributions.density_by_group(
        cleaned_df, "monthly_charges", LABEL_TEXT_COLUMN
    )
    return density_df.withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by churn label, including null labels."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return frequencies.value_counts(cleaned_df, LABEL_TEXT_COLUMN).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )


def churn_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by contract and churn label, excluding nulls."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    counts_df = frequencies.value_counts(
        cleaned_df, "contract", LABEL_TEXT_COLUMN, drop_nulls=True
    )
    return counts_df.withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def churn_top_reasons(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently reported churn reasons."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return frequencies.get_top_values(cleaned_df, "churn_reason", k).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )


def churn_overall_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber count and overall churn rate."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return frequencies.overall_rate(cleaned_df, LABEL_COLUMN).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per contract type, in descending order."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    rates_df = frequencies.rate_by_group(cleaned_df, "contract", LABEL_COLUMN)
    return rates_df.drop("positive_rows").withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def churn_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and lift for each level of each categorical feature."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    _, categorical_columns = subscribers.get_feature_columns(cleaned_df)
    return frequencies.compute_rate_by_level(
        cleaned_df, categorical_columns, LABEL_COLUMN
    ).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def _read_raw_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read_table(spark, data_dir, "subscribers")
