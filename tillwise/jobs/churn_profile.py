"""Profile the cleaned subscriber table: column statistics, distributions and correlations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import distributions, frequencies, profiling
from tillwise.operators.columns import numeric_columns, text_columns
from tillwise.operators.correlation import correlation_matrix
from tillwise.plans.subscribers import LABEL_TEXT_COLUMN, ColumnRoles
from tillwise.sources.delimited import read_preferred
from tillwise.sources.parquet import write_results


def profile_subscribers(
    spark: SparkSession, cleaned_base_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Profile the table stored at ``<cleaned_base_path>.parquet`` or ``.csv``.

    Overwrites ``<output_dir>/<name>`` with each result and returns the results keyed by name.
    A result is skipped if the table lacks the columns it requires.
    """
    cleaned_df, _ = read_preferred(spark, cleaned_base_path)
    roles = ColumnRoles.of(cleaned_df)
    df = cleaned_df.drop(*roles.keys)
    results = {
        "overview": partial(profiling.table_info, df),
        "numeric_columns": partial(profiling.describe_numeric, df, numeric_columns(df)),
        "text_columns": partial(profiling.describe_text, df, text_columns(df)),
        "correlations": partial(correlation_matrix, df, numeric_columns(df)),
    }
    if histogram_columns := [name for name in (roles.tenure, roles.monthly) if name]:
        results["histograms"] = partial(distributions.histogram, df, histogram_columns)
    if roles.contract and roles.churn_like:
        results["contract_counts"] = partial(
            frequencies.value_counts,
            df,
            roles.contract,
            LABEL_TEXT_COLUMN,
            drop_nulls=True,
        )
    return write_results(spark, output_dir, results)
