"""End-to-end churn analysis: chart tables, model training, holdout evaluation and a summary."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.churn_model import Holdout, train_with_holdout
from tillwise.ml import evaluation
from tillwise.ml.split import TEST, TRAIN
from tillwise.operators import distributions, frequencies
from tillwise.operators.columns import union_all
from tillwise.operators.correlation import correlation_matrix
from tillwise.plans.subscribers import (
    LABEL_COLUMN,
    LABEL_TEXT_COLUMN,
    ColumnRoles,
    get_numeric_data_columns,
)
from tillwise.session import run_concurrently
from tillwise.sources import files
from tillwise.sources.delimited import read_preferred
from tillwise.sources.parquet import write_parquet, write_results


def analyse_churn(spark: SparkSession, base_path: str, output: str) -> DataFrame:
    """Return the :func:`analyse_table` summary for ``<base_path>.parquet`` (fallback: ``.csv``)."""
    clean, _ = read_preferred(spark, base_path)
    _, summary_df = analyse_table(clean, output)
    return summary_df


def analyse_table(clean: DataFrame, output: str) -> tuple[Holdout, DataFrame]:
    """Analyse cleaned subscribers and return the holdout result and summary metrics.

    Writes one table per chart, plus ``model``, ``predictions``, ``roc_curve`` and ``headline``
    (the summary), under ``output``. Existing outputs are overwritten.
    """
    spark = clean.sparkSession
    holdout, _ = run_concurrently(
        spark,
        [
            partial(train_with_holdout, clean, files.join(output, "model")),
            partial(write_results, spark, output, _get_chart_builders(clean)),
        ],
    )
    predictions = write_parquet(holdout.predictions, files.join(output, "predictions"))
    builders = {
        "roc_curve": partial(
            evaluation.roc_curve, predictions, ["probability"], LABEL_COLUMN
        ),
        "headline": partial(_build_summary, clean, holdout, predictions),
    }
    return holdout, write_results(spark, output, builders)["headline"]


def _get_chart_builders(clean: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each chart table whose required columns are present."""
    roles = ColumnRoles.of(clean)
    correlation_columns = [
        name for name in get_numeric_data_columns(clean) if name != roles.head_count
    ]
    builders = {
        "correlations": partial(correlation_matrix, clean, correlation_columns),
        "label_counts": partial(frequencies.value_counts, clean, LABEL_TEXT_COLUMN),
    }
    if roles.monthly:
        build_density = partial(
            distributions.density_by_group, clean, roles.monthly, LABEL_TEXT_COLUMN
        )
        builders["charge_density"] = build_density
    if roles.tenure:
        builders["tenure_histogram"] = partial(
            distributions.histogram, clean, [roles.tenure]
        )
    if roles.contract:
        build_rates = partial(
            frequencies.rate_by_group, clean, roles.contract, LABEL_COLUMN
        )
        builders["rate_by_contract"] = build_rates
    return builders


def _build_summary(
    clean: DataFrame, holdout: Holdout, predictions: DataFrame
) -> DataFrame:
    """Return one row of counts and holdout metrics. Metrics are null if no model was fitted."""
    metrics_df = evaluation.classification_metrics(
        predictions, LABEL_COLUMN, F.col("prediction") == 1
    )
    combined_df = union_all(
        [
            frequencies.overall_rate(clean, LABEL_COLUMN).selectExpr(
                "total_rows", "rate AS churn_rate"
            ),
            holdout.rows.agg(
                F.count_if(F.col("split") == TRAIN).alias("train_rows"),
                F.count_if(F.col("split") == TEST).alias("test_rows"),
            ),
            metrics_df.filter(F.lit(holdout.model.is_fitted)),
            evaluation.roc_auc(predictions, ["probability"], LABEL_COLUMN).select(
                "roc_auc"
            ),
        ]
    )
    # Each input row populates only its own columns, so max() collapses them into one row.
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
