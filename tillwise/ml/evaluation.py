"""Exact evaluation metrics for binary classification."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.operators.columns import unpivot_columns, add_placeholder_rows
from tillwise.operators.ordering import (
    group_total,
    lead,
    ordered_window,
    row_number,
    running_total,
)


def classification_metrics(df: DataFrame, label: str, predicted: Column) -> DataFrame:
    """Return one row with the confusion matrix counts, accuracy, precision and recall.

    Rows with a null label or prediction are ignored. A metric with a zero denominator is 0.
    """
    actual = column(label) == 1
    counts = df.agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
    )
    metric_terms = {
        "accuracy": (
            "true_positives + true_negatives",
            "false_positives + false_negatives",
        ),
        "precision": ("true_positives", "false_positives"),
        "recall": ("true_positives", "false_negatives"),
    }
    return counts.withColumns(
        {
            name: F.expr(f"zeroifnull(try_divide({correct}, {correct} + {incorrect}))")
            for name, (correct, incorrect) in metric_terms.items()
        }
    )


def roc_auc(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` for each score column.

    AUC is the probability that a positive scores higher than a negative, with ties counted as half.
    It uses cumulative counts over distinct scores, which avoids both a pairwise join and binning.
    """
    cumulative_counts = ordered_window(
        _class_counts(df, scores, label),
        ["column_name"],
        ["value"],
        negatives_up_to=running_total("negatives"),
    )
    totals = (
        add_placeholder_rows(cumulative_counts, scores)
        .groupBy(F.col("column_name").alias("score_column"))
        .agg(
            F.expr("zeroifnull(sum(positives)) AS positives"),
            F.expr("zeroifnull(sum(negatives)) AS negatives"),
            F.expr("sum(positives * (negatives_up_to - negatives / 2)) AS wins"),
        )
    )
    auc = F.expr("try_divide(wins, double(positives) * negatives)")
    return totals.withColumn("roc_auc", auc).drop("wins")


def roc_curve(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Compute the ROC curve, from (0, 0) to (1, 1), for each score column with both classes.

    Each distinct score is a ``threshold``. An intermediate point is dropped if its incoming and
    outgoing steps are equal, since it does not affect the shape of the curve.
    """
    descending_window = partial(
        ordered_window,
        partition_by=["column_name"],
        order_by=["value"],
        descending=True,
    )
    points = descending_window(
        _class_counts(df, scores, label),
        true_positives=running_total("positives"),
        false_positives=running_total("negatives"),
        all_positives=group_total("positives"),
        all_negatives=group_total("negatives"),
        next_positives=lead("positives"),
        next_negatives=lead("negatives"),
    )
    is_first = F.expr("true_positives = positives AND false_positives = negatives")
    is_redundant = F.expr(
        "next_positives <=> positives AND next_negatives <=> negatives"
    )
    vertices = points.filter("all_positives > 0 AND all_negatives > 0").filter(
        is_first | ~is_redundant
    )
    numbered_df = descending_window(vertices, position=row_number())
    # The first vertex also emits the origin as point 0.
    point_numbers = F.expr("IF(position = 1, array(0L, 1L), array(position))")
    return (
        numbered_df.withColumn("point_no", F.explode(point_numbers))
        .withColumns(
            {
                "threshold": F.expr("IF(point_no > 0, value, NULL)"),
                "true_positives": F.expr("IF(point_no > 0, true_positives, 0)"),
                "false_positives": F.expr("IF(point_no > 0, false_positives, 0)"),
            }
        )
        .selectExpr(
            "column_name AS score_column",
            "point_no",
            "threshold",
            "true_positives",
            "false_positives",
            "true_positives / all_positives AS tpr",
            "false_positives / all_negatives AS fpr",
        )
    )


def _class_counts(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    labelled_df = df.withColumn("_is_positive", column(label) == 1).filter(
        "_is_positive IS NOT NULL"
    )
    return (
        unpivot_columns(labelled_df, scores, "double", keep=["_is_positive"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(_is_positive) AS positives"),
            F.expr("count_if(NOT _is_positive) AS negatives"),
        )
    )
