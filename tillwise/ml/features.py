"""Feature engineering: numeric columns are used directly and text columns are one-hot encoded.

Numeric nulls are filled with 0, and text nulls become a separate level. The first level of each
text column, in code point order, is the baseline and is dropped from the encoding.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.functions.names import column, quoted
from tillwise.operators.cleaning import fill_nulls
from tillwise.operators.columns import unpivot_columns, union_all
from tillwise.operators.ordering import add_surrogate_key

MAX_LEVELS = 1_000_000
# Maximum in-memory size of the training data per task.
MAX_TASK_BYTES = 64 * 2**20

# In-memory size of a training row, excluding its features.
_ROW_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class Feature:
    """A numeric column or, if ``level`` is set, an indicator for that level of a text column."""

    column_name: str
    level: str | None = None

    @property
    def name(self) -> str:
        return (
            self.column_name
            if self.level is None
            else f"{self.column_name}_{self.level}"
        )


class FeatureStats(NamedTuple):
    """A feature's mean and population standard deviation."""

    mean: float
    deviation: float


def fit_features(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    is_training: Column,
    max_levels: int = MAX_LEVELS,
) -> dict[Feature, FeatureStats]:
    """Return the model's features, numeric ones first, with their training set statistics.

    Levels are collected from all rows, so a level absent from training is a constant feature.
    Model weights are sent to every task, so exceeding ``max_levels`` raises instead of truncating.
    """
    cell_exprs = [
        _build_cell_expr(i, "CAST(NULL AS string)", quoted(name))
        for i, name in enumerate(numeric)
    ]
    cell_exprs += [
        _build_cell_expr(i, quoted(name), "0")
        for i, name in enumerate(text, start=len(numeric))
    ]
    if not cell_exprs:
        return {}
    filled_df = fill_nulls(df, [*numeric, *text]).withColumn(
        "_is_training", is_training
    )
    stats_rows = (
        filled_df.selectExpr("_is_training", f"inline(array({', '.join(cell_exprs)}))")
        .withColumn("value", F.when(F.col("_is_training"), F.col("value")))
        .groupBy("place", "level")
        .agg(F.count("value").alias("rows"), *_mean_and_stddev_exprs())
        .orderBy("place", "level")
        .take(len(numeric) + max_levels + 1)
    )
    if len(stats_rows) > len(numeric) + max_levels:
        raise ValueError(
            f"Over {max_levels:,} levels; leave id-like and free-text columns out"
        )

    feature_stats = dict.fromkeys(map(Feature, numeric), FeatureStats(0.0, 0.0))
    for column_index, column_rows in groupby(stats_rows, key=lambda row: row.place):
        name, (first, *rest) = [*numeric, *text][column_index], column_rows
        if first.level is None:
            feature_stats[Feature(name)] = FeatureStats(
                first.mean or 0.0, first.deviation
            )
        train_count = first.rows + sum(row.rows for row in rest) or 1
        for row in rest:
            fraction = row.rows / train_count
            feature_stats[Feature(name, row.level)] = FeatureStats(
                fraction, math.sqrt(fraction * (1 - fraction))
            )
    return feature_stats


def drop_constant_features(
    feature_stats: Mapping[Feature, FeatureStats],
) -> dict[Feature, FeatureStats]:
    """Return the features with non-zero variance in the training set."""
    return {
        feature: stats
        for feature, stats in feature_stats.items()
        if stats.deviation > 0
    }


def build_feature_matrix(
    df: DataFrame, key: str, numeric: Sequence[str], text: Sequence[str]
) -> DataFrame:
    """Return non-zero matrix entries: ``key``, ``feature_index``, ``feature``, ``feature_value``.

    Features are indexed as in :func:`fit_features`, but there is no limit on the number of levels.
    """
    filled_df = scratch.materialize(
        fill_nulls(df.select(*map(quoted, [key, *numeric, *text])), text)
    )
    sort_keys = [
        F.array_position(F.lit(list(text)), F.col("column_name")),
        F.col("value"),
    ]
    # Materialize the levels so Spark knows their size when deciding whether to broadcast them.
    levels_df = scratch.materialize(
        add_surrogate_key(_encoded_levels(filled_df, text), sort_keys, "position")
    )
    numeric_df = (
        unpivot_columns(filled_df, numeric, "double", keep=[key])
        .filter("value != 0")
        .select(
            column(key),
            F.array_position(F.lit(list(numeric)), F.col("column_name")).alias(
                "position"
            ),
            F.col("column_name").alias("feature"),
            F.col("value").alias("feature_value"),
        )
    )
    one_hot_df = (
        unpivot_columns(filled_df, text, "string", keep=[key])
        .join(levels_df, ["column_name", "value"])
        .selectExpr(
            quoted(key),
            f"position + {len(numeric)} AS position",
            "concat(column_name, '_', value) AS feature",
            "1D AS feature_value",
        )
    )
    return union_all([numeric_df, one_hot_df]).selectExpr(
        quoted(key),
        "CAST(position - 1 AS int) AS feature_index",
        "feature",
        "feature_value",
    )


def build_training_set(
    df: DataFrame,
    feature_stats: Mapping[Feature, FeatureStats],
    label: str,
    dense_row_bytes: int = 0,
) -> tuple[DataFrame, int, int]:
    """Return evenly partitioned MLlib training data and its negative and positive row counts.

    Partitions are sized by in-memory row size, which can be many times the shuffle size. For an
    estimator that densifies its input, pass the size of one row as ``dense_row_bytes``.

    MLlib caches the vectors itself. Checkpointing truncates the lineage, so the upstream plan is
    neither serialized on every iteration nor recomputed after an executor is lost.
    """
    target = column(label).cast("double")
    negatives, positives = df.agg(*(F.count_if(target == y) for y in (0, 1))).first()
    # A sparse vector holds at most one index and one double for each source column.
    sparse_row_bytes = 12 * len({feature.column_name for feature in feature_stats})
    row_bytes = _ROW_OVERHEAD_BYTES + max(sparse_row_bytes, dense_row_bytes)
    labelled_df = assemble_features(df, feature_stats, target.alias("label"))
    vectors_df = scratch.checkpoint(
        _repartition_by_size(labelled_df, (negatives + positives) * row_bytes)
    )
    return vectors_df, negatives, positives


def assemble_features(
    df: DataFrame, feature_stats: Mapping[Feature, FeatureStats], keep: Column
) -> DataFrame:
    """Return the ``keep`` column and a sparse ``features`` vector for each row.

    Every feature is divided by its standard deviation, and numeric features are also mean-centred.
    Numeric features must come first in ``feature_stats``, as returned by :func:`fit_features`.
    """
    numeric = [f.column_name for f in feature_stats if f.level is None]
    one_hot_features = [f for f in feature_stats if f.level is not None]
    text = list(dict.fromkeys(f.column_name for f in one_hot_features))
    scaled_cols = {}
    for index, name in enumerate(numeric):
        mean, stddev = feature_stats[Feature(name)]
        scaled_cols[f"number{index}"] = (column(name) - mean) / stddev
    tokens = ", ".join(f"concat('{i}=', {quoted(name)})" for i, name in enumerate(text))
    prepared_df = fill_nulls(df, [*numeric, *text]).select(
        keep,
        F.expr(f"array({tokens}) AS tokens"),
        *(value.alias(name) for name, value in scaled_cols.items()),
    )
    if text:
        # A single vocabulary lookup per row is several times faster than one encoder per column.
        vocabulary = [
            f"{text.index(f.column_name)}={f.level}" for f in one_hot_features
        ]
        scale_factors = [1 / feature_stats[f].deviation for f in one_hot_features]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "ones")
        scaler = ElementwiseProduct(
            scalingVec=scale_factors, inputCol="ones", outputCol="levels"
        )
        prepared_df = scaler.transform(encoder.transform(prepared_df))
    input_cols = [*scaled_cols, "levels"] if text else list(scaled_cols)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(prepared_df).select(prepared_df.columns[0], "features")


def standardize(
    df: DataFrame, numeric: Sequence[str], is_training: Column, keep: Sequence[str]
) -> DataFrame:
    """Compute z-scores in long format: ``keep``, ``feature``, ``raw_value`` and ``z_score``.

    The mean and population standard deviation are computed from the training rows only. A column
    with zero variance in training is centred but not scaled.
    """
    filled_df = fill_nulls(df, numeric)
    train_df = unpivot_columns(filled_df.filter(is_training), numeric, "double")
    stats_df = train_df.groupBy("column_name").agg(*_mean_and_stddev_exprs())
    # Safe to broadcast: one row per column.
    return (
        unpivot_columns(filled_df, numeric, "double", keep)
        .join(F.broadcast(stats_df), "column_name")
        .selectExpr(
            *map(quoted, keep),
            "column_name AS feature",
            "value AS raw_value",
            "(value - mean) / IF(deviation > 0, deviation, 1) AS z_score",
        )
    )


def _repartition_by_size(df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition so that each partition's share of ``total_bytes`` fits in ``MAX_TASK_BYTES``."""
    if total_bytes <= MAX_TASK_BYTES:
        return df.hint("rebalance")
    # Use a multiple of the core count so that no core is idle at the end of a stage.
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(total_bytes / MAX_TASK_BYTES / cores))


def _build_cell_expr(column_index: int, level: str, value: str) -> str:
    return f"struct({column_index} AS place, {level} AS level, CAST({value} AS double) AS value)"


def _mean_and_stddev_exprs() -> list[Column]:
    """Build mean and stddev aggregates. The min/max check avoids rounding error on constants."""
    return [
        F.expr("IF(min(value) < max(value), avg(value), min(value)) AS mean"),
        F.expr("IF(min(value) < max(value), stddev_pop(value), 0) AS deviation"),
    ]


def _encoded_levels(filled_df: DataFrame, text: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``value`` for every non-baseline level."""
    levels_df = unpivot_columns(filled_df, text, "string").distinct()
    min_values = filled_df.selectExpr(
        *(f"min({name}) AS {name}" for name in map(quoted, text))
    )
    baselines = unpivot_columns(min_values, text, "string").withColumnRenamed(
        "value", "baseline"
    )
    # Safe to broadcast: one row per column.
    joined_df = levels_df.join(F.broadcast(baselines), "column_name")
    return joined_df.filter("value > baseline").drop("baseline")
