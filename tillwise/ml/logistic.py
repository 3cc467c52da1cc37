"""Logistic regression model on standardised features.

The model is stored as a small table of terms that any tool can read. Scoring uses plain column
expressions, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.ml.features import Feature
from tillwise.operators.cleaning import fill_nulls
from tillwise.operators.columns import create_local_dataframe
from tillwise.sources import files
from tillwise.sources.parquet import write_parquet

INTERCEPT = "intercept"

_TERMS_SCHEMA = """
    position int, feature string, column_name string, level string,
    feature_mean double, feature_scale double, weight double
"""
# Map literal lookups are linear scans, so columns with more levels than this use a join instead.
_MAX_INLINE_LEVELS = 1000


@dataclass(frozen=True)
class Term:
    """A model term that contributes ``weight * (value - mean) / scale`` to the log-odds."""

    feature: Feature
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LogisticModel:
    """A model's feature names, levels, scaling and weights. ``intercept`` is None if unfitted."""

    terms: Sequence[Term] = ()
    intercept: float | None = None

    @property
    def is_fitted(self) -> bool:
        return self.intercept is not None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term, followed by one for the intercept."""
        rows = [
            (
                i,
                t.feature.name,
                t.feature.column_name,
                t.feature.level,
                t.mean,
                t.scale,
                t.weight,
            )
            for i, t in enumerate(self.terms)
        ]
        if self.is_fitted:
            rows.append((len(rows), INTERCEPT, None, None, 0.0, 1.0, self.intercept))
        return create_local_dataframe(spark, rows, _TERMS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet, overwriting any existing model."""
        write_parquet(self.to_frame(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        files.require_exists(spark, path, "Model")
        rows = sorted(
            spark.read.schema(_TERMS_SCHEMA).parquet(path).collect(),
            key=lambda r: r.position,
        )
        terms = [
            Term(
                Feature(r.column_name, r.level),
                r.feature_mean,
                r.feature_scale,
                r.weight,
            )
            for r in rows[:-1]
        ]
        return cls(terms, rows[-1].weight) if rows else cls()

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score ``df`` and return the ``keep`` columns, ``probability`` and ``prediction``.

        Levels unseen in training are treated as the baseline. An unfitted model returns no rows.
        """
        prepared_df, contributions = self._contributions(df, keep)
        probability = self._probability(contributions.values())
        return with_prediction(prepared_df.select("_kept.*", probability))

    def explain(
        self, df: DataFrame, keep: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return the ``contribution`` of each of ``columns`` to each row's log-odds.

        Contributions are Shapley values relative to the mean training row, whose log-odds are
        ``base_log_odds``. A column with no features in the model contributes 0.
        """
        prepared_df, contributions = self._contributions(df, keep)
        all_contributions = dict.fromkeys(columns, F.lit(0.0)) | contributions
        values = F.array(*all_contributions.values()).cast("array<double>")
        probability = self._probability(
            F.col("_values")[i] for i in range(len(all_contributions))
        )
        return (
            prepared_df.select("_kept", values.alias("_values"))
            .select("_kept", "_values", probability)
            .select(
                "_kept",
                "probability",
                F.posexplode("_values").alias("_no", "contribution"),
            )
            .select(
                "_kept.*",
                F.lit(list(all_contributions))
                .cast("array<string>")[F.col("_no")]
                .alias("column_name"),
                "contribution",
                F.lit(float(self.intercept or 0)).alias("base_log_odds"),
                "probability",
            )
        )

    def _contributions(
        self, df: DataFrame, keep: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the scoring input, with ``keep`` in ``_kept``, and per-column contributions."""
        coefficients = defaultdict(dict)
        offsets = defaultdict(float)
        for term in self.terms:
            coefficients[term.feature.column_name][term.feature.level] = (
                term.weight / term.scale
            )
            offsets[term.feature.column_name] += term.weight * term.mean / term.scale
        prepared_df = fill_nulls(
            df.withColumn("_kept", F.struct(*map(column, keep))), coefficients
        )
        contributions = {}
        for name, level_coefficients in coefficients.items():
            prepared_df, raw_contribution = _compute_contribution(
                prepared_df, name, level_coefficients
            )
            contributions[name] = raw_contribution - offsets[name]
        return prepared_df.filter(F.lit(self.is_fitted)), contributions

    def _probability(self, contributions: Iterable[Column]) -> Column:
        log_odds = sum(contributions, F.lit(self.intercept or 0.0))
        return (1 / (1 + F.exp(-log_odds))).alias("probability")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column that is 1 where ``probability`` exceeds 0.5."""
    return scored_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def _compute_contribution(
    df: DataFrame, name: str, coefficients: dict[str | None, float]
) -> tuple[DataFrame, Column]:
    """Return ``df``, joined to a lookup table if needed, and the column's log-odds contribution."""
    if None in coefficients:
        return df, column(name) * coefficients[None]
    if len(coefficients) <= _MAX_INLINE_LEVELS:
        coefficient_map = F.from_json(
            F.lit(json.dumps(coefficients)), "map<string, double>"
        )
        return df, F.zeroifnull(F.try_element_at(coefficient_map, column(name)))
    level_col = f"_level_{name}"
    coefficient_col = f"_slope_{name}"
    lookup_df = create_local_dataframe(
        df.sparkSession, list(coefficients.items()), "level string, slope double"
    )
    joined_df = df.join(
        lookup_df.toDF(level_col, coefficient_col),
        column(name) == column(level_col),
        "left",
    )
    return joined_df, F.zeroifnull(column(coefficient_col))
