"""Random forest classifier with balanced class weights to improve minority class recall."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.ml.features import (
    Feature,
    FeatureStats,
    assemble_features,
    build_training_set,
    drop_constant_features,
)
from tillwise.ml.logistic import with_prediction
from tillwise.operators.columns import create_local_dataframe
from tillwise.sources import files
from tillwise.sources.parquet import write_parquet

_FEATURES_SCHEMA = """
    position int, feature string, column_name string, level string,
    feature_mean double, feature_scale double, importance double, trees string
"""


@dataclass(frozen=True)
class Forest:
    """A random forest and its feature statistics. An unfitted forest scores every row 0.5."""

    spreads: Mapping[Feature, FeatureStats]
    trees: RandomForestClassificationModel | None = None

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score ``df`` and return the ``keep`` columns, ``probability`` and ``prediction``."""
        passthrough = F.struct(*map(column, keep)).alias("_kept")
        if self.trees is None:
            scored_df = df.select(passthrough)
            probability = F.lit(0.5)
        else:
            scored_df = self.trees.transform(
                assemble_features(df, self.spreads, passthrough)
            )
            probability = vector_to_array("probability")[1]
        return with_prediction(
            scored_df.select("_kept.*", probability.alias("probability"))
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the trees, then the ``features`` table referencing them, and return that table."""
        rows, model_dir = [], f"trees-{uuid.uuid4().hex}"
        if self.trees is not None:
            self.trees.save(files.join(path, model_dir))
            importances = self.trees.featureImportances.toArray().tolist()
            rows = [
                (
                    position,
                    f.name,
                    f.column_name,
                    f.level,
                    *stats,
                    importances[position],
                    model_dir,
                )
                for position, (f, stats) in enumerate(self.spreads.items())
            ]
        return write_parquet(
            create_local_dataframe(spark, rows, _FEATURES_SCHEMA),
            files.join(path, "features"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load the forest most recently written by :meth:`save`."""
        files.require_exists(spark, files.join(path, "features"), "Forest")
        rows = sorted(
            spark.read.schema(_FEATURES_SCHEMA)
            .parquet(files.join(path, "features"))
            .collect()
        )
        if not rows:
            return cls({})
        feature_stats = {
            Feature(r.column_name, r.level): FeatureStats(
                r.feature_mean, r.feature_scale
            )
            for r in rows
        }
        return cls(
            feature_stats,
            RandomForestClassificationModel.load(files.join(path, rows[0].trees)),
        )


def fit_forest(
    train_df: DataFrame,
    feature_stats: Mapping[Feature, FeatureStats],
    label: str,
    trees: int = 40,
    depth: int = 6,
    seed: int = 42,
) -> Forest:
    """Fit a forest on the non-constant features. Return it unfitted if a class is missing."""
    active_features = drop_constant_features(feature_stats)
    # MLlib caches each row densely, with one integer per feature plus one per tree.
    dense_row_bytes = 4 * (len(active_features) + trees)
    vectors_df, negatives, positives = build_training_set(
        train_df, active_features, label, dense_row_bytes
    )
    if not (active_features and negatives and positives):
        return Forest({})
    class_count = F.when(F.col("label") == 1, positives).otherwise(negatives)
    weighted_df = vectors_df.withColumn(
        "weight", (negatives + positives) / 2 / class_count
    )
    # Most features are rare levels, so each split must sample many to find an informative one.
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="onethird",
        weightCol="weight",
        seed=seed,
    )
    return Forest(active_features, classifier.fit(weighted_df))
