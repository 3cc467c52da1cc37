"""Train, evaluate and apply the churn model on the cleaned subscriber table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.ml.features import MAX_LEVELS, Feature, FeatureStats, fit_features
from tillwise.ml.logistic import LogisticModel
from tillwise.ml.split import TRAIN, stratified_split
from tillwise.ml.training import fit_logistic
from tillwise.plans.subscribers import (
    LABEL_COLUMN,
    ColumnRoles,
    get_feature_columns,
    filter_labelled,
)
from tillwise.sources import files
from tillwise.sources.parquet import write_parquet


@dataclass(frozen=True)
class Holdout:
    """Holdout result: the model, its features, labelled rows with ``split``, and test predictions."""

    model: LogisticModel
    features: Mapping[Feature, FeatureStats]
    rows: DataFrame
    predictions: DataFrame


def train_model(
    clean: DataFrame, model_path: str, max_levels: int = MAX_LEVELS
) -> LogisticModel:
    """Fit the model on all labelled subscribers and save it."""
    labelled_df = filter_labelled(clean)
    features = fit_features(
        labelled_df, *get_feature_columns(clean), F.lit(True), max_levels
    )
    model = fit_logistic(labelled_df, features, LABEL_COLUMN)
    model.save(clean.sparkSession, model_path)
    return model


def train_with_holdout(
    clean: DataFrame,
    model_path: str,
    test_share: float = 0.2,
    seed: int = 42,
    max_levels: int = MAX_LEVELS,
) -> Holdout:
    """Fit and save the model on a stratified training split, then score the test split.

    Categorical levels come from all labelled rows. Scaling and weights use only the training set.
    """
    keys = ColumnRoles.of(clean).keys
    is_training = F.col("split") == TRAIN
    if not keys:
        raise ValueError(
            "The split needs row_no, or workbook_id and sheet_row, to tell rows apart"
        )
    split_df = stratified_split(
        filter_labelled(clean), LABEL_COLUMN, keys, test_share, seed
    )
    features = fit_features(
        split_df, *get_feature_columns(clean), is_training, max_levels
    )
    model = fit_logistic(split_df.filter(is_training), features, LABEL_COLUMN)
    model.save(clean.sparkSession, model_path)
    return Holdout(
        model,
        features,
        split_df,
        model.score(split_df.filter(~is_training), [*keys, LABEL_COLUMN]),
    )


def score_subscribers(clean: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score every subscriber with a saved model and overwrite ``output`` with the scores."""
    model = LogisticModel.load(clean.sparkSession, model_path)
    return write_parquet(model.score(clean, ColumnRoles.of(clean).identifiers), output)


def explain_scores(clean: DataFrame, model_path: str, output: str) -> DataFrame:
    """Return each column's contribution to every subscriber's score, using a saved model.

    Writes ``contributions`` and a ``ranking`` of columns by mean absolute contribution under
    ``output``. Existing outputs are overwritten.
    """
    model = LogisticModel.load(clean.sparkSession, model_path)
    numeric_columns, categorical_columns = get_feature_columns(clean)
    explanations_df = model.explain(
        clean, ColumnRoles.of(clean).keys, [*numeric_columns, *categorical_columns]
    )
    contributions_df = write_parquet(
        explanations_df, files.join(output, "contributions")
    )
    importance = F.avg(F.abs("contribution")).alias("importance")
    ranking_df = contributions_df.groupBy("column_name").agg(importance)
    write_parquet(
        ranking_df.sort(F.desc("importance"), "column_name"),
        files.join(output, "ranking"),
    )
    return contributions_df
