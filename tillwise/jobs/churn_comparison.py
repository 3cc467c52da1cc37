"""Compare a class-weighted random forest with the logistic churn model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.jobs.churn_model import train_with_holdout
from tillwise.ml import evaluation
from tillwise.ml.forest import fit_forest
from tillwise.ml.split import TEST, TRAIN
from tillwise.operators.columns import union_all
from tillwise.plans.subscribers import LABEL_COLUMN, ColumnRoles
from tillwise.sources import files
from tillwise.sources.parquet import write_parquet


def compare_models(clean: DataFrame, output: str) -> DataFrame:
    """Fit both models on the same training set and return their test set predictions.

    Writes the ``logistic`` and ``forest`` models, ``predictions``, per-model holdout ``metrics``
    and the forest's feature ``importances`` under ``output``. Predictions are empty unless the
    training set contains both classes.
    """
    baseline = train_with_holdout(clean, files.join(output, "logistic"))
    train_df, test_df = (
        baseline.rows.filter(F.col("split") == split) for split in (TRAIN, TEST)
    )
    forest = fit_forest(train_df, baseline.features, LABEL_COLUMN)
    features_df = forest.save(clean.sparkSession, files.join(output, "forest"))
    importances_df = features_df.select("feature", "importance").orderBy(
        F.desc("importance"), "feature"
    )
    write_parquet(importances_df, files.join(output, "importances"))

    eval_df = test_df.filter(F.lit(baseline.model.is_fitted))
    scores_by_model = {
        "logistic": baseline.predictions,
        "forest": forest.score(eval_df, [*ColumnRoles.of(clean).keys, LABEL_COLUMN]),
    }
    score_dfs = (
        df.select(F.lit(name).alias("model"), "*")
        for name, df in scores_by_model.items()
    )
    predictions = write_parquet(union_all(score_dfs), files.join(output, "predictions"))
    metrics_df = union_all(
        _compute_metrics(predictions, name) for name in scores_by_model
    )
    write_parquet(metrics_df, files.join(output, "metrics"))
    return predictions


def _compute_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    scores_df = predictions.filter(F.col("model") == model_name)
    auc = (
        evaluation.roc_auc(scores_df, ["probability"], LABEL_COLUMN)
        .select("roc_auc")
        .scalar()
    )
    metrics_df = evaluation.classification_metrics(
        scores_df, LABEL_COLUMN, F.col("prediction") == 1
    )
    return metrics_df.select(
        F.lit(model_name).alias("model"), "*", auc.alias("roc_auc")
    )
