"""Queries for training, evaluating and scoring with the churn model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.jobs.churn_analysis import analyse_churn
from tillwise.jobs.churn_comparison import compare_models
from tillwise.jobs.churn_model import (
    explain_scores,
    score_subscribers,
    train_model,
    train_with_holdout,
)
from tillwise.ml import evaluation, features
from tillwise.ml.split import TRAIN, stratified_split
from tillwise.plans.subscribers import (
    LABEL_COLUMN,
    ROW_KEY,
    get_feature_columns,
    filter_labelled,
    get_numeric_data_columns,
)
from tillwise.queries.subscribers import (
    churn_clean,
    load_cleaned_subscribers,
    write_cleaned_subscribers,
)

# A source-provided risk score above this threshold counts as a churn prediction.
RISK_THRESHOLD = 50


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero model features for each labelled subscriber."""
    labelled_df = filter_labelled(load_cleaned_subscribers(spark, data_dir))
    return features.build_feature_matrix(
        labelled_df, ROW_KEY, *get_feature_columns(labelled_df)
    )


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled subscribers 80/20, stratified by label."""
    labelled_df = scratch.checkpoint(
        filter_labelled(load_cleaned_subscribers(spark, data_dir)).select(
            ROW_KEY, LABEL_COLUMN
        )
    )
    return stratified_split(labelled_df, LABEL_COLUMN, [ROW_KEY])


def churn_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features using training set statistics."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    numeric_columns, _ = get_feature_columns(cleaned_df)
    labelled_df = scratch.materialize(
        filter_labelled(cleaned_df).select(ROW_KEY, LABEL_COLUMN, *numeric_columns)
    )
    split_df = stratified_split(labelled_df, LABEL_COLUMN, [ROW_KEY])
    scaled_df = features.standardize(
        split_df, numeric_columns, F.col("split") == TRAIN, [ROW_KEY, "split"]
    )
    return scaled_df.select(ROW_KEY, "feature", "split", "raw_value", "z_score")


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled subscribers, save the model, and return its scaling and weights."""
    model = train_model(
        churn_clean(spark, data_dir), scratch.create_temp_path(spark, "model")
    )
    return model.to_frame(spark).select(
        "feature", "feature_mean", "feature_scale", "weight"
    )


def churn_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled subscribers and return predictions for the holdout set."""
    holdout = train_with_holdout(
        churn_clean(spark, data_dir), scratch.create_temp_path(spark, "model")
    )
    return holdout.predictions


def churn_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then score all subscribers, including unlabelled ones."""
    cleaned_df = churn_clean(spark, data_dir)
    model_path = scratch.create_temp_path(spark, "model")
    train_model(cleaned_df, model_path)
    return score_subscribers(
        cleaned_df, model_path, scratch.create_temp_path(spark, "scores")
    )


def churn_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then attribute each subscriber's score to the source columns."""
    cleaned_df = churn_clean(spark, data_dir)
    model_path = scratch.create_temp_path(spark, "model")
    train_model(cleaned_df, model_path)
    return explain_scores(cleaned_df, model_path, scratch.create_temp_dir(spark))


def churn_forest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic and class-weighted random forest predictions for the same holdout set."""
    return compare_models(churn_clean(spark, data_dir), scratch.create_temp_dir(spark))


def churn_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, run the full analysis on it, and return the summary metrics."""
    return analyse_churn(
        spark,
        write_cleaned_subscribers(spark, data_dir),
        scratch.create_temp_dir(spark),
    )


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for the source-provided risk score."""
    prediction = F.col("churn_score") > RISK_THRESHOLD
    return evaluation.classification_metrics(
        load_cleaned_subscribers(spark, data_dir), LABEL_COLUMN, prediction
    )


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each numeric column. An AUC near 0 or 1 indicates target leakage."""
    cleaned_df = load_cleaned_subscribers(spark, data_dir)
    return evaluation.roc_auc(
        cleaned_df,
        get_numeric_data_columns(cleaned_df.drop(LABEL_COLUMN)),
        LABEL_COLUMN,
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC curves for the source-provided risk score and the two charge columns."""
    score_columns = ["churn_score", "monthly_charges", "total_charges"]
    return evaluation.roc_curve(
        load_cleaned_subscribers(spark, data_dir), score_columns, LABEL_COLUMN
    )
