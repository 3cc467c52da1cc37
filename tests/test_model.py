"""Test the churn model against NumPy references: Newton's method and pairwise ROC AUC."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.samples import make_subscriber, write_tables
from tests.support import assert_same_rows, rows, sample_data
from tillwise.jobs.churn_analysis import analyse_churn
from tillwise.jobs.churn_comparison import compare_models
from tillwise.jobs.churn_model import explain_scores, train_model
from tillwise.ml import evaluation, features, split, training
from tillwise.ml.features import Feature
from tillwise.ml.forest import Forest, fit_forest
from tillwise.ml.logistic import LogisticModel, Term
from tillwise.operators.columns import create_local_dataframe
from tillwise.queries import churn_model as queries
from tillwise.queries.subscribers import (
    churn_clean,
    load_cleaned_subscribers,
    write_cleaned_subscribers,
)


class ReferenceModel:
    """Reference logistic regression, fit exactly on subsets of the cleaned rows' dense design matrix."""

    def __init__(self, spark, data_dir):
        clean_df = load_cleaned_subscribers(spark, data_dir)
        clean_pdf = clean_df.toPandas().set_index("row_no")
        self.labels = clean_pdf["churn_binary"].dropna()
        columns = {}
        for name, dtype in clean_df.dtypes:
            if name in ("row_no", "customer_id") or "churn" in name:
                continue
            if dtype != "string":
                columns[name] = clean_pdf[name].astype(float).fillna(0)
                continue
            levels = clean_pdf[name].fillna("NA")
            for level in sorted(set(levels[self.labels.index]))[1:]:
                columns[f"{name}_{level}"] = (levels == level).astype(float)
        self.matrix = pd.DataFrame(columns)

    def fit(self, train_index):
        """Standardize and fit using the given rows, then return probabilities for all rows."""
        train = self.matrix.loc[train_index]
        self.mean, self.scale = train.mean(), train.std(ddof=0).where(
            train.nunique() > 1, 1.0
        )
        self.scaled = ((self.matrix - self.mean) / self.scale).assign(intercept=1.0)
        x = self.scaled.loc[train_index].to_numpy()
        y = self.labels[train_index].to_numpy()
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - y) + penalty @ weights
            weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
        self.weights = pd.Series(weights, self.scaled.columns)
        return 1 / (1 + np.exp(-self.scaled @ self.weights))

    def objective(self, weights):
        log_odds = self.scaled.loc[self.labels.index] @ weights
        loss = (np.logaddexp(0, log_odds) - self.labels * log_odds).sum()
        return loss + (weights.drop("intercept") ** 2).sum() / 2


def assert_close_scores(scores, expected):
    assert (scores.probability - expected[scores.index]).abs().mean() < 0.001
    assert (scores.prediction == (scores.probability > 0.5)).all()


def get_partition_sizes(df):
    return [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]


@pytest.fixture
def separable_data(spark, tmp_path):
    labels = ["Yes"] * 30 + ["No"] * 70
    subscribers = [
        make_subscriber(i, cltv=i, churn_label=label) for i, label in enumerate(labels)
    ]
    return write_tables(tmp_path, subscribers=subscribers)


@pytest.fixture
def featureless_data(spark, tmp_path):
    subscribers = [
        make_subscriber(i, churn_score=i, churn_label=label)
        for i, label in enumerate("1000")
    ]
    return write_tables(tmp_path, subscribers=subscribers)


@pytest.fixture
def wide_data(spark, tmp_path):
    labels = ["Yes", "No", "No"] * 100
    subscribers = [
        make_subscriber(i, city=str(i % 250), churn_label=y)
        for i, y in enumerate(labels)
    ]
    return write_tables(tmp_path, subscribers=subscribers)


@pytest.mark.parametrize("kind", ["sample", "odd", "separable", "featureless", "wide"])
def test_logistic_fit_minimizes_objective(spark, request, kind):
    data_dir = request.getfixturevalue(f"{kind}_data")
    reference = ReferenceModel(spark, data_dir)
    reference.fit(reference.labels.index)
    terms = queries.churn_logistic_fit(spark, data_dir).toPandas().set_index("feature")
    assert dict(terms.feature_mean) == pytest.approx({**reference.mean, "intercept": 0})
    assert dict(terms.feature_scale) == pytest.approx(
        {**reference.scale, "intercept": 1}
    )
    min_loss = reference.objective(reference.weights)
    assert reference.objective(terms.weight) == pytest.approx(min_loss, rel=1e-4)
    constant_columns = reference.matrix.columns[reference.matrix.nunique() == 1]
    assert set(terms.weight[constant_columns]) == {0}


def test_logistic_fit_respects_max_iterations(spark):
    df = spark.range(50).selectExpr("id", "id % 7 AS other", "int(id > 30) AS label")
    feature_stats = features.fit_features(df, ["id", "other"], [], F.lit(True))
    early, converged = (
        training.fit_logistic(df, feature_stats, "label", max_iter)
        for max_iter in (1, 100)
    )
    assert 0 < early.terms[0].weight < 0.9 * converged.terms[0].weight


def test_contributions_decompose_log_odds_by_column(spark, odd_data, tmp_path):
    clean_df = load_cleaned_subscribers(spark, odd_data)
    reference = ReferenceModel(spark, odd_data)
    model = train_model(clean_df, f"{tmp_path}/model")
    actual = explain_scores(clean_df, f"{tmp_path}/model", str(tmp_path)).toPandas()
    contributions = actual.pivot(
        index="row_no", columns="column_name", values="contribution"
    )
    assert contributions.shape == (len(reference.matrix), 28)
    assert contributions.loc[reference.labels.index].mean().abs().max() < 1e-9
    terms = [term for term in model.terms if term.feature.column_name == "city"]
    expected_city = sum(
        t.weight * (reference.matrix[t.feature.name] - t.mean) / t.scale for t in terms
    )
    assert (contributions.city - expected_city).abs().max() < 1e-9
    log_odds = actual.row_no.map(contributions.sum(axis=1)) + actual.base_log_odds
    assert actual.probability.tolist() == pytest.approx(
        (1 / (1 + np.exp(-log_odds))).tolist()
    )
    ranking = pd.read_parquet(tmp_path / "ranking")
    assert ranking.importance.tolist() == pytest.approx(
        sorted(contributions.abs().mean(), reverse=True)
    )


def test_forest_has_higher_recall_than_logistic_on_same_holdout(spark, tmp_path):
    clean_df = churn_clean(spark, sample_data("sf0.01"))
    predictions_df = compare_models(clean_df, str(tmp_path))
    forest, logistic = (
        spark.read.parquet(f"{tmp_path}/metrics").orderBy("model").collect()
    )
    assert forest.recall > logistic.recall + 0.1 and forest.precision > 0.35
    assert forest.roc_auc > max(0.72, logistic.roc_auc - 0.05)
    assert set(rows(predictions_df.groupBy("row_no").count(), "count")) == {(2,)}
    saved_model = Forest.load(spark, f"{tmp_path}/forest")
    assert not any("churn" in feature.column_name for feature in saved_model.spreads)
    holdout_df = clean_df.join(predictions_df, "row_no", "left_semi")
    expected = rows(
        predictions_df.where("model = 'forest'"), "row_no", "probability", "prediction"
    )
    assert_same_rows(saved_model.score(holdout_df, ["row_no"]), expected)
    assert pd.read_parquet(tmp_path / "importances").importance.sum() == pytest.approx(
        1
    )


def test_forest_bounds_partition_size_for_high_cardinality_features(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("string(id % 2000) AS town", "id % 2 AS label")
    feature_stats = features.fit_features(df, [], ["town"], F.lit(True))
    original_fit = RandomForestClassifier.fit
    partition_sizes = []

    def fit_spy(estimator, vectors_df):
        partition_sizes.extend(get_partition_sizes(vectors_df))
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    assert (
        fit_forest(df, feature_stats, "label", trees=2, depth=1).trees.numFeatures
        == 1999
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) * 4 * len(feature_stats) <= 64 * 2**20


def test_large_training_set_is_repartitioned_without_changing_weights(
    spark, monkeypatch
):
    df = spark.range(2000).selectExpr(
        "id", "id % 7 AS other", "int(id % 900 > 600) AS label"
    )
    feature_stats = features.fit_features(df, ["id", "other"], [], F.lit(True))
    baseline = training.fit_logistic(df, feature_stats, "label")
    monkeypatch.setattr(features, "MAX_TASK_BYTES", 10_000)
    vectors_df, negatives, positives = features.build_training_set(
        df, feature_stats, "label"
    )
    partition_sizes = get_partition_sizes(vectors_df)
    assert (negatives, positives, sum(partition_sizes)) == (1402, 598, 2000)
    assert max(partition_sizes) < 100
    repartitioned = training.fit_logistic(df, feature_stats, "label")
    assert [t.weight for t in repartitioned.terms] == pytest.approx(
        [t.weight for t in baseline.terms]
    )
    assert repartitioned.intercept == pytest.approx(baseline.intercept)


def test_saved_model_scores_every_subscriber(spark, odd_data):
    reference = ReferenceModel(spark, odd_data)
    scores = queries.churn_batch_scoring(spark, odd_data).toPandas().set_index("row_no")
    assert sorted(scores.index) == sorted(reference.matrix.index)
    assert scores.customer_id.isna().any()
    assert_close_scores(scores, reference.fit(reference.labels.index))


def test_holdout_rows_are_excluded_from_training(spark, odd_data):
    reference = ReferenceModel(spark, odd_data)
    scores = (
        queries.churn_holdout_predictions(spark, odd_data)
        .toPandas()
        .set_index("row_no")
    )
    split_df = queries.churn_stratified_split(spark, odd_data)
    assert sorted(scores.index) == sorted(
        row_no for row_no, _, subset in rows(split_df) if subset == "test"
    )
    assert_close_scores(
        scores, reference.fit(reference.labels.index.difference(scores.index))
    )


def test_standardization_uses_only_training_rows(spark, odd_data):
    reference = ReferenceModel(spark, odd_data)
    standardized = queries.churn_standardize(spark, odd_data).toPandas()
    reference.fit(standardized.row_no[standardized.split == "train"].unique())
    assert len(standardized) == 8 * len(reference.labels)
    for row in standardized.itertuples():
        assert row.raw_value == reference.matrix[row.feature][row.row_no]
        assert row.z_score == pytest.approx(
            reference.scaled[row.feature][row.row_no], abs=1e-9
        )


def test_analysis_summary_matches_saved_predictions(spark, odd_data, tmp_path):
    summary = analyse_churn(
        spark, write_cleaned_subscribers(spark, odd_data), str(tmp_path)
    ).first()
    holdout = pd.read_parquet(tmp_path / "predictions")
    confusion = Counter(zip(holdout.prediction, holdout.churn_binary, strict=True))
    assert summary[4:8] == (
        confusion[1, 1],
        confusion[1, 0],
        confusion[0, 1],
        confusion[0, 0],
    )
    assert summary.accuracy == pytest.approx(
        (holdout.prediction == holdout.churn_binary).mean()
    )
    pos_scores, neg_scores = (
        holdout.probability[holdout.churn_binary == y].to_numpy() for y in (1, 0)
    )
    assert summary.roc_auc == pytest.approx(
        np.sign(pos_scores[:, None] - neg_scores).mean() / 2 + 0.5
    )
    labels = ReferenceModel(spark, odd_data).labels
    assert summary[1:4] == (
        pytest.approx(labels.mean()),
        len(labels) - len(holdout),
        len(holdout),
    )
    charts = [
        "label_counts",
        "charge_density",
        "tenure_histogram",
        "rate_by_contract",
        "roc_curve",
    ]
    assert all(len(pd.read_parquet(tmp_path / name)) for name in charts)
    assert len(pd.read_parquet(tmp_path / "correlations")) == 100
    assert LogisticModel.load(spark, f"{tmp_path}/model").is_fitted


def test_single_class_produces_no_model_or_metrics(spark, tmp_path):
    non_churners = [make_subscriber(i, zip_code=i, churn_label="No") for i in range(8)]
    data_dir = write_tables(tmp_path, subscribers=non_churners)
    assert queries.churn_logistic_fit(spark, data_dir).isEmpty()
    assert queries.churn_batch_scoring(spark, data_dir).isEmpty()
    assert queries.churn_score_explanations(spark, data_dir).isEmpty()
    assert queries.churn_forest_comparison(spark, data_dir).isEmpty()
    assert rows(queries.churn_analysis_report(spark, data_dir)) == [
        (8, 0, 6, 2, *[None] * 8)
    ]


def test_empty_table_reports_zero_counts_and_null_metrics(spark, empty_data):
    assert queries.churn_standardize(spark, empty_data).isEmpty()
    assert rows(queries.churn_analysis_report(spark, empty_data)) == [
        (0, None, 0, 0, *[None] * 8)
    ]


@pytest.mark.parametrize("level_count", [3, 1500])
def test_model_round_trips_and_treats_unseen_levels_as_baseline(
    spark, tmp_path, level_count
):
    levels = ["NA", 'é"\\', *map(str, range(level_count))]
    terms = [Term(Feature("a.town", level), 0, 0.5, 0.5) for level in levels]
    LogisticModel(terms, intercept=0).save(spark, str(tmp_path))
    model = LogisticModel.load(spark, str(tmp_path))
    assert model == LogisticModel(terms, intercept=0)
    towns_df = create_local_dataframe(
        spark, [(None,), ('é"\\',), ("2",), ("unseen",)], "`a.town` string"
    )
    known_prob = pytest.approx(1 / (1 + np.exp(-1)))
    expected = {
        None: (known_prob, 1),
        'é"\\': (known_prob, 1),
        "2": (known_prob, 1),
        "unseen": (0.5, 0),
    }
    assert {
        row[0]: row[1:] for row in rows(model.score(towns_df, ["a.town"]))
    } == expected


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    ids_df = spark.range(9).selectExpr("string(id) AS id")
    with pytest.raises(ValueError, match="levels"):
        features.fit_features(ids_df, [], ["id"], F.lit(True), max_levels=8)
    assert (
        len(features.fit_features(ids_df, [], ["id"], F.lit(True), max_levels=9)) == 8
    )


def test_stratified_split_is_exact_uniform_and_deterministic(
    spark, many_tasks, monkeypatch
):
    labeled_df = spark.range(40_003).selectExpr(
        "id", "IF(id < 2, 2, int(id % 4 = 0)) AS label"
    )

    def get_test_rows(df, **options):
        split_df = split.stratified_split(df, "label", ["id"], **options)
        return sorted(rows(split_df.where("split = 'test'"), "id", "label"))

    test_rows = get_test_rows(labeled_df)
    assert Counter(label for _, label in test_rows) == {0: 6000, 1: 2000}
    assert all(
        1850 < size < 2150
        for size in Counter(row_id * 4 // 40_003 for row_id, _ in test_rows).values()
    )
    assert get_test_rows(labeled_df.orderBy(F.desc("id")).repartition(3)) == test_rows
    assert get_test_rows(labeled_df, seed=1) != test_rows
    assert Counter(y for _, y in get_test_rows(labeled_df, test_share=0.5)) == {
        0: 15001,
        1: 5000,
        2: 1,
    }
    monkeypatch.setattr(split, "MAX_SORTED_ROWS", 1)
    assert get_test_rows(labeled_df) == test_rows


def test_roc_counts_ties_as_half_and_drops_collinear_points(spark):
    records = [
        (0, 0.2, 1),
        (0, 0.6, 2),
        (1, 0.6, 4),
        (1, 0.9, 5),
        (0, None, 3),
        (None, 0.5, 9),
    ]
    scored_df = create_local_dataframe(
        spark, records, "label int, tied double, perfect int"
    )
    auc_df = evaluation.roc_auc(scored_df, ["tied", "perfect"], "label")
    assert sorted(rows(auc_df)) == [("perfect", 2, 3, 1), ("tied", 2, 2, 0.875)]
    curve_df = evaluation.roc_curve(scored_df, ["perfect"], "label")
    assert sorted(rows(curve_df, "point_no", "threshold", "tpr", "fpr")) == [
        (0, None, 0, 0),
        (1, 5, 0.5, 0),
        (2, 4, 1, 0),
        (3, 1, 1, 1),
    ]


def test_precision_is_zero_without_positive_predictions(spark):
    labels_df = create_local_dataframe(spark, [(0,), (1,), (None,)], "label int")
    metrics_df = evaluation.classification_metrics(labels_df, "label", F.lit(False))
    assert rows(metrics_df) == [(0, 0, 1, 1, 0.5, 0, 0)]
