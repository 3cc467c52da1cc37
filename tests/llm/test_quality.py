"""Tests for quality scoring, using NumPy Gaussian densities and held-out accuracy."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, rows, sample_data
from tillwise.llm import queries
from tillwise.llm.quality import (
    RATIO_STATISTICS,
    SIZE_STATISTICS,
    fit_quality,
    with_statistics,
)


def make_mixed_quality_texts():
    """Generate clean prose at even indices and three kinds of corrupted text at odd indices."""
    rng, texts = Random(9), []
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    for i in range(60):
        texts += [
            generate_prose(rng, 20 + 9 * i),
            corruptions[i % 3](generate_prose(rng, 20 + 9 * i)),
        ]
    return texts


def test_statistics_match_hand_computed_values(spark):
    actual = (
        with_statistics(make_documents(spark, ["Go go 42#\n\nétés, x\nétés, x"]))
        .first()
        .statistics
    )
    sizes = dict(
        zip(SIZE_STATISTICS, np.expm1(actual[: len(SIZE_STATISTICS)]), strict=True)
    )
    assert sizes == pytest.approx(
        {"words": 7, "word_length": 19 / 7, "line_length": 7 / 3}
    )
    assert dict(
        zip(RATIO_STATISTICS, np.sin(actual[len(SIZE_STATISTICS) :]) ** 2, strict=True)
    ) == pytest.approx(
        {
            "symbols": 1 / 19,
            "capitals": 1 / 14,
            "digits": 2 / 19,
            "stops": 2 / 19,
            "short_words": 5 / 7,
            "distinct_words": 4 / 7,
            "top_word": 2 / 7,
            "doubled_words": 1 / 6,
            "repeated_pairs": 1 / 6,
            "repeated_lines": 1 / 3,
        }
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    texts = make_mixed_quality_texts()
    docs = make_documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(Random(1), 50_000)],
    )
    label = F.when(F.col("doc_id") < len(texts), 1 - F.col("doc_id") % 2)
    features_df = with_statistics(with_conflicting_columns(docs, "score")).withColumn(
        "good", label
    )
    scored_df = fit_quality(features_df, "good", shrinkage=0.5).score(features_df)
    actual = rows(scored_df.sort("doc_id"), "statistics", "score")
    features, scores = map(np.array, zip(*actual, strict=True))

    train_features = features[: len(texts)]
    log_densities = []
    for class_features in (train_features[1::2], train_features[::2]):
        covariance = (
            np.cov(class_features.T, bias=True)
            + np.diag(train_features.var(axis=0).clip(1e-3))
        ) / 2
        deviations = features - class_features.mean(axis=0)
        squared_distances = (
            deviations * np.linalg.solve(covariance, deviations.T).T
        ).sum(axis=1)
        log_densities.append(
            -(squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities))
    )
    assert preserves_conflicting_columns(scored_df)


@pytest.mark.parametrize(
    ("label", "expected"), [(1, 0.75), (0, 0.25), (None, 0.5), (7, 0.5)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, label, expected):
    features_df = with_statistics(make_documents(spark, ["a", None])).withColumn(
        "good", F.lit(label)
    )
    model = fit_quality(features_df, "good")
    assert rows(model.score(features_df), "score") == [(expected,)] * 2


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs = list(enumerate(make_mixed_quality_texts()))
    results = []
    for flip_held_out in (False, True):
        labels = [
            (
                doc_id,
                (doc_id + 1 + (flip_held_out and crc32(b"%d" % doc_id) % 5 == 0)) % 2,
            )
            for doc_id, _ in docs
        ]
        data_dir = write_tables(tmp_path, documents=docs, labels=labels)
        results.append(rows(queries.quality_scores(spark, data_dir)))
    assert_same_rows(*results)
    assert queries.quality_scores(spark, write_tables(tmp_path)).isEmpty()


def test_held_out_recall_exceeds_threshold_for_both_classes(spark):
    data_dir = sample_data("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        F.avg(F.expr("int(predicted = quality)"))
    )
    assert [recall > 0.93 for _, recall in rows(recall_df)] == [True, True]
