"""Tests for the Pitman-Yor language model: sampling distributions and score invariants."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import queries, seating
from tillwise.llm.pitman_yor import score_texts
from tillwise.llm.restaurants import SamplerConfig
from tillwise.operators.columns import create_local_dataframe

KEYS = np.arange(20_000, dtype=np.uint64)
FAST_SAMPLER = SamplerConfig(burn_in=1, samples=1)


def exact_table_distribution(customers, new_table_weight, discount):
    """Compute the exact table count distribution using the Chinese restaurant process recurrence."""
    weights = np.zeros(customers + 1)
    weights[1] = 1
    for seated in range(1, customers):
        existing_table_weights = weights * (
            seated - discount * np.arange(customers + 1)
        )
        weights = existing_table_weights + np.roll(weights, 1) * new_table_weight
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "pull"),
    [(1, 1.0), (2, 0.1), (9, 2.0), (128, 0.01), (129, 3.0), (900, 40.0)],
)
def test_table_counts_follow_chinese_restaurant_process(customers, pull):
    exact_pmf = exact_table_distribution(customers, pull, 0.8)
    samples = seating.sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), pull), 0.8, KEYS
    )
    empirical_pmf = np.bincount(samples, minlength=customers + 1) / len(KEYS)
    tolerance = 0.015 if customers <= seating.MAX_TABULATED_CUSTOMERS else 0.08
    assert np.abs(empirical_pmf.cumsum() - exact_pmf.cumsum()).max() < tolerance


@pytest.mark.parametrize("shape", [0.3, 1.0, 250.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = seating.gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


@pytest.fixture(scope="module")
def corpus():
    """Return training texts with predictable word order, and those plus edge cases and probes."""
    rng, training = Random(7), []
    for _ in range(300):
        steps = [rng.choice([1] * 6 + [0, 2]) for _ in range(rng.randrange(12))]
        training.append(" ".join("abcd"[i % 4] for i in np.cumsum([0, *steps])))
    training += ["A b", None, "a b c d " * 3000]
    probes = [*"abcd?", "a b c d", "d c b a"]
    return training, [*training, *EDGE_CASE_TEXTS, *probes]


@pytest.fixture(scope="module")
def scores(spark, corpus):
    training, texts = corpus
    docs = with_conflicting_columns(make_documents(spark, texts), "score")
    return sorted(score_texts(docs, F.col("doc_id") < len(training)).collect())


def test_counts_and_base_scores_are_exact(corpus, scores):
    training, texts = corpus
    counts = Counter(token for text in training for token in [*words_of(text), None])
    total = counts.total()
    for doc_id, (text, row) in enumerate(zip(texts, scores, strict=True)):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        assert (row.trained, row.train_tokens) == (doc_id < len(training), total)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected_base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_model_learns_word_order_and_first_token_distribution(corpus, scores):
    probabilities = {
        text: 10**row.score for text, row in zip(corpus[1], scores, strict=True)
    }
    assert probabilities["a b c d"] > 1000 * probabilities["d c b a"] > 0
    # Every non-empty training text starts with "a", so it gets nearly all the first-token probability.
    assert probabilities[""] < 0.01
    assert sum(probabilities[word] for word in "bcd?") < probabilities["a"] / 10


def test_scores_are_independent_of_sharding_and_partitioning(
    spark, many_tasks, corpus, scores
):
    training, texts = corpus
    docs = make_documents(spark, texts).repartition(2)
    rescored_df = score_texts(docs, F.col("doc_id") < len(training), shard_bytes=4000)
    assert_same_rows(rescored_df, scores)


def test_score_matches_closed_form_without_repeated_bigrams(spark):
    records = [
        (1, "a b a", True),
        (None, "a b", None),
        (None, "a b", False),
        (2, "new", False),
    ]
    docs = create_local_dataframe(
        spark, records, "doc_id bigint, text string, learn boolean"
    )
    sampler = SamplerConfig(burn_in=0, samples=1, discount=0.5, concentration=2)
    scored_df = score_texts(docs, F.col("learn"), sampler)
    actual = rows(scored_df.filter("NOT trained").sort("doc_id"), "score")

    def compute_expected_scores(num_tables_a):
        p_unknown = (1 + 0.5 * (2 + num_tables_a)) / 4 / 5
        p_a = p_unknown + (2 - 0.5 * num_tables_a) / 5
        p_b = p_unknown + 0.5 / 5
        assert p_a + 2 * p_b + p_unknown == pytest.approx(1)
        p_known_text = (0.5 + 2.5 * p_a) / 3 * (0.5 + 3 * p_b) / 4 * (2.5 * p_b) / 3
        return np.log10([p_known_text, p_known_text, 2.5 * p_unknown / 3 * p_b])

    assert any(
        np.ravel(actual) == pytest.approx(compute_expected_scores(num_tables))
        for num_tables in (1, 2)
    )


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_all_tokens_are_unknown_without_training_rows(spark, texts):
    scored_df = score_texts(make_documents(spark, texts), F.lit(False), FAST_SAMPLER)
    expected = [(0, 0, 0.0, 0.0)] * len(texts)
    assert rows(scored_df, "n_known", "train_tokens", "base_score", "score") == expected


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    held_out_df = queries.language_model_scores(spark, sample_data).filter("held_out")
    base_score, model_score = held_out_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert base_score < model_score < 0
