"""Tests for exact top-k search, using brute-force scoring as the reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import assert_matches_sql, with_conflicting_columns, write_tables
from tests.support import assert_same_rows
from tillwise.llm import definitions, queries
from tillwise.llm.top_k import get_segment_counts, segment_statistics, top_k_search
from tillwise.operators.columns import create_local_dataframe

SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize("width", [1, 7, 64])
def test_upper_bounds_hold_and_tighten_with_more_segments(width):
    vectors = np.random.default_rng(1).integers(-40, 40, (50, width))
    stats_by_level = [
        segment_statistics(vectors, segments) for segments in get_segment_counts(width)
    ]
    bound_gaps = [stats @ stats.T - vectors @ vectors.T for stats in stats_by_level]
    assert all(gap.min() > -1e-6 for gap in bound_gaps)
    assert [gap.mean() for gap in bound_gaps] == sorted(
        (gap.mean() for gap in bound_gaps), reverse=True
    )


@pytest.mark.parametrize("blocks", [(2048, 8192), (20, 150)])
def test_matches_brute_force_and_breaks_ties_by_lowest_id(spark, blocks):
    rng = np.random.default_rng(2)
    random_walks = rng.integers(-2, 3, (300, 33)).cumsum(axis=1)
    vectors = np.vstack(
        [
            random_walks,
            rng.integers(-1, 2, (100, 33)),
            random_walks[[0] * 200],
            [[0] * 33],
        ]
    )
    ids = rng.permutation(len(vectors)) - 300
    expected = []
    for query_index in range(0, len(ids), 10):
        candidates = list(zip(-vectors @ vectors[query_index], ids, strict=True))
        del candidates[query_index]
        ranked = enumerate(sorted(candidates)[:7], start=1)
        expected += [
            (ids[query_index], rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in ranked
        ]
    records = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    queries_df = with_conflicting_columns(
        create_local_dataframe(spark, records[::10], SCHEMA)
    )
    corpus_df = with_conflicting_columns(create_local_dataframe(spark, records, SCHEMA))
    assert_same_rows(
        top_k_search(queries_df, corpus_df, 7, "vec_id", "vector", *blocks), expected
    )


def test_edge_case_vectors_have_defined_scores(spark):
    records = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (3, []),
        (4, [2**62, 2**62]),
        (5, [2**60 + 1]),
    ]
    invalid_records = [(6, None), (7, [1, None]), (None, [9, 9])]
    df = create_local_dataframe(spark, records + invalid_records, SCHEMA)
    expected = [(1, 1, 4, 2**63 - 1), (1, 2, 5, 2**61 + 2), (1, 3, 2, 10), (1, 4, 3, 0)]
    assert_same_rows(top_k_search(df.filter("vec_id IN (1, 6, 7)"), df, 20), expected)
    assert top_k_search(df, df.limit(0), 3).isEmpty()
    assert top_k_search(df.limit(0), df, 3).isEmpty()


def test_query_matches_reference_sql(spark, sample_data, tmp_path):
    edge_cases = [
        [0.5, -0.01],
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        None,
        [-1, 3],
        [0.5, -0.01],
    ]
    edge_case_dir = write_tables(
        tmp_path, embeddings=[(20 * i, vector) for i, vector in enumerate(edge_cases)]
    )
    for data_dir in (sample_data, edge_case_dir):
        result_df = queries.nearest_vectors(spark, data_dir)
        assert_matches_sql(result_df, definitions.NEAREST_VECTORS, data_dir)
