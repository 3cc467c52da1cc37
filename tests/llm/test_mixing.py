"""Tests for source mixing against a reference water-filling implementation."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import queries
from tillwise.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    water_fill,
)
from tillwise.operators.columns import create_local_dataframe

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        level = remaining_budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = [
            source
            for source in uncapped_sources
            if level * weights[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        remaining_budget -= sum(targets[source] for source in capped_sources)
    return targets


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0.1, [20, 60, 20, 0]), (1, [20, 200, 780, 0]), (9, [20, 200, 1600, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    sources = [(10, 5.0), (100, 3.0), (800, 1.0), (90, 0.0)]
    sources_df = create_local_dataframe(
        spark, sources, "source_size bigint, weight double"
    )
    assert [
        row.target for row in water_fill(sources_df, budget, 2).collect()
    ] == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(spark, many_tasks):
    rng = Random(8)
    sources = ["", "B", "a10", "a9", "blank", "hot", "Ａ", "😀", None]
    doc_sources = rng.choices(sources, [1, 3, 9, 2, 0, 40, 4, 5, 6], k=20_000)
    records = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(doc_sources)
    ]
    records += [
        (-i, text, "B")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 30_000], start=2)
    ]
    records.append((-1, None, "blank"))
    doc_sizes = defaultdict(list)
    for _, text, source in records:
        doc_sizes[source].append(len(words_of(text)))
    source_sizes = {source: sum(sizes) for source, sizes in doc_sizes.items()}
    targets = reference_targets(
        source_sizes, dict(zip(sources, [5, 2, 1] * 3, strict=True)), 1.5, 2
    )

    docs = with_conflicting_columns(
        create_local_dataframe(spark, records, SCHEMA), "size"
    )
    plan_df = plan_mix(docs, queries.TRAINING_MIX)
    plan_rows = plan_df.collect()
    sampled_sizes = Counter()
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert len(plan_rows) == len(records) and preserves_conflicting_columns(
        plan_df.limit(5)
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(doc_sizes[source]) / 2
        for source in sources
    )
    repartitioned_plan_df = plan_mix(docs.repartition(5), queries.TRAINING_MIX)
    assert dict(rows(repartitioned_plan_df, "doc_id", "copies")) == {
        row.doc_id: row.copies for row in plan_rows
    }


def test_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    weighted_rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None)]
    docs = create_local_dataframe(
        spark, [*weighted_rows, (2, "d e f", "other")], SCHEMA
    )
    config = MixConfig(named_weights({"x": 1, None: 1}), budget=5, max_epochs=3)
    assert_same_rows(mix_sources(docs, config), weighted_rows * 3)


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(
        create_local_dataframe(spark, [], SCHEMA), queries.TRAINING_MIX
    ).isEmpty()


def test_query_samples_150_percent_of_corpus_size(spark, sample_data):
    sizes, sampled_sizes = zip(
        *rows(queries.source_mix(spark, sample_data), "size", "taken"), strict=True
    )
    assert sum(sampled_sizes) == pytest.approx(1.5 * sum(sizes), rel=0.03)
