"""Tests for the Jaccard join and near-duplicate clustering against a brute-force reference."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import definitions, jaccard_join, queries
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tillwise.llm.shingles import SimilarityConfig
from tillwise.llm.workspace import Workspace
from tillwise.operators.columns import create_local_dataframe


def get_shingles(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    return shingle_sets, {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and len(a & b) >= threshold * len(a | b)
    }


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_texts():
    """Generate duplicates, edit chains, a shared passage and pairs just above and below the threshold."""
    rng = Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two  WORDS", "two\nwords", "É", "é"]
    for _ in range(12):
        variants = [generate_prose(rng, rng.randrange(3, 90)).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            num_removed = rng.randrange(3)
            words[start : start + num_removed] = rng.choices("xyz", k=rng.randrange(3))
            variants.append(words)
        texts += map(" ".join, variants)
    passage = generate_prose(rng, 60)
    texts += [f"{generate_prose(rng, rng.randrange(14))} {passage}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [" ".join(map(str, range(size))) for size in (19, 20, 23, 24, 5000, 5600)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(), SimilarityConfig(1, 0.5)],
)
def test_clusters_match_brute_force_components(
    spark, many_tasks, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "_SLICE_GROUPS", 4)
    texts = make_near_duplicate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, similarity)
    component_ids = reference_components(range(len(texts)), edges)
    docs = with_conflicting_columns(make_documents(spark, texts), "size")
    clusters_df = cluster_near_duplicates(docs, similarity, shard_bytes=20_000)
    assert_same_rows(
        clusters_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in component_ids
        ],
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(3, 0.7)
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts), similarity)
    text_id_by_doc = dict(rows(members_df, "doc_id", "text_id"))
    expected = {
        (*sorted((text_id_by_doc[a], text_id_by_doc[b])), jaccard)
        for (a, b), jaccard in brute_force_similar_pairs(texts, similarity)[1].items()
        if words_of(texts[a]) != words_of(texts[b])
    }
    assert_same_rows(pairs_df, expected)
    assert all(
        words_of(texts[doc_id]) == words_of(texts[text_id_by_doc[doc_id]])
        for doc_id in range(len(texts))
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._Corpus.verify
    pair_counts = []

    def verify_spy(corpus, pairs):
        pair_counts.append(pairs.count())
        return original_verify(corpus, pairs)

    monkeypatch.setattr(jaccard_join._Corpus, "verify", verify_spy)
    words = generate_prose(Random(5), 150).split()
    texts = [
        " ".join([*words[: i % 150], f"own{i}", *words[i % 150 :]]) for i in range(900)
    ]
    assert set(
        rows(cluster_near_duplicates(make_documents(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 10 * len(texts)


def test_treats_duplicate_rows_consistently_and_keeps_null_keys(spark):
    records = [
        (7, "a b"),
        (7, "a b"),
        (9, "A  b"),
        (9, "A  b"),
        (None, "a b"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, records, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(7,), (7,), (None,), (3,), (4,)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_has_no_near_duplicates(spark, texts):
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert_same_rows(clusters_df, [(doc_id, 0, doc_id) for doc_id in range(len(texts))])


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = Random(6)
    edges = [*pairwise(rng.sample(range(60), 60)), (5, 5)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace() as workspace:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), workspace
        )
        assert_same_rows(
            components_df,
            [pair for pair in component_ids.items() if pair[0] != pair[1]],
        )


def test_query_matches_sql(spark, sample_data):
    clusters_df = queries.near_duplicate_classes(spark, sample_data)
    corpora.assert_matches_sql(
        clusters_df, definitions.NEAR_DUPLICATE_CLASSES, sample_data
    )
