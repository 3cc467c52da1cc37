"""Tests for exact deduplication against a pure-Python group-by."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, rows
from tillwise.llm import definitions, queries
from tillwise.llm.exact_dedup import build_directory, drop_duplicates, mark_duplicates
from tillwise.operators.columns import create_local_dataframe


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_groups_by_exact_bytes_despite_hash_collisions(spark, many_tasks, hash_bits):
    similar_texts = [
        "Word",
        "word ",
        "é",
        "e\u0301",
        "x" * 300_000,
        "x" * 300_000,
        "x" * 299_999 + "y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *similar_texts,
        *(f"text {i % 70}" for i in range(100)),
        *["hot"] * 60,
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "kept")
    marked_df = mark_duplicates(docs, bucket_bytes=100_000, hash_bits=hash_bits)
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert preserves_conflicting_columns(marked_df)


def test_splits_oversized_buckets_and_spreads_hot_keys(spark):
    text_col = F.when(F.col("id") % 3 == 0, "hot!").otherwise(
        F.col("id").cast("string")
    )
    skewed_df = spark.range(6000).select(
        F.col("id").alias("key"), text_col.alias("text")
    )
    skewed_df = skewed_df.withColumn("hash", F.xxhash64("text"))
    directory = build_directory(skewed_df, bucket_bytes=4500)
    depths = {depth for (depth,) in rows(directory.slots, "depth")}
    assert len(depths) > 1 and max(depths) == directory.depth
    assert sorted(rows(directory.slots, "slot")) == [
        (slot,) for slot in range(2**directory.depth)
    ]
    rows_per_owner = dict(rows(directory.route(skewed_df).groupBy("owner").count()))
    assert sum(rows_per_owner.values()) == 6000
    assert max(rows_per_owner.values()) < 250


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_keys(spark):
    records = [(1, "a"), (None, "a"), (3, ""), (4, None), *[(2, "a"), (None, "b")] * 2]
    docs = create_local_dataframe(spark, records, "doc_id bigint, text string")
    assert_same_rows(drop_duplicates(docs), [(2, "a"), (None, "b"), (4, None)])


def test_empty_input_returns_empty_result(spark):
    assert mark_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_data):
    marked_df = queries.exact_duplicates(spark, sample_data)
    assert_matches_sql(marked_df, definitions.EXACT_DUPLICATES, sample_data)
    assert "Python" not in get_final_plan(marked_df)
