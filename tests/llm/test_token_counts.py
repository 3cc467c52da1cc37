"""Tests for token counting, using the tokenizers library as the reference."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, rows
from tillwise.llm import queries
from tillwise.llm.token_counts import TokenCounter, count_tokens, read_tokenizer
from tillwise.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(**read_tokenizer(path))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab'! \n"), min_size=1))
def test_token_counter_matches_reference_tokenizer(counter, expected, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [*map(expected, texts)]


def test_counts_edge_case_long_and_duplicate_rows_without_shuffle(
    spark, path, expected
):
    long_text = generate_prose(Random(1), 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "".join(filter(str.isalpha, long_text)),
        "a" * 5001,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    counts_df = count_tokens(docs_df.union(docs_df), path)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), 2 * [*enumerate(map(expected, texts))]
    )
    assert preserves_conflicting_columns(counts_df)
    assert "Exchange" not in get_final_plan(counts_df)
    assert count_tokens(make_documents(spark, []), path).isEmpty()


def test_query_reports_byte_count_and_overflow(spark, sample_data, expected):
    docs = rows(queries.read_table(spark, sample_data, "documents"), "doc_id", "text")
    expected_rows = [
        (doc_id, len(text.encode()), expected(text), expected(text) > 2048)
        for doc_id, text in docs
    ]
    assert sorted(rows(queries.token_counts(spark, sample_data))) == sorted(
        expected_rows
    )


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("any.json")
