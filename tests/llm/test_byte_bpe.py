"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import struct
from hashlib import sha256
from itertools import batched
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows
from tillwise.llm import byte_bpe, queries
from tillwise.llm.vocabularies import resolve_vocabulary_path
from tillwise.operators.columns import create_local_dataframe


def make_reference_encoder(path):
    ranks = byte_bpe.read_ranks(path)
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.BYTE_RANKS)


@pytest.fixture(
    scope="module", params=[queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def agrees(request):
    path = resolve_vocabulary_path(request.param)
    encoder = byte_bpe.Encoder(*byte_bpe.build_merge_tables(byte_bpe.read_ranks(path)))
    reference_encode = make_reference_encoder(path)
    return lambda texts: encoder.encode(pa.array(texts)).to_pylist() == [
        *map(reference_encode, texts)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab=. \n0"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(agrees, texts):
    assert agrees(texts)


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(agrees):
    # A contraction is a pre-token after a letter or number, but not after any other character.
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    assert agrees(
        ["".join(f"{c}'s{c}1 " for c in batch) for batch in batched(characters, 500)]
    )


def test_encodes_long_pre_tokens_when_cache_is_full(agrees, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_IDS", 10)
    letters = "".join(Random(2).choices("etaoinshrdlu", k=50_000))
    for texts in ([letters, "word"], ["=" * 9999, "a" * 4097, "word", "漢" * 999]):
        assert agrees(texts)


def test_rank_queue_pops_lowest_rank_with_interleaved_pushes():
    queue = byte_bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64]), np.array([1, 2, 3, 4]))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [2, 4])
    queue.push(np.array([0, 4097]), np.array([5, 6]))
    assert [queue.pop()[0] for _ in range(4)] == [0, 4096, 4097, 299_999]
    assert not queue


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_long_and_duplicate_rows(spark, path, packed):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 30_000)]
    reference_encode = make_reference_encoder(path)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs.union(docs), path, packed=packed), path
    )
    actual = rows(decoded_df, "text", "token_ids", "n_tokens", "decoded")
    assert len(actual) == 2 * len(texts)
    for text, ids, n_tokens, decoded in actual:
        ids = np.frombuffer(ids, "<u4").tolist() if packed else ids
        assert (ids, n_tokens, decoded.decode()) == (
            reference_encode(text),
            len(ids),
            text or "",
        )
    assert preserves_conflicting_columns(decoded_df)
    assert "Exchange" not in get_final_plan(decoded_df)
    assert byte_bpe.decode(
        byte_bpe.encode(make_documents(spark, []), path), path
    ).isEmpty()


def test_unknown_ids_decode_to_null(spark, path):
    cases = [
        ([64, 65], b"ab"),
        (None, b""),
        ([64, None], None),
        ([-1], None),
        ([10**6], None),
    ]
    df = create_local_dataframe(
        spark, [(ids,) for ids, _ in cases], "token_ids array<int>"
    )
    assert rows(byte_bpe.decode(df, path)) == cases


def test_query_returns_token_and_text_digests(spark, sample_data, path):
    reference_encode = make_reference_encoder(path)
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, sample_data, "documents"), "doc_id", "text"
    ):
        ids = reference_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert sorted(rows(queries.encoding_digests(spark, sample_data))) == sorted(
        expected
    )
