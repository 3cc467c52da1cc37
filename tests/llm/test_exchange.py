"""Tests for array packing and the request/response exchange between senders and buckets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import arrays, exchange, packing

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS | st.lists(st.integers(-(2**63), 5)), min_size=1))
def test_values_of_mixed_widths_unpack_in_order(rows):
    packed = pa.chunked_array([packing.pack(np.array(row, np.int64)) for row in rows])
    assert packing.unpack(packed).tolist() == [value for row in rows for value in row]
    assert packing.sizes(packed).tolist() == [*map(len, rows)]


@settings(deadline=None, database=None, derandomize=True)
@given(NUMBERS)
def test_factorize_pairs_assigns_codes_in_sorted_order(values):
    pairs = list(zip(values, reversed(values), strict=True))
    codes, unique_indices = arrays.factorize_pairs(
        *np.array([values, values[::-1]], np.int64)
    )
    assert [pairs[i] for i in unique_indices] == sorted(set(pairs))
    assert [pairs[i] for i in unique_indices[codes]] == pairs


def test_each_sender_receives_responses_in_request_order():
    keys_by_sender = {7: np.array([5, 70_000, 2, 9]), 8: np.array([3, 4])}
    requests = pa.concat_tables(
        exchange.build_requests(sender, keys % 3, keys=keys)
        for sender, keys in keys_by_sender.items()
    )
    buckets = (requests.filter(pc.field("bucket") == bucket) for bucket in (2, 0, 1))
    responses = pa.concat_tables(
        exchange.build_responses(rows, twice=2 * packing.unpack(rows["keys"]))
        for rows in buckets
    )
    for sender, keys in keys_by_sender.items():
        (actual,) = exchange.gather_responses(
            responses.filter(pc.field("sender") == sender), keys % 3, "twice"
        )
        assert actual.tolist() == (2 * keys).tolist()
