"""Batched lookups of corpus-wide statistics that avoid shuffling one row per key.

A task sends each of its distinct keys once to the key's bucket (:func:`build_requests`). The bucket
aggregates the requests from all senders and responds in request order (:func:`build_responses`),
so responses do not need to include the keys (:func:`gather_responses`). Even a hot key produces at
most one entry per sender. Spark shuffles the rows, first by ``bucket`` and then by ``sender``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillwise.llm import arrays, packing

ROUTING_SCHEMA = "sender bigint, bucket bigint"


def build_requests(
    sender: int, buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build one request row per bucket, containing that bucket's values from each column.

    Numeric values are packed and words are joined. The first column must be numeric.
    """
    order = _argsort_by_bucket(buckets)
    sizes = np.bincount(buckets)
    bucket_ids = np.flatnonzero(sizes)

    def pack_by_bucket(values: np.ndarray | pa.Array) -> pa.Array:
        pack_fn = arrays.join_words if isinstance(values, pa.Array) else packing.pack
        return pack_fn(values.take(order), sizes[bucket_ids])

    packed = {name: pack_by_bucket(values) for name, values in columns.items()}
    return pa.table(
        {"sender": np.full(len(bucket_ids), sender), "bucket": bucket_ids, **packed}
    )


def build_responses(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Pack columns holding one value per requested key into one response row per sender."""
    sizes = packing.sizes(requests.column(2))
    packed = {name: packing.pack(values, sizes) for name, values in columns.items()}
    return pa.table(
        {"sender": requests["sender"], "bucket": requests["bucket"], **packed}
    )


def gather_responses(
    responses: pa.Table,
    buckets: np.ndarray,
    *col_names: str,
    unpack: Callable = packing.unpack
) -> list[np.ndarray]:
    """Unpack a sender's response columns and restore its original key order."""
    order = _argsort_by_bucket(buckets)
    sorted_responses = responses.sort_by("bucket")
    columns = []
    for values in (unpack(sorted_responses[name]) for name in col_names):
        columns.append(np.empty_like(values))
        columns[-1][order] = values
    return columns


def with_local_row(table: pa.Table, **columns: object) -> pa.Table:
    """Append a row of task-local state that is not sent to any bucket. Arrays are packed."""
    state = {
        n: packing.pack(v) if isinstance(v, np.ndarray) else [v]
        for n, v in columns.items()
    }
    return pa.concat_tables([table, pa.table(state)], promote_options="default")


def _argsort_by_bucket(buckets: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy uses radix sort for narrow integer types.
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
