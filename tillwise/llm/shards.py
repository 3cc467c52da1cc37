"""Corpus storage as shards of dictionary-encoded words.

One row per word or n-gram would be many times the size of the corpus. Instead, each shard packs a
few megabytes of whole documents into one row, which a task processes with array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm import arrays, packing
from tillwise.llm.batches import iter_slices, sanitize_text

SHARD_BYTES = 8 << 20

_SHARD_SCHEMA = (
    "ids array<bigint>, counted array<boolean>, lengths array<bigint>, codes binary, "
    f"words string, {packing.schema('counts')}"
)
# Per-document overhead, added to the text length when sizing a shard.
_ROW_OVERHEAD_BYTES = 32


def make_shards(
    docs: DataFrame,
    key: str,
    text: str,
    shard_bytes: int,
    count_filter: Column | None = None,
) -> DataFrame:
    """Pack documents into shards without a shuffle. Store the result before use for stable ids.

    Text is split on ASCII whitespace and only A-Z is lowercased. ``words`` holds the shard's
    distinct words, each prefixed with a space. ``counts`` holds each word's number of occurrences
    in the documents that match ``count_filter`` (all documents by default).
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in batches:
            row_bytes = arrays.byte_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES
            for chunk in iter_slices(row_bytes, shard_bytes // 8, len(row_bytes)):
                pending.append(batch[chunk])
                pending_bytes += row_bytes[chunk].sum()
                if pending_bytes >= shard_bytes:
                    yield _encode_shard(pa.concat_batches(pending))
                    pending, pending_bytes = [], 0
        if pending:
            yield _encode_shard(pa.concat_batches(pending))

    is_counted = (
        F.lit(True) if count_filter is None else F.coalesce(count_filter, F.lit(False))
    )
    prepared_docs = docs.select(
        column(key).cast("bigint").alias("id"),
        is_counted.alias("counted"),
        sanitize_text(text).alias("text"),
    )
    return prepared_docs.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )


class Shard(NamedTuple):
    """The documents of a stored shard, as a ragged array of codes that index its ``words``."""

    number: int
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, row: pa.Table) -> "Shard":
        """Decode a shard from a single-row table."""
        lengths = arrays.flat(row["lengths"])
        byte_planes = pa.decompress(
            row["codes"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        return cls(row["shard"][0].as_py(), codes, lengths)

    @staticmethod
    def words_of(row: pa.Table) -> pa.Array:
        """Return the shard's distinct words from a single-row table."""
        return arrays.split_joined_words(row["words"])[1:]


def _encode_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    codes, lengths, words = arrays.split_words(
        pc.ascii_lower(docs["text"].cast(pa.string()))
    )
    is_counted = np.repeat(docs["counted"].to_numpy(zero_copy_only=False), lengths)
    # Group bytes of equal significance (byte stream split) for much better compression.
    byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    padded_words = pa.concat_arrays([pa.array([""]), words])

    def to_single_row(values: np.ndarray | pa.Array) -> pa.Array:
        return arrays.to_lists(values, np.array([len(values)]))

    return pa.record_batch(
        {
            "ids": to_single_row(docs["id"]),
            "counted": to_single_row(docs["counted"]),
            "lengths": to_single_row(lengths),
            "codes": pa.array([pa.compress(byte_planes, "zstd", asbytes=True)]),
            "words": arrays.join_words(padded_words, np.array([len(padded_words)])),
            "counts": packing.pack(
                np.bincount(codes[is_counted], minlength=len(words))
            ),
        }
    )
