"""Word shingling and prefix filtering for the document similarity join.

Shingles are sorted in one global order: by ascending document frequency, then by hash. Two
documents can only reach the similarity threshold if their prefixes in that order share a shingle.
Common passages sort last, which keeps them out of the prefixes.

Hashes are only used to order shingles and generate candidate pairs. Set sizes and overlaps are
computed exactly from the words.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays, exchange, packing
from tillwise.llm.shards import Shard

SKETCH_WORDS = 4

_PROFILE_SCHEMA = (
    "id bigint, size bigint, unshared bigint, prefix array<bigint>, sketch array<bigint>, "
    "words string"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard index of their ``width``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width``
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the most shingles a matching set can lack, plus one."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // denominator + 1

    def overlap(self, words: Column, other_words: Column) -> Column:
        """Count the shingles shared by two texts, each given as space-separated words."""
        width = self.width

        def build_shingle_set(text: str) -> set[tuple[str, ...]]:
            tokens = text.split(" ")
            return set(zip(*(tokens[k:] for k in range(width)), strict=False)) or {
                tuple(tokens)
            }

        def count_overlap(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=4)(build_shingle_set)
            pairs = zip(texts, other_texts, strict=True)
            return pa.array(
                (
                    len(get_shingles(a.as_py()) & get_shingles(b.as_py()))
                    for a, b in pairs
                ),
                pa.int64(),
            )

        return F.arrow_udf(count_overlap, "bigint").asNondeterministic()(
            words, other_words
        )


def profile_documents(
    stored_shards: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document, summarising its shingle set for the similarity join.

    ``size`` is the number of distinct shingles and ``unshared`` the number unique to the document.
    Unshared shingles sort first and are omitted from ``prefix``, so a document with an empty
    ``prefix`` cannot match. All other documents include their ``words`` and a ``sketch``, a bitmap
    in which each shared shingle toggles one bit.
    """
    buckets = max(stored_shards.count(), 1)
    by_shard = stored_shards.drop("counted", "counts").groupBy("shard")

    def request_frequencies(row: pa.Table) -> pa.Table:
        sets = _ShingleSets(row, similarity.width, buckets)
        counts = np.bincount(sets.members, minlength=len(sets.hashes))
        # The upper 32 hash bits select the bucket, so send only the lower 32. Shingles that collide
        # on both bucket and tag just share a combined count, so the global order stays consistent.
        tags = sets.hashes.astype(np.uint32)
        return exchange.build_requests(
            sets.shard.number, sets.buckets, tags=tags, counts=counts
        )

    def aggregate_frequencies(requests: pa.Table) -> pa.Table:
        tag_codes, _ = arrays.factorize_values(packing.unpack(requests["tags"]))
        totals = np.bincount(tag_codes, packing.unpack(requests["counts"]))
        return exchange.build_responses(
            requests, counts=totals.astype(np.int64)[tag_codes]
        )

    def profile_shard(row: pa.Table, responses: pa.Table) -> pa.Table:
        sets = _ShingleSets(row, similarity.width, buckets)
        return _build_profiles(
            row,
            sets,
            *exchange.gather_responses(responses, sets.buckets, "counts"),
            similarity,
        )

    frequencies = (
        by_shard.applyInArrow(
            request_frequencies,
            f"{exchange.ROUTING_SCHEMA}, {packing.schema('tags', 'counts')}",
        )
        .groupBy("bucket")
        .applyInArrow(
            aggregate_frequencies,
            f"{exchange.ROUTING_SCHEMA}, {packing.schema('counts')}",
        )
    )
    return by_shard.cogroup(frequencies.groupBy("sender")).applyInArrow(
        profile_shard, _PROFILE_SCHEMA
    )


class _ShingleSets:
    """A shard's distinct shingles. ``members`` is a ragged array of each document's shingle ids."""

    def __init__(self, row: pa.Table, width: int, buckets: int) -> None:
        self.shard = Shard.read(row)
        self.words = Shard.words_of(row)
        lengths = self.shard.lengths

        # Pad short texts to the shingle width with a dedicated padding code.
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
        pad_positions = np.repeat(
            arrays.row_offsets(lengths)[1:], padded_lengths - lengths
        )
        codes = np.insert(self.shard.codes, pad_positions, len(self.words))
        is_valid_start = np.ones(len(codes), bool)
        is_valid_start[
            arrays.row_offsets(padded_lengths[padded_lengths > 0])[1:, None]
            - np.arange(1, width)
        ] = False

        def filter_valid_starts(values: np.ndarray) -> np.ndarray:
            return values[is_valid_start[: len(values)]]

        shingle_ids, unique_indices = arrays.factorize_pairs(
            *map(filter_valid_starts, _shingle_key_pairs(codes, width))
        )
        word_hashes = np.append(arrays.hash_texts(self.words), 1)[codes]
        self.hashes = arrays.hash_keys(
            filter_valid_starts(_rolling_hashes(word_hashes, width))[unique_indices]
        )
        self.buckets = (self.hashes >> np.uint64(32)).astype(np.uint32) % buckets

        packed_keys = np.repeat(
            np.arange(len(lengths)) << 32, np.maximum(padded_lengths - width + 1, 0)
        )
        packed_keys |= shingle_ids
        packed_keys.sort()
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self.members = packed_keys.astype(np.int32)
        self.sizes = np.diff(
            np.searchsorted(packed_keys, np.arange(len(lengths) + 1) << 32)
        )


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each window of ``width`` words, modulo 2 ** 64."""
    window_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for offset in range(1, width):
        window_hashes *= 1_000_003
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
    return window_hashes


def _shingle_key_pairs(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision-free key of two integers for each window of ``width`` codes."""
    half_width = (width + 1) // 2
    half_codes = (
        codes
        if half_width == 1
        else arrays.factorize_pairs(*_shingle_key_pairs(codes, half_width))[0]
    )
    num_windows = max(len(codes) - width + 1, 0)
    return half_codes[:num_windows], half_codes[width - half_width :][:num_windows]


def _build_profiles(
    row: pa.Table,
    sets: _ShingleSets,
    frequencies: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Table:
    is_shared = frequencies[sets.members] > 1
    shared_counts = arrays.row_sums(is_shared, sets.sizes)
    unshared_counts = sets.sizes - shared_counts
    prefix_lengths = np.minimum(
        similarity.prefix_lengths(sets.sizes) - unshared_counts, shared_counts
    ).clip(0)
    is_candidate = prefix_lengths > 0

    shingle_ids = sets.members[is_shared & np.repeat(is_candidate, sets.sizes)]
    shared_counts *= is_candidate
    doc_indices = arrays.row_indices(shared_counts)
    hashes = sets.hashes[shingle_ids].view(np.int64)
    sorted_hashes = hashes[np.lexsort((hashes, frequencies[shingle_ids], doc_indices))]
    prefixes = sorted_hashes[
        arrays.positions_in_row(shared_counts) < prefix_lengths[doc_indices]
    ]

    sketches = np.zeros((len(shared_counts), SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches, (doc_indices, (hashes >> 6) % SKETCH_WORDS), 1 << (hashes & 63)
    )

    lengths = sets.shard.lengths
    words = sets.words.take(sets.shard.codes[np.repeat(is_candidate, lengths)])
    return pa.table(
        {
            "id": pc.list_flatten(row["ids"]),
            "size": sets.sizes,
            "unshared": unshared_counts,
            "prefix": arrays.to_lists(prefixes, prefix_lengths),
            "sketch": arrays.matrix_to_lists(sketches),
            "words": arrays.join_words(words, lengths * is_candidate),
        }
    )
