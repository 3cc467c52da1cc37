"""NumPy and Arrow helpers for code that runs on executors.

A *ragged* array is represented as a flat array of values plus the length of each row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: a ragged array of ``codes`` indexing the ``distinct`` words."""

    codes: np.ndarray
    lengths: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    encoded = pc.dictionary_encode(
        words if non_empty.all() else words.filter(non_empty)
    )
    lengths = row_sums(non_empty, list_lengths(word_lists))
    return EncodedWords(encoded.indices.to_numpy(), lengths, encoded.dictionary)


def row_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    offsets = row_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row of integers, or 0 for an empty row."""
    return np.diff(row_offsets(values)[row_offsets(lengths)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten numeric lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def flatten_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all string or binary values."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(row_offsets(lengths), pa.int32()), values)


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array of bytes to Arrow binary values."""
    buffers = [None, pa.py_buffer(row_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a matrix to an Arrow list."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Join each row of a ragged array of words into a space-separated string."""
    return pc.binary_join(to_lists(words, lengths), " ")


def split_joined_words(texts: pa.ChunkedArray) -> pa.Array:
    """Split :func:`join_words` output into a flat array. An empty string yields one empty word."""
    return pc.split_pattern(texts.combine_chunks().cast(pa.string()), " ").flatten()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def hash_keys(*keys: np.ndarray | int) -> np.ndarray:
    """Return an unsigned 64-bit hash of each tuple of integers. The first key must be an array."""
    state = np.uint64(0)
    for key in keys:
        # The increment and multipliers of the SplitMix64 generator.
        state = (state ^ np.asarray(key).astype(np.uint64)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative values as their zero-based dense ranks.

    Returns the codes and, for each distinct code, the index of one occurrence.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting with the indices packed into the low bits is several times faster than argsort.
        sorted_values = values.astype(np.int64) << index_bits
        sorted_values |= np.arange(len(values))
        sorted_values.sort()
        order = sorted_values & ((1 << index_bits) - 1)
        sorted_values >>= index_bits
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return codes, order[is_first]


def factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`factorize_values` to (left, right) pairs in lexicographic order."""
    if max(left.max(initial=0), right.max(initial=0)) >> 31:
        left = factorize_values(left)[0]
        right = factorize_values(right)[0]
    pair_keys = np.multiply(left, int(right.max(initial=0)) + 1, dtype=np.int64)
    pair_keys += right
    return factorize_values(pair_keys)
