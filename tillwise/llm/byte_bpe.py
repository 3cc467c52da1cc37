"""Byte-level BPE encoding and decoding, with a hierarchical-bitmap queue of merge ranks.

A batch's uncached pre-tokens are stored in one linked list of symbols. Candidate pairs are queued
in buckets by rank, and the bitmaps track non-empty buckets. Find-first-set selects the next rank;
its stale entries are skipped and the rest are merged in one step. Each step visits only the
symbols involved in its merges, so encoding takes roughly linear time in the pre-token length.
"""

import base64
from collections import defaultdict
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm import arrays
from tillwise.llm.batches import BatchFunction, map_slices, sanitize_text
from tillwise.llm.merges import NO_MERGE, PairRanks, drop_overlapping_pairs
from tillwise.llm.pre_tokens import PreTokenizer

# The pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
# A task clears its pre-token cache once it holds more than this many token ids.
_MEMO_IDS = 1_500_000


def encode(
    docs_df: DataFrame,
    ranks_file: str | Path,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, using a ``.tiktoken`` ranks file.

    The ids are an array or, if ``packed``, binary little-endian unsigned 32-bit integers that
    trainers can memory-map. There are no special tokens. Null and empty texts yield no ids.
    Rows are encoded independently, without a shuffle, so duplicate rows are preserved.
    """
    merge_tables = docs_df.sparkSession.sparkContext.broadcast(
        build_merge_tables(read_ranks(ranks_file))
    )

    def make_batch_fn() -> BatchFunction:
        encoder = Encoder(*merge_tables.value, pattern)
        return (
            (lambda texts: _pack(encoder.encode(texts))) if packed else encoder.encode
        )

    ids = map_slices(
        sanitize_text(text),
        make_batch_fn,
        "binary" if packed else "array<int>",
        4 << 20,
    )
    n_tokens = (
        F.octet_length("token_ids") / _TOKEN_ID_DTYPE.itemsize
        if packed
        else F.size("token_ids")
    )
    return docs_df.withColumn("token_ids", ids).withColumn(
        "n_tokens", n_tokens.cast("bigint")
    )


def decode(
    encoded_df: DataFrame, ranks_file: str | Path, ids: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed column of token ids into a binary ``decoded`` column.

    Null and empty inputs decode to empty bytes. Rows with a null or unknown id decode to null.
    """
    id_to_token = {rank: token for token, rank in read_ranks(ranks_file).items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocab)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return _decode(
            batch if pa.types.is_list(batch.type) else _unpack(batch),
            broadcast_vocab.value,
        )

    return encoded_df.withColumn(
        "decoded", map_slices(column(ids), lambda: decode_batch, "binary")
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read each token's rank, which is also its id, from a ``.tiktoken`` file.

    Ranks must be in training order, with each merged token after its two constituent tokens.
    """
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def build_merge_tables(ranks: dict[bytes, int]) -> tuple[dict[bytes, int], np.ndarray]:
    """Return the ranks and a (left, right, merged) row per pair that concatenates to a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return ranks, np.array(merges, np.int64).reshape(-1, 3)


class RankQueue:
    """A priority queue of positions, with one bucket per rank.

    The first bitmap level has one bit per bucket. Each higher level has one bit per 64-bit word
    of the level below, and the top level is a single word.
    """

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) >> 6
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()][
            : len(ranks)
        ]
        stops = [*starts[1:], len(ranks)]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, stops, strict=False
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for bitmap in self._levels:
                    bitmap[index >> 6] |= 1 << (index & 63)
                    index >>= 6
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for bitmap in reversed(self._levels):
            first_set = (bitmap[rank] & -bitmap[rank]).bit_length() - 1
            rank = rank << 6 | first_set
        index = rank
        for bitmap in self._levels:
            index >>= 6
            bitmap[index] &= bitmap[index] - 1
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Encoder:
    """A BPE encoder that caches the token ids of each distinct pre-token."""

    def __init__(
        self, ranks: dict[bytes, int], merges: np.ndarray, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRanks(*merges.T)
        self._fence = max(ranks.values()) + 1
        self._split = PreTokenizer(pattern).split
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if len(self._ids.values) > _MEMO_IDS:
            self._forget()
        get_index = self._numbers.__getitem__
        cache_indices = [
            np.fromiter(map(get_index, pre_tokens), np.int32)
            for pre_tokens in self._split(texts)
        ]
        uncached = [
            pre_token.encode()
            for pre_token in islice(self._numbers, len(self._ids), None)
        ]
        self._ids = pa.concat_arrays([self._ids, self._merge(uncached)])
        id_lists = self._ids.take(np.concatenate(cache_indices))
        lengths = arrays.row_sums(
            arrays.list_lengths(id_lists), np.array([*map(len, cache_indices)])
        )
        return arrays.to_lists(id_lists.flatten(), lengths)

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _merge(self, pre_tokens: list[bytes]) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token."""
        symbols = self._first_symbols(pre_tokens)
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        queue = RankQueue(self._fence)

        def enqueue(positions: np.ndarray) -> None:
            pair_ranks = ranks[positions] = self._pairs.find(
                symbols[positions], symbols[next_pos[positions]]
            )
            mergeable = pair_ranks != NO_MERGE
            queue.push(pair_ranks[mergeable], positions[mergeable])

        for positions in np.array_split(next_pos[:-1] - 1, len(symbols) // 500_000 + 1):
            enqueue(positions)
        while queue:
            rank, left = queue.pop()
            left = left[ranks[left] == rank]
            if not len(left):
                continue
            if (ranks[next_pos[left]] == rank).any():
                left = np.unique(left)
                left = drop_overlapping_pairs(left, next_pos[left])
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = rank, -1, NO_MERGE
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            predecessors = prev_pos[left]
            enqueue(np.concatenate([left, predecessors[ranks[predecessors] != rank]]))

        symbols = symbols[symbols >= 0]
        is_sentinel = symbols == self._fence
        return arrays.to_lists(
            symbols[~is_sentinel], np.diff(np.flatnonzero(is_sentinel)) - 1
        )

    def _first_symbols(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return sentinel-delimited symbols: one per in-vocabulary pre-token, else one per byte."""
        token_ids = np.array(
            [self._ranks.get(pre_token, -1) for pre_token in pre_tokens], np.int32
        )
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self._byte_ids[bytearray().join(pre_tokens)]
        offsets = arrays.row_offsets(lengths)
        symbols[np.repeat(token_ids >= 0, lengths)] = -1
        symbols[offsets[:-1][token_ids >= 0]] = token_ids[token_ids >= 0]
        delimited = np.insert(symbols, offsets, self._fence)
        return delimited[delimited >= 0]


def _pack(id_lists: pa.ListArray) -> pa.Array:
    data = arrays.flat(id_lists).astype(_TOKEN_ID_DTYPE).view(np.uint8)
    return arrays.to_binary(
        data, arrays.list_lengths(id_lists) * _TOKEN_ID_DTYPE.itemsize
    )


def _unpack(packed: pa.Array) -> pa.ListArray:
    ids = arrays.flatten_bytes(packed).view(_TOKEN_ID_DTYPE).astype(np.int32)
    return arrays.to_lists(ids, arrays.byte_lengths(packed) // _TOKEN_ID_DTYPE.itemsize)


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode all ids in one lookup. Unknown ids map to the trailing null entry of ``tokens``."""
    unknown_id = len(tokens) - 1
    lengths = arrays.list_lengths(id_lists)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    sizes = arrays.row_sums(arrays.byte_lengths(token_bytes), lengths)
    is_invalid = (
        arrays.row_sums(token_bytes.is_null().to_numpy(zero_copy_only=False), lengths)
        > 0
    )
    decoded = arrays.to_binary(arrays.flatten_bytes(token_bytes), sizes)
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))
