"""Exact top-k inner product search, pruned by multi-resolution segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum over
segments of length * ((difference of means) ** 2 + (difference of standard deviations) ** 2) (Hwang,
Han and Ahn, 2012). Since 2 q.x = |q| ** 2 + |x| ** 2 - distance ** 2, this gives an upper bound on
the score. The bound is refined from coarse to fine, and only unpruned pairs are scored exactly.

Queries and candidates are hash-partitioned into blocks. A task processes one block of each at a
time, so neither side has to fit in memory or be broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm import arrays

_QUERIES_PER_STEP = 128
_PAIRS_PER_STEP = 1024
_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    values = column(vector).cast("array<double>")
    all_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Keys and components must be integers. Ties are broken by the smaller key, and a query never
    matches its own key. Rows with a null key, vector or component are dropped, and rows are
    deduplicated by key, keeping the lexicographically smallest vector. Short vectors are
    zero-padded. Scores are clamped to the int64 range. The block sizes bound per-task memory and
    do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries, valid_candidates = (
        _select_valid_vectors(df, key, vector) for df in (queries, candidates)
    )
    num_blocks = {
        "query_block": max(math.ceil(valid_queries.count() / query_block), 1),
        "candidate_block": max(
            math.ceil(valid_candidates.count() / candidate_block), 1
        ),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        return (
            df.withColumn(hash_col, F.pmod(F.hash("id"), F.lit(num_blocks[hash_col])))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(num_blocks[replica_col] - 1))),
            )
            .repartition(min(math.prod(num_blocks.values()), 100_000), *num_blocks)
            .groupBy(*num_blocks)
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        matches = [np.zeros((3, 0), np.int64), *_search_tile(left, right, k)]
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(valid_queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(valid_candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its length.

    Each output row has the same L2 norm as its vector, and the distance between two rows is at most
    that between their vectors. Their inner product is thus an upper bound on that of the vectors.
    """
    segments = np.array_split(vectors.astype(np.float64), num_segments, axis=1)
    scales = np.sqrt([segment.shape[1] for segment in segments])
    means = np.column_stack([segment.mean(axis=1) for segment in segments])
    stddevs = np.column_stack([segment.std(axis=1) for segment in segments])
    return np.hstack([means * scales, stddevs * scales])


def get_segment_counts(width: int) -> list[int]:
    """Return segment counts from coarse to fine. The finest has two components per segment."""
    finest = max(width // 2, 1)
    return sorted({max(finest // 16, 1), max(finest // 4, 1), finest})


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        column(key).cast("bigint").alias("id"),
        column(vector).cast("array<bigint>").alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


class _Block(NamedTuple):
    """A block of vectors with their ids and segment statistics at each resolution.

    The statistics include an extra column that adds a margin for rounding error to each bound.
    """

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int, kind: type) -> "_Block":
        vectors = np.zeros((len(table), width), kind)
        has_value = np.arange(width) < arrays.list_lengths(table["vector"])[:, None]
        vectors[has_value] = arrays.flat(table["vector"])
        stats_by_level = (
            segment_statistics(vectors, count) for count in get_segment_counts(width)
        )
        levels = [
            np.column_stack([stats, 1e-5 * np.linalg.norm(stats, axis=1)])
            for stats in stats_by_level
        ]
        return cls(table["id"].to_numpy(), vectors, levels)

    def part(self, start: int, stop: int) -> "_Block":
        rows = slice(start, stop)
        return _Block(
            self.ids[rows], self.vectors[rows], [level[rows] for level in self.levels]
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` within one tile, as (query id, candidate id, score) arrays."""
    vector_columns = (queries["vector"], candidates["vector"])
    width = max(int(arrays.list_lengths(col).max(initial=1)) for col in vector_columns)
    max_magnitudes = (
        np.abs(arrays.flat(col), dtype=float).max(initial=1) for col in vector_columns
    )
    # Use the fastest dtype that represents every inner product exactly.
    score_bound = width * math.prod(max_magnitudes)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.int64 if score_bound < 2**62 else object
    )
    query_block = _Block.of(queries, width, dtype)
    candidate_block = _Block.of(candidates, width, dtype)

    for query_start in range(0, len(queries), _QUERIES_PER_STEP):
        query_batch = query_block.part(query_start, query_start + _QUERIES_PER_STEP)
        top_k = np.zeros((3, 0), np.int64)
        thresholds = np.full(len(query_batch.ids), -np.inf)
        start = 0
        # Candidate batches double in size. Each is pruned with the thresholds from earlier batches.
        while start < len(candidates):
            candidate_batch = candidate_block.part(start, 2 * start + 4 * k)
            query_indices, candidate_indices = _prune_candidates(
                query_batch, candidate_batch, thresholds
            )
            scores = _compute_exact_scores(
                query_batch.vectors,
                candidate_batch.vectors,
                query_indices,
                candidate_indices,
            )
            match_indices = np.flatnonzero(scores >= thresholds[query_indices])
            matches = np.stack(
                [
                    query_indices[match_indices],
                    candidate_batch.ids[candidate_indices[match_indices]],
                    scores[match_indices],
                ]
            )
            top_k, thresholds = _select_top_k(
                np.hstack([top_k, matches]), thresholds, k
            )
            start += len(candidate_batch.ids)
        yield np.stack([query_batch.ids[top_k[0]], *top_k[1:]])


def _prune_candidates(
    queries: _Block, candidates: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the query's threshold at every resolution.

    Candidates that are pruned for all queries are skipped at finer resolutions.
    """
    keep_mask = queries.ids[:, None] != candidates.ids
    candidate_indices = np.arange(len(candidates.ids))
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        keep_mask &= (
            query_stats @ candidate_stats[candidate_indices].T >= thresholds[:, None]
        )
        if not (is_active := keep_mask.any(axis=0)).all():
            keep_mask = keep_mask.compress(is_active, axis=1)
            candidate_indices = candidate_indices[is_active]
    query_indices = arrays.row_indices(keep_mask.sum(axis=1))
    return (
        query_indices,
        candidate_indices[
            np.flatnonzero(keep_mask) - query_indices * len(candidate_indices)
        ],
    )


def _compute_exact_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_indices), candidates.dtype)
    for start in range(0, len(query_indices), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        pairs = queries.take(query_indices[chunk], axis=0), candidates.take(
            candidate_indices[chunk], axis=0
        )
        scores[chunk] = np.einsum("ij,ij->i", *pairs)
    return scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _select_top_k(
    matches: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` (query index, candidate id, score) and updated threshold."""
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    ranks = arrays.positions_in_row(np.bincount(matches[0], minlength=len(thresholds)))
    kth_matches = matches[:, ranks == k - 1]
    thresholds = thresholds.copy()
    thresholds[kth_matches[0]] = kth_matches[2]
    return matches[:, ranks < k], thresholds
