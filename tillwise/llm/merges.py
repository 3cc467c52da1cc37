"""Shared BPE utilities for vectorized merge rank lookup and resolving overlapping pairs."""

import numpy as np

from tillwise.llm.arrays import positions_in_row

NO_MERGE = np.iinfo(np.int32).max


class PairRanks:
    """Lookup table from symbol pairs to their merge ranks."""

    def __init__(
        self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray
    ) -> None:
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], NO_MERGE).astype(np.int32)

    def find(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or :data:`NO_MERGE` if it is not in the table."""
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], NO_MERGE
        )


def drop_overlapping_pairs(
    left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the left indices of the pairs to merge, given pairs in ascending order.

    In a run of overlapping pairs, as in ``aaaa``, every other pair is kept, starting from the left.
    """
    run_starts = np.flatnonzero(left_indices != np.roll(right_indices, 1))
    return left_indices[
        positions_in_row(np.diff(run_starts, append=len(left_indices))) % 2 == 0
    ]
