"""BPE token counting with vectorised merges.

The pre-tokens of a batch are stored in one ragged array of symbols. Each step merges the
lowest-ranked pair of every sequence at once. A sequence's count is final when no merge applies.
"""

import json
import re
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tillwise.llm.arrays import row_offsets, row_sums, split_words
from tillwise.llm.batches import map_slices, sanitize_text
from tillwise.llm.merges import NO_MERGE, PairRanks, drop_overlapping_pairs

_WORDS_PER_MERGE = 20_000
# Limits on the per-task token count cache: number of words and maximum word length.
_MEMO_WORDS, _MEMO_WORD_LENGTH = 400_000, 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text, using a ``tokenizers`` JSON file.

    The file must define a BPE tokenizer that drops whitespace. No special tokens are added, and one
    that appears literally in a text counts as one token. Null and blank texts have zero tokens.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output.
    """
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    counts = map_slices(
        sanitize_text(text),
        lambda: TokenCounter(**broadcast_args.value).count,
        "bigint",
        4 << 20,
    )
    return docs.withColumn("n_tokens", counts)


def read_tokenizer(path: str | Path) -> dict:
    """Load the keyword arguments for :class:`TokenCounter` from a tokenizer file.

    Raises ``ValueError`` for unsupported tokenizers, which would give incorrect counts.
    """
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or model.get("unk_token")
    ):
        raise ValueError(f"{path} is not a plain BPE")
    if (
        tokenizer.encode(" \t\n", add_special_tokens=False).ids
        or not tokenizer.pre_tokenizer
    ):
        raise ValueError(f"{path} does not drop white space")
    if any(
        t["normalized"] or t["single_word"] or len(t["content"].split()) > 1
        for t in added_tokens
    ):
        raise ValueError(f"{path} has added tokens that are not plain strings")

    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)
    merge_rank_by_id = np.full(max(vocab.values()) + 1, -1)
    merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
    if (merge_rank_by_id[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} has merges that rank before their own parts")

    chars = [token for token in vocab if len(token) == 1]
    alphabet = np.zeros((2, max(map(ord, chars)) + 1), np.int32)
    for char in chars:
        alphabet[:, ord(char)] = vocab[char], vocab[char + suffix]
    return {
        "normalizer": tokenizer.normalizer,
        "pre_tokenizer": tokenizer.pre_tokenizer,
        "specials": [token["content"] for token in added_tokens],
        "alphabet": alphabet,
        "merges": merges,
    }


class MergeTable:
    """BPE merge rules, given in rank order as (left symbol, right symbol, merged symbol) rows."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = PairRanks(merges[:, 0], merges[:, 1], np.arange(len(merges)))
        self._merged = merges[:, 2].astype(np.int32)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty sequence after applying all merges."""
        counts = lengths.copy()
        sequence_ids = np.arange(len(lengths))
        is_last = np.zeros(len(symbols), bool)
        is_last[row_offsets(lengths)[1:] - 1] = True
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, is_last)
        while len(sequence_ids):
            starts = row_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks != NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            left_indices = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            left_indices = drop_overlapping_pairs(left_indices, left_indices + 1)

            symbols[left_indices + 1] = self._merged[ranks[left_indices]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[left_indices + 1] = True
            keep_mask[left_indices] = False
            counts[sequence_ids] -= np.diff(
                np.searchsorted(left_indices, starts), append=len(left_indices)
            )

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            sequence_ids = sequence_ids[is_active]
            lengths = counts[sequence_ids]
            merged_indices = np.flatnonzero(is_merged[keep_mask])
            changed_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[changed_indices] = self._ranks_at(changed_indices, symbols, is_last)
        return counts

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.find(
            symbols[indices], symbols.take(indices + 1, mode="clip")
        )
        return np.where(is_last[indices], NO_MERGE, ranks)


class TokenCounter:
    """Counts the tokens in texts, tokenizing each distinct word once.

    Words go through the tokenizer's own normalizer and pre-tokenizer, so their Unicode tables
    apply. ``alphabet`` maps code points to symbol ids: its first row is for non-final characters
    of a pre-token, and its second row is for the final character.
    """

    def __init__(
        self,
        normalizer: Normalizer | None,
        pre_tokenizer: PreTokenizer,
        specials: Sequence[str],
        alphabet: np.ndarray,
        merges: np.ndarray,
    ) -> None:
        self._normalize = normalizer.normalize_str if normalizer is not None else str
        self._pre_tokenize = pre_tokenizer.pre_tokenize_str
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._inner_symbols, self._final_symbols = alphabet
        self._merges = MergeTable(merges)
        self._memo: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words = split_words(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._memo.get(word, -1) for word in distinct_words], np.int64
        )
        for indices in map(
            list, batched(np.flatnonzero(counts < 0).tolist(), _WORDS_PER_MERGE)
        ):
            counts[indices] = self._count_words(distinct_words[indices])
            if len(self._memo) < _MEMO_WORDS:
                new_entries = zip(
                    distinct_words[indices], counts[indices].tolist(), strict=True
                )
                self._memo.update(
                    item for item in new_entries if len(item[0]) <= _MEMO_WORD_LENGTH
                )
        return pa.array(row_sums(counts[words.codes], words.lengths))

    def _count_words(self, words: Sequence[str]) -> np.ndarray:
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            parts = self._specials.split(word)
            for part in parts:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalize(part))
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)

        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols[code_points]
        ends = row_offsets(lengths)[1:] - 1
        symbols[ends] = self._final_symbols[code_points[ends]]
        token_counts = self._merges.surviving_symbols(symbols, lengths)
        return row_sums(token_counts, np.diff(offsets)) + special_counts
