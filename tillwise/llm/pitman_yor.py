"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the same corpus.

The model uses the Chinese restaurant franchise representation: each context word has a restaurant,
whose customers are the tokens that follow it and whose dishes are their token types. Each table
adds one customer to a shared parent restaurant, whose base distribution is uniform over the known
tokens plus one unknown token. Gibbs sweeps resample the table assignments at both levels, and
token probabilities are averaged over the final sweeps.

Nothing is pruned or broadcast. Words and bigrams are hash-partitioned into as many buckets as there
are shards. Bigrams are partitioned on both words to avoid skew, so even the most frequent context
is spread across all tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwise.llm import arrays, exchange, packing
from tillwise.llm.packing import unpack, unpack_floats
from tillwise.llm.restaurants import (
    END_TOKEN,
    Franchise,
    SamplerConfig,
    sample_franchise,
)
from tillwise.llm.shards import SHARD_BYTES, Shard, make_shards
from tillwise.llm.workspace import Workspace, persist_result

_SCORE_COLUMN_TYPES = {
    "doc_id": "bigint",
    "trained": "boolean",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}


def score_texts(
    docs: DataFrame,
    training: Column,
    config: SamplerConfig = SamplerConfig(),
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end
    token. Each output row contains:

    - ``doc_id``, the integer key, and ``trained``, whether the row was used for training;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens);
    - ``score``, the log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under an add-one smoothed unigram baseline.

    Null text is treated as empty and contains only the end token. Null keys are passed through,
    and duplicate rows are each trained on and scored. With no training rows, all tokens are unknown
    and score 0. The result is deterministic and independent of ``shard_bytes``, which bounds the
    memory used per task.
    """
    with Workspace() as workspace:
        with Workspace() as temp_workspace:
            raw_shards_df = temp_workspace.store(
                make_shards(docs, key, text, shard_bytes, training)
            )
            buckets = max(raw_shards_df.count(), 1)
            token_ids_df = workspace.store(_assign_token_ids(raw_shards_df, buckets))
            shards_df = workspace.store(raw_shards_df.drop("words", "counts"))
        lexicon_df = token_ids_df.filter("sender IS NOT NULL").drop("keys", "counts")
        vocabulary_df = token_ids_df.filter("sender IS NULL").select(
            "bucket", "keys", "counts"
        )

        corpus = _Corpus(shards_df, lexicon_df, buckets)
        franchise = sample_franchise(
            vocabulary_df, corpus.repeated_bigrams(), buckets, config, workspace
        )
        scores_df = corpus.score(
            franchise, workspace.store(corpus.bigram_weights(franchise))
        )
        train_tokens = F.lit(franchise.tokens).cast("bigint")
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return persist_result(
            scores_df.withColumns(
                {"train_tokens": train_tokens, "perplexity": perplexity}
            )
        )


def _assign_token_ids(shards_df: DataFrame, buckets: int) -> DataFrame:
    """Map each shard's local word indices (``slots``) to global token IDs (``tokens``).

    Slot 0 is the end token, followed by the shard's words. Each bucket also emits a row with the
    hash ``keys`` and training ``counts`` of its words. IDs are assigned in descending order of
    frequency, because smaller IDs take fewer bytes to shuffle.
    """

    def request_token_ids(row: pa.Table) -> pa.Table:
        # The end token is represented by the empty string.
        words = arrays.split_joined_words(row["words"])
        counts = np.append(arrays.flat(row["counted"]).sum(), unpack(row["counts"]))
        hashes = arrays.hash_texts(words)
        bucket_ids = np.append(END_TOKEN, hashes[1:] % buckets)
        slots = np.arange(len(words))
        columns = {"slots": slots, "words": words, "counts": counts}
        return exchange.build_requests(row["shard"][0].as_py(), bucket_ids, **columns)

    def resolve_token_ids(requests: pa.Table) -> pa.Table:
        bucket = requests["bucket"][0].as_py()
        words = arrays.split_joined_words(requests["words"]).dictionary_encode()
        word_indices = words.indices.to_numpy()
        counts = np.bincount(word_indices, unpack(requests["counts"])).astype(np.int64)
        order = np.lexsort((-counts, arrays.byte_lengths(words.dictionary) > 0))
        ids = (np.argsort(order) * buckets + bucket)[word_indices]
        # Sort each response by token ID: rare words have similar statistics, which compress well
        # when adjacent.
        _, by_id = arrays.factorize_pairs(
            arrays.row_indices(packing.sizes(requests["slots"])), ids
        )
        replies = exchange.build_responses(
            requests, slots=unpack(requests["slots"])[by_id], tokens=ids[by_id]
        )
        hashes = arrays.hash_texts(words.dictionary)
        return exchange.with_local_row(
            replies, bucket=bucket, keys=hashes[order], counts=counts[order]
        )

    base_schema = f"{exchange.ROUTING_SCHEMA}, {packing.schema('slots')}"
    return (
        shards_df.select("shard", "counted", "words", "counts")
        .groupBy("shard")
        .applyInArrow(
            request_token_ids,
            f"{base_schema}, words string, {packing.schema('counts')}",
        )
        .groupBy("bucket")
        .applyInArrow(
            resolve_token_ids,
            f"{base_schema}, {packing.schema('tokens', 'keys', 'counts')}",
        )
    )


@dataclass(frozen=True)
class _Corpus:
    """The materialized shards, their slot-to-token-ID mappings, and the bucket count."""

    shards: DataFrame
    lexicon: DataFrame
    buckets: int

    def repeated_bigrams(self) -> DataFrame:
        """Return each bucket's bigrams that occur more than once in training.

        The others have only one possible table assignment, so they need no sampling.
        """

        def filter_repeated(requests: pa.Table) -> pa.Table:
            _, contexts, dishes, counts = _aggregate_bigrams(requests)
            columns = {"contexts": contexts, "dishes": dishes, "customers": counts}
            repeated = {
                name: packing.pack(values[counts > 1])
                for name, values in columns.items()
            }
            return pa.table({"bucket": requests["bucket"][:1], **repeated})

        schema = f"bucket bigint, {packing.schema('contexts', 'dishes', 'customers')}"
        return self._questions().applyInArrow(filter_repeated, schema)

    def bigram_weights(self, franchise: Franchise) -> DataFrame:
        """Return each shard's discounted bigram counts: count - discount * mean table count."""
        discount = franchise.predictor.discount

        def compute_weights(requests: pa.Table, samples: pa.Table) -> pa.Table:
            bigram_indices, _, _, counts = _aggregate_bigrams(requests)
            table_counts = counts.astype(np.float64)
            table_counts[counts > 1] = (
                unpack(samples["tables"]).reshape(len(samples), -1).mean(0)
            )
            weights = (counts - discount * table_counts).astype(np.float32)
            return exchange.build_responses(requests, weights=weights[bigram_indices])

        grouped = self._questions().cogroup(franchise.seatings.groupBy("sender"))
        return grouped.applyInArrow(
            compute_weights, f"{exchange.ROUTING_SCHEMA}, {packing.schema('weights')}"
        )

    def score(self, franchise: Franchise, weights_df: DataFrame) -> DataFrame:
        """Sum the log probabilities of each document's tokens."""
        buckets = self.buckets
        predictor = franchise.predictor

        def score_shard(rows: pa.Table, words: pa.Table) -> pa.Table:
            row, replies = (
                rows.filter(pc.is_valid(rows[name])) for name in ("codes", "weights")
            )
            bigrams = _Bigrams(row, words, buckets)
            (counts,) = _gather_by_slot(words, ["counts"])
            word_params = _gather_by_slot(words, predictor.columns, unpack_floats)
            (weights,) = exchange.gather_responses(
                replies, bigrams.buckets, "weights", unpack=unpack_floats
            )
            doc_offsets = arrays.row_offsets(bigrams.lengths)[:-1]
            metrics = predictor.predict(
                counts, word_params, bigrams.contexts, bigrams.dishes, weights
            )
            doc_totals = (
                np.add.reduceat(values[bigrams.numbers], doc_offsets)
                for values in metrics
            )
            doc_cols = (pc.list_flatten(row[name]) for name in ("ids", "counted"))
            return pa.table(
                [*doc_cols, bigrams.lengths, *doc_totals], list(_SCORE_COLUMN_TYPES)
            )

        shard_weights_df = weights_df.withColumnRenamed("sender", "shard")
        return (
            self.shards.unionByName(shard_weights_df, allowMissingColumns=True)
            .groupBy("shard")
            .cogroup(franchise.describe(self.lexicon, buckets).groupBy("sender"))
            .applyInArrow(
                score_shard, ", ".join(map(" ".join, _SCORE_COLUMN_TYPES.items()))
            )
        )

    def _questions(self) -> GroupedData:
        """Build requests with each shard's distinct bigrams and training counts, grouped by bucket."""
        buckets = self.buckets

        def build_bigram_requests(row: pa.Table, words: pa.Table) -> pa.Table:
            bigrams = _Bigrams(row, words, buckets)
            train_mask = np.repeat(arrays.flat(row["counted"]), bigrams.lengths)
            counts = np.bincount(
                bigrams.numbers[train_mask], minlength=len(bigrams.buckets)
            )
            return exchange.build_requests(
                bigrams.shard,
                bigrams.buckets,
                contexts=bigrams.tokens[bigrams.contexts],
                dishes=bigrams.tokens[bigrams.dishes],
                counts=counts,
            )

        schema = f"{exchange.ROUTING_SCHEMA}, {packing.schema('contexts', 'dishes', 'counts')}"
        grouped = self.shards.groupBy("shard").cogroup(self.lexicon.groupBy("sender"))
        return grouped.applyInArrow(build_bigram_requests, schema).groupBy("bucket")


class _Bigrams:
    """A shard's distinct bigrams as slot pairs, and its texts as a ragged array of bigram indices.

    ``tokens`` maps each slot to its global token ID. Slot 0 is the end token, which also serves as
    the context for the first word of each text.
    """

    def __init__(self, row: pa.Table, words: pa.Table, buckets: int) -> None:
        self.shard, codes, lengths = Shard.read(row)
        (self.tokens,), self.lengths = _gather_by_slot(words, ["tokens"]), lengths + 1
        dishes = np.insert(codes + 1, arrays.row_offsets(lengths)[1:], 0)
        contexts = np.roll(dishes, 1)
        self.numbers, unique_indices = arrays.factorize_pairs(contexts, dishes)
        self.contexts = contexts[unique_indices]
        self.dishes = dishes[unique_indices]
        context_hashes, dish_hashes = (
            np.int32(arrays.hash_keys(self.tokens, i) % buckets) for i in (0, 1)
        )
        self.buckets = (
            context_hashes[self.contexts] + dish_hashes[self.dishes]
        ) % buckets


def _gather_by_slot(
    words: pa.Table, names: Sequence[str], unpack_fn: Callable = unpack
) -> list[np.ndarray]:
    slots = unpack(words["slots"])
    slot_order = np.empty_like(slots)
    slot_order[slots] = np.arange(len(slots))
    return [unpack_fn(words[name])[slot_order] for name in names]


def _aggregate_bigrams(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate a bucket's requested bigrams and sum their training counts.

    Return each requested bigram's index into the sorted distinct bigrams, followed by the contexts,
    dishes and total counts of those distinct bigrams.
    """
    contexts = unpack(requests["contexts"])
    dishes = unpack(requests["dishes"])
    bigram_indices, unique_indices = arrays.factorize_pairs(contexts, dishes)
    counts = np.bincount(bigram_indices, unpack(requests["counts"])).astype(np.int64)
    return bigram_indices, contexts[unique_indices], dishes[unique_indices], counts
