"""Gibbs sampler for the hierarchical Pitman-Yor bigram model, using two shuffles per sweep.

In Chinese restaurant franchise terms, each context is a restaurant, each next token is a dish and
each bigram occurrence is a customer. The parent restaurant is the unigram backoff distribution.

Bigram buckets resample their table counts and send ``customers - tables`` per token to the
vocabulary buckets. These aggregate the reports, resample the parent restaurant and respond with
each token's new state: the ``tables`` of its own restaurant, and its ``parent_customers`` and
``parent_tables`` as a dish of the parent. Token ``t`` is at index ``t // buckets`` of bucket
``t % buckets``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays, exchange, packing, seating
from tillwise.llm.packing import unpack
from tillwise.llm.workspace import Workspace
from tillwise.operators.columns import union_all

# End-of-text token. It is also the context for the first word of each text.
END_TOKEN = 0

_STATE_COLUMNS = ("tables", "parent_customers", "parent_tables")
_REPORT_SCHEMA = f"{exchange.ROUTING_SCHEMA}, " + packing.schema(
    "tokens", "saved_as_context", "saved_as_dish", "tables"
)
# Grid of candidate concentration values, with a uniform prior.
_CONCENTRATIONS = [0.25 * 2**step for step in range(17)]


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings.

    The ``burn_in`` sweeps also resample the concentration of the context restaurants. The next
    ``samples`` sweeps are averaged. Both levels of the hierarchy use the same ``discount``.
    """

    burn_in: int = 2
    samples: int = 2
    discount: float = 0.8
    concentration: float = 16.0
    parent_concentration: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.burn_in < 0 or not 0 < self.discount < 1:
            raise ValueError("A sampler needs a sample, and a discount between 0 and 1")
        if min(self.concentration, self.parent_concentration) <= 0:
            raise ValueError("Concentrations must be positive")


@dataclass(frozen=True)
class ParentTotals:
    """Parent restaurant totals after a sweep. ``tokens`` is the total training token count."""

    sampler: SamplerConfig
    tokens: int = 0
    dishes: int = 0
    customers: int = 0
    tables: int = 0

    @property
    def total(self) -> float:
        """The sum of :meth:`weights` over all dishes, including the unknown token."""
        return self.sampler.parent_concentration + self.customers

    def weights(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return each dish's unnormalised predictive probability, over existing and new tables."""
        discount = self.sampler.discount
        new_table_weight = self.sampler.parent_concentration + discount * self.tables
        return customers - discount * tables + new_table_weight / (self.dishes + 1)


@dataclass(frozen=True)
class Predictor:
    """Computes probabilities from sampled word states. ``parents`` has one entry per sample."""

    concentration: float
    parents: tuple[ParentTotals, ...]

    @property
    def discount(self) -> float:
        return self.parents[0].sampler.discount

    @property
    def columns(self) -> list[str]:
        """Column names for the arrays yielded by :meth:`shares`."""
        return [
            f"{name}{i}"
            for i in range(len(self.parents))
            for name in ("passed", "chance")
        ]

    def shares(self, counts: np.ndarray, states: pa.Table) -> Iterator[np.ndarray]:
        """For each sample, yield the words' backoff weights, then their parent probabilities."""
        for i, parent in enumerate(self.parents):
            tables, *parent_counts = (
                unpack(states[name][i : i + 1]) for name in _STATE_COLUMNS
            )
            new_table_weight = self.concentration + self.discount * tables
            yield (new_table_weight / (self.concentration + counts)).astype(np.float32)
            yield (parent.weights(*parent_counts) / parent.total).astype(np.float32)

    def predict(
        self,
        counts: np.ndarray,
        backoff_terms: Sequence[np.ndarray],
        contexts: np.ndarray,
        dishes: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score each bigram.

        Returns a flag that is 1 if the next token is in the vocabulary, the log10 probability
        under an add-one unigram baseline, and the log10 probability under the model.
        """
        samples = list(batched(backoff_terms, 2))
        backoff_sum = sum(
            backoff[contexts] * probs[dishes] for backoff, probs in samples
        )
        model_probs = weights / (self.concentration + counts)[
            contexts
        ] + backoff_sum / len(samples)
        baseline_probs = (counts + 1) / (
            self.parents[0].tokens + self.parents[0].dishes + 1
        )
        return (
            np.sign(counts)[dishes],
            np.log10(baseline_probs)[dishes],
            np.log10(model_probs),
        )


@dataclass(frozen=True)
class Franchise:
    """The fitted model, stored as posterior samples.

    For each sample, ``seatings`` holds the ``tables`` of each sender's repeated bigrams, and
    ``states`` holds the state of each bucket's words.
    """

    predictor: Predictor
    seatings: DataFrame
    states: DataFrame

    @property
    def tokens(self) -> int:
        return self.predictor.parents[0].tokens

    def describe(self, lexicon: DataFrame, buckets: int) -> DataFrame:
        """Add the ``counts`` and :meth:`Predictor.shares` columns for each row's ``tokens``."""
        predictor = self.predictor
        names = ["counts", *self.predictor.columns]

        def add_token_stats(requests: pa.Table, states: pa.Table) -> pa.Table:
            indices = unpack(requests["tokens"]) // buckets
            sizes = packing.sizes(requests["tokens"])
            counts = unpack(states["counts"][:1])
            stats = (counts, *predictor.shares(counts, states.sort_by("sample")))
            new_columns = [packing.pack(values[indices], sizes) for values in stats]
            return pa.table(
                requests.columns + new_columns, requests.column_names + names
            )

        schema = f"{lexicon.schema.toDDL()}, {packing.schema(*names)}"
        by_bucket = lexicon.groupBy("bucket").cogroup(self.states.groupBy("bucket"))
        return by_bucket.applyInArrow(add_token_stats, schema)


def sample_franchise(
    vocabulary: DataFrame,
    bigrams: DataFrame,
    buckets: int,
    sampler: SamplerConfig,
    workspace: Workspace,
) -> Franchise:
    """Fit the model by running Gibbs sweeps over the bucketed vocabulary and repeated bigrams."""
    with Workspace() as chain_workspace:
        chain = _MarkovChain(
            vocabulary,
            chain_workspace.store(bigrams),
            buckets,
            sampler,
            chain_workspace,
        )
        for _ in range(sampler.burn_in):
            chain.seat_parent(chain.seat_contexts())
            chain.draw_concentration()

        parents, samples = [], []
        for sample in range(sampler.samples):
            with Workspace() as sweep_workspace:
                reports = sweep_workspace.store(chain.seat_contexts())
                chain.seat_parent(reports)
                bigram_states = reports.filter("bucket IS NULL").select(
                    "sender", "tables"
                )
                word_states = chain.state.filter("sender IS NULL").select(
                    "bucket", "counts", *_STATE_COLUMNS
                )
                states = union_all([bigram_states, word_states]).withColumn(
                    "sample", F.lit(sample)
                )
                samples.append(workspace.store(states))
                parents.append(chain.parent)
    states = union_all(samples)
    predictor = Predictor(chain.concentration, tuple(parents))
    return Franchise(
        predictor, states.filter("bucket IS NULL"), states.filter("sender IS NULL")
    )


class _MarkovChain:
    """Tracks the sampler's current ``state``, ``parent`` and ``concentration``.

    Each bigram's table count is initialised to the square root of its customer count.
    """

    def __init__(
        self,
        words: DataFrame,
        bigrams: DataFrame,
        buckets: int,
        sampler: SamplerConfig,
        workspace: Workspace,
    ) -> None:
        self._words = words.groupBy("bucket")
        self._bigrams = bigrams.groupBy("bucket")
        self._buckets = buckets
        self._held = workspace.enter_context(Workspace())
        self._random = np.random.default_rng(sampler.seed)
        self.parent = ParentTotals(sampler)
        self.concentration = sampler.concentration

        def init_table_counts(row: pa.Table) -> pa.Table:
            bucket = _BigramBucket(row, buckets)
            return bucket.report(np.sqrt(bucket.customers).astype(np.int64))

        self.seat_parent(self._bigrams.applyInArrow(init_table_counts, _REPORT_SCHEMA))

    def seat_contexts(self) -> DataFrame:
        """Resample the table count of every bigram.

        Per-token draws are keyed by the token's hash, so they are consistent across buckets.
        """
        parent = self.parent
        concentration = self.concentration
        buckets = self._buckets
        discount = parent.sampler.discount
        context_seed, dish_seed, table_seed = self._random.integers(1 << 62, size=3)

        def resample_bucket(row: pa.Table, responses: pa.Table) -> pa.Table:
            bucket = _BigramBucket(row, buckets)
            keys, tables, *parent_counts = exchange.gather_responses(
                responses, bucket.tokens % buckets, "keys", *_STATE_COLUMNS
            )
            shapes = concentration / discount + tables
            context_weights = discount * seating.gamma(
                shapes, arrays.hash_keys(keys, context_seed)
            )
            dish_weights = seating.gamma(
                parent.weights(*parent_counts), arrays.hash_keys(keys, dish_seed)
            )
            table_weights = (
                context_weights[bucket.contexts]
                * dish_weights[bucket.dishes]
                / parent.total
            )
            rng_keys = arrays.hash_keys(
                keys[bucket.contexts], keys[bucket.dishes], table_seed
            )
            return bucket.report(
                seating.sample_table_counts(
                    bucket.customers, table_weights, discount, rng_keys
                )
            )

        responses = self.state.filter("sender IS NOT NULL").select(
            "sender", "bucket", "keys", *_STATE_COLUMNS
        )
        return self._bigrams.cogroup(responses.groupBy("sender")).applyInArrow(
            resample_bucket, _REPORT_SCHEMA
        )

    def seat_parent(self, reports: DataFrame) -> None:
        """Aggregate context table counts by token, resample the parent and store the new state."""
        sampler = self.parent.sampler
        buckets = self._buckets
        seed = self._random.integers(1 << 62)
        shape = sampler.parent_concentration / sampler.discount + self.parent.tables
        table_weight = (
            sampler.discount * self._random.gamma(shape) / (self.parent.dishes + 1)
        )

        def resample_bucket(words: pa.Table, requests: pa.Table) -> pa.Table:
            keys = unpack(words["keys"])
            counts = unpack(words["counts"])
            indices = unpack(requests["tokens"]) // buckets
            # A token's context and dish counts are equal, since END_TOKEN also starts each text.
            tables, customers = (
                counts
                - np.bincount(indices, unpack(requests[name]), len(counts)).astype(
                    np.int64
                )
                for name in ("saved_as_context", "saved_as_dish")
            )
            table_weights = np.full(len(keys), table_weight)
            rng_keys = arrays.hash_keys(keys, seed)
            parent_tables = seating.sample_table_counts(
                customers, table_weights, sampler.discount, rng_keys
            )
            state = dict(
                zip(
                    ("keys", *_STATE_COLUMNS),
                    (keys, tables, customers, parent_tables),
                    strict=True,
                )
            )
            return exchange.with_local_row(
                exchange.build_responses(
                    requests,
                    **{name: values[indices] for name, values in state.items()},
                ),
                bucket=words["bucket"][0].as_py(),
                **{name: state[name] for name in _STATE_COLUMNS},
                counts=counts,
                totals=np.sum(
                    [counts, counts > 0, customers, parent_tables], axis=1
                ).tolist(),
                likelihoods=_log_likelihoods(counts, tables, sampler.discount),
            )

        packed_schema = packing.schema("keys", *_STATE_COLUMNS, "counts")
        requests = reports.filter("bucket IS NOT NULL").drop("tables").groupBy("bucket")
        schema = f"{exchange.ROUTING_SCHEMA}, {packed_schema}, totals array<bigint>, likelihoods array<double>"
        with self._held.pop_all():  # Release the previous state once the new one is stored.
            self.state = self._held.store(
                self._words.cogroup(requests).applyInArrow(resample_bucket, schema)
            )
        sums = _sum_arrays("totals", 4), _sum_arrays(
            "likelihoods", len(_CONCENTRATIONS)
        )
        totals, self._likelihoods = (
            self.state.filter("sender IS NULL").agg(*sums).first()
        )
        self.parent = ParentTotals(sampler, *totals)

    def draw_concentration(self) -> None:
        """Sample the context concentration from its posterior, given the current table counts."""
        noise = self._random.gumbel(size=len(_CONCENTRATIONS))
        self.concentration = _CONCENTRATIONS[np.argmax(self._likelihoods + noise)]


class _BigramBucket:
    """One bucket of repeated bigrams. ``contexts`` and ``dishes`` are indices into ``tokens``."""

    def __init__(self, row: pa.Table, buckets: int) -> None:
        self._number = row["bucket"][0].as_py()
        self._buckets = buckets
        self.customers = unpack(row["customers"])
        all_tokens = np.append(unpack(row["contexts"]), unpack(row["dishes"]))
        codes, unique_indices = arrays.factorize_values(all_tokens)
        self.tokens, (self.contexts, self.dishes) = all_tokens[
            unique_indices
        ], np.split(codes, 2)

    def report(self, tables: np.ndarray) -> pa.Table:
        """Build requests with ``customers - tables`` per token, plus a local row of ``tables``."""
        deltas = {
            name: np.bincount(
                indices, self.customers - tables, len(self.tokens)
            ).astype(np.int64)
            for name, indices in (
                ("saved_as_context", self.contexts),
                ("saved_as_dish", self.dishes),
            )
        }
        target_buckets = self.tokens % self._buckets
        reports = exchange.build_requests(
            self._number, target_buckets, tokens=self.tokens, **deltas
        )
        return exchange.with_local_row(reports, sender=self._number, tables=tables)


def _log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> list[float]:
    """Return the log-likelihood of each candidate concentration, up to an additive constant."""
    table_hist, customer_hist = (
        np.unique(sizes, return_counts=True) for sizes in (tables, customers)
    )

    def sum_log_rising(
        start: float, steps: np.ndarray, frequencies: np.ndarray
    ) -> float:
        return frequencies @ (
            np.array([*map(math.lgamma, start + steps)]) - math.lgamma(start)
        )

    return [
        sum_log_rising(theta / discount, *table_hist)
        - sum_log_rising(theta, *customer_hist)
        for theta in _CONCENTRATIONS
    ]


def _sum_arrays(name: str, size: int) -> Column:
    return F.array(*(F.zeroifnull(F.sum(F.col(name)[i])) for i in range(size)))
