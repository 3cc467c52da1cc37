"""Mix data sources to target weights using capped water-filling.

Each source gets a share of the word budget proportional to its weight. Sources that would exceed
the epoch limit are capped, and the excess is redistributed by weight until every target is
feasible. Each source then contributes all its documents once per full epoch, plus a seeded sample
for the fractional epoch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm.workspace import Workspace, persist_result
from tillwise.operators.ordering import add_surrogate_key

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Word counts are aggregated into 2 ** _BIN_BITS hash ranges per source, so only the documents in
# the range containing the sampling cutoff need to be sorted.
_BIN_BITS = 12
_PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. A ``None`` key matches the null source."""
    weight = F.lit(float(default))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.col("source").isNull())
        ranked_df = add_surrogate_key(flagged_df, ["unnamed", "source"], "number")
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns, F.lit([*map(float, weights)])[index].alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, capped at ``max_epochs`` per source."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs cannot be negative")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add the sampling plan to each row: its word count (``size``), its source's ``source_size``
    and ``target``, its number of ``copies`` in the mix, and the words they contribute (``taken``).

    Each source ends up within half a document of its target, and the result is deterministic
    regardless of partitioning. Null is treated as a separate source, and null text has size 0.
    Sources with no words or zero weight contribute nothing. If the budget exceeds the combined
    caps, every source stops at its cap. Rows with the same key and source, including null keys,
    are sampled together. Empty input produces empty output.
    """
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        column(source).alias("source"),
        F.coalesce(F.regexp_count(column(text), F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), column(key)).alias("draw"),
    )
    with Workspace() as workspace:
        sizes_df = workspace.store(hashed_df.drop("row"))
        totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets_df = water_fill(
            workspace.store(config.weights(totals_df)), config.budget, config.max_epochs
        )
        epoch_plan_df = persist_result(_plan_epochs(sizes_df, targets_df))

    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    plan_df = (
        _join_sources(hashed_df, epoch_plan_df)
        .withColumn("copies", F.col("epochs") + is_sampled.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    doc_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan_df.select(*doc_cols, *_PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as often as :func:`plan_mix` specifies."""
    column_mapping = {"doc_id": key, "text": text, "source": source}
    input_cols = [column(name).alias(alias) for alias, name in column_mapping.items()]
    plan_df = plan_mix(
        docs.select(F.struct("*").alias("document"), *input_cols), config
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan_df.select("document", repeats).select("document.*")


def water_fill(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    The water level is the number of words per unit of weight. Each iteration caps the sources that
    have reached their limit and raises the level to redistribute the excess. Only aggregates are
    collected to the driver, so this scales to many sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    total_words, min_weight = sources_df.agg(
        F.sum("source_size"), F.min(weight)
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("Weights cannot be negative")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _plan_epochs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each source's full ``epochs`` and the hash cutoff (``last_draw``) for its partial epoch.

    Documents are sampled in hash order for as long as each one brings the total closer to the target.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets_df = targets_df.withColumns(
        {"epochs": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
    )
    binned_df = sizes_df.withColumn("bin", F.shiftright("draw", 64 - _BIN_BITS))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    bin_sizes_df = binned_df.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    cutoff_bins_df = (
        _join_sources(bin_sizes_df, targets_df)
        .withColumn("rest", F.col("rest") - sum_preceding_words("bin"))
        .filter((F.col("rest") > 0) & (F.col("rest") <= F.col("size")))
        .select("source", "bin", "rest")
    )
    bin_start = F.shiftleft("bin", 64 - _BIN_BITS)
    max_sampled_hash = F.max(F.when(F.col("nears"), F.col("draw")))
    cutoffs_df = (
        _join_sources(binned_df, cutoff_bins_df, "bin")
        .groupBy("source", "bin", "rest", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "nears", sum_preceding_words("draw") + F.col("size") / 2 <= F.col("rest")
        )
        .groupBy("source", "bin")
        .agg(
            F.coalesce(max_sampled_hash, F.try_subtract(bin_start, F.lit(1))).alias(
                "last_draw"
            )
        )
    )
    plan_df = _join_sources(targets_df, cutoffs_df, how="left")
    return plan_df.select("source", "source_size", "target", "epochs", "last_draw")


def _join_sources(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and any ``extra_keys`` using null-safe equality."""
    key_aliases = {name: f"other_{name}" for name in ("source", *extra_keys)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
