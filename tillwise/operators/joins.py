"""Joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition only if the join type allows the other
side to be replicated and both sides come directly from a shuffle. These operators structure
one-to-many joins to meet those conditions. Broadcasting is left to Spark's own size threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.columns import union_all


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a DataFrame that has just been aggregated by the join key.

    A plain join would reuse the aggregate's partitioning, preventing AQE from splitting a hot key.
    """
    return df.join(aggregated_df.hint("rebalance"), list(on), how)


def skew_safe_left_join(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``parents`` to ``children``, tolerating key skew in ``children``."""
    return union_all(
        [
            parents.join(children, join_key),
            _find_unmatched_parents(parents, children, join_key),
        ]
    )


def skew_safe_full_join(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Full outer join ``parents`` to ``children``, tolerating key skew in ``children``.

    ``join_key`` is taken from the parent, so it is null for orphaned child rows. ``has_child`` is
    false for parents with no matching child.
    """
    keyed_parents = parents.withColumn("_parent_key", F.col(join_key))
    joined_children = children.join(keyed_parents, join_key, "left").withColumns(
        {join_key: F.col("_parent_key"), "has_child": F.lit(True)}
    )
    unmatched_parents = _find_unmatched_parents(parents, children, join_key).withColumn(
        "has_child", F.lit(False)
    )
    return union_all([joined_children.drop("_parent_key"), unmatched_parents])


def cascade_delete(
    parents: DataFrame, children: DataFrame, join_key: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return both tables after removing the parents that match ``condition`` and their children.

    As in SQL, a parent is retained when the condition evaluates to null.
    """
    deleted_keys = parents.filter(condition).select(join_key)
    remaining_children = children.join(deleted_keys, join_key, "left_anti").select(
        children.columns
    )
    return parents.filter(~condition.eqNullSafe(True)), remaining_children


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows, counting duplicates and ignoring order.

    Aggregating each side first lets Spark eliminate a trailing sort that a union would preserve.
    """

    def compute_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        return df.groupBy(left.columns).agg((sign * F.count("*")).alias("_copies"))

    signed_counts = compute_signed_counts(left, 1).unionByName(
        compute_signed_counts(right, -1)
    )
    count_diffs = signed_counts.groupBy(left.columns).agg(
        F.sum("_copies").alias("_surplus")
    )
    return count_diffs.filter("_surplus != 0").isEmpty()


def _find_unmatched_parents(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    return parents.join(children.select(join_key).distinct(), join_key, "left_anti")
