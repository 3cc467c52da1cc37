"""Range-based data skipping for looking up a small set of keys in a key-sorted table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_key_ranges(
    df: DataFrame, lookup_df: DataFrame, key: str, num_ranges: int = 32
) -> DataFrame:
    """Filter ``df`` to at most ``num_ranges`` key ranges that cover every key in ``lookup_df``.

    The ranges are pushed down to Parquet, which skips files, row groups and pages by min/max statistics.
    Lookup keys are spread evenly across the ranges, so a small key set gets one range per key.
    """
    keys = lookup_df.select(key).dropna().distinct().repartitionByRange(num_ranges, key)
    bounds = keys.groupBy(F.spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    return df.filter(
        _build_balanced_or(
            [F.col(key).between(low, high) for _, low, high in sorted(bounds)]
        )
    )


def _build_balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _build_balanced_or(conditions[:middle]) | _build_balanced_or(
        conditions[middle:]
    )
