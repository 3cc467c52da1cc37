"""Order-independent aggregates that support partial aggregation before the shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.names import column

# 2^14 registers give a standard error of 0.8% in at most 8 KiB per group.
_HLL_PRECISION = 14


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the non-null value with the lowest ``order_by``, or null if there is none."""
    value = column(value)
    return F.min_by(value, F.when(value.isNotNull(), column(order_by)))


def checksum(columns: Iterable[str]) -> Column:
    """Compute an order-independent checksum string for detecting redelivered rows.

    Each row is serialized as JSON, which includes the names of its non-null columns. The first
    120 bits of its SHA-256 hash are summed across rows in two 60-bit parts.
    """
    digest = F.sha2(F.to_json(F.struct(*map(column, columns))), 256)
    parts = (
        F.conv(digest.substr(start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16)
    )
    return F.concat_ws("-", *map(F.sum, parts))


def distinct_sketch(value: Column | str) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null values."""
    value = column(value)
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def distinct_estimate(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(value))
