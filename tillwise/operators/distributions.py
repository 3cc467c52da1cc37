"""Histograms and kernel density estimates for plotting."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.functions.names import column
from tillwise.operators.columns import create_local_dataframe, union_all
from tillwise.operators.profiling import compute_value_frequencies

_BIN_SCHEMA = """
    column_name string, bin_no int, bin_start double, bin_end double, least double, beyond double
"""
# Number of bandwidths that a density curve extends beyond the minimum and maximum values.
_TAIL_BANDWIDTHS = 3
# Salt buckets per group, to avoid join skew when the curve parameters are not broadcast.
_NUM_SALT_BUCKETS = 128


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute the ``frequency`` in ``bins`` equal-width bins between each column's min and max.

    Empty bins are kept. Bins include their lower edge and exclude their upper edge, except the
    last, which includes the maximum. The range of a constant column is padded by 0.5 on each side.
    """
    value_counts = scratch.checkpoint(compute_value_frequencies(df, columns, "double"))
    ranges = (
        value_counts.groupBy("column_name")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    bin_rows = [
        (name, *bin_)
        for name, low, high in ranges
        for bin_ in _compute_bin_edges(low, high, bins)
    ]
    bins_df = create_local_dataframe(df.sparkSession, bin_rows, _BIN_SCHEMA)
    # Safe to broadcast: one row per column and bin.
    joined_df = value_counts.join(F.broadcast(bins_df), "column_name")
    return (
        union_all([joined_df.filter("value >= least AND value < beyond"), bins_df])
        .groupBy("column_name", "bin_no", "bin_start", "bin_end")
        .agg(F.zeroifnull(F.sum("frequency")).alias("frequency"))
    )


def density_by_group(
    df: DataFrame, value: str, group: str, points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group: ``point_no``, ``point``, ``density``.

    The bandwidth follows Scott's rule, and groups with zero variance are skipped. The kernel
    is evaluated once per distinct value and weighted by that value's frequency.
    """
    observations = df.select(
        column(group).alias("g"), column(value).cast("double").alias("x")
    ).dropna()
    summaries = scratch.checkpoint(
        observations.withColumn("value", F.col("x"))
        .groupingSets([["g", "value"], ["g"]], "g", "value")
        .agg(
            F.count("*").alias("frequency"),
            F.expr("stddev_samp(x) * pow(count(*), -0.2D) AS bandwidth"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
    )
    tail_width = f"{_TAIL_BANDWIDTHS} * bandwidth"
    curve_params = summaries.filter("value IS NULL AND low < high").selectExpr(
        "g",
        "frequency AS n",
        "bandwidth",
        f"low - {tail_width} AS origin",
        f"(high - low + 2 * {tail_width}) / {points - 1} AS spacing",
        f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt",
    )
    salt = F.pmod(F.hash("value"), _NUM_SALT_BUCKETS).alias("salt")
    value_counts = summaries.filter("value IS NOT NULL").select(
        "g", "value", "frequency", salt
    )
    kernel = "exp(-0.5D * pow((point - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    return (
        value_counts.join(curve_params, ["g", "salt"])
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .withColumn("point", F.expr("origin + (point_no - 1) * spacing"))
        .groupBy(F.col("g").alias(group), "point_no", "point")
        .agg(F.expr(f"sum(frequency / n * {kernel}) AS density"))
    )


def _compute_bin_edges(
    low: float, high: float, bins: int
) -> list[tuple[int, float, float, float, float]]:
    """Return each bin's number, display edges, inclusive lower bound and exclusive upper bound.

    Values are interpreted by their decimal representation, so 0.3 falls exactly on an edge at 3/10.
    """
    start, end = Fraction(repr(low)), Fraction(repr(high))
    if start == end:
        start, end = start - Fraction(1, 2), end + Fraction(1, 2)
    edges = [start + (end - start) * index / bins for index in range(bins + 1)]
    bounds = [*map(_ceil_to_double, edges[:-1]), math.inf]
    display_edges = [float(edge) for edge in edges]
    return [
        (i + 1, display_edges[i], display_edges[i + 1], bounds[i], bounds[i + 1])
        for i in range(bins)
    ]


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return (
        nearest
        if Fraction(repr(nearest)) >= edge
        else math.nextafter(nearest, math.inf)
    )
