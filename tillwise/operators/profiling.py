"""Column profiling for wide tables. Each profile covers all requested columns in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.aggregates import distinct_sketch
from tillwise.functions.names import quoted
from tillwise.operators.columns import (
    numeric_columns,
    unpivot_columns,
    add_placeholder_rows,
)
from tillwise.operators.ordering import (
    group_total,
    ordered_window,
    row_number,
    running_total,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Number of groups for pre-merging sketches, so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, kind (numeric or text), row count and non-null count."""
    counts = _aggregate_per_column(
        df, df.columns, "struct(count(*) AS rows, count({0}) AS filled)"
    )
    name = F.col("column_name")
    return counts.select(
        name,
        F.array_position(F.lit(df.columns), name).cast("int").alias("column_no"),
        F.when(name.isin(numeric_columns(df)), "numeric")
        .otherwise("text")
        .alias("kind"),
        F.col("value.rows").alias("total_rows"),
        F.col("value.filled").alias("non_null_rows"),
    )


def compute_value_frequencies(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``frequency`` for each distinct non-null value."""
    unpivoted_df = unpivot_columns(df, columns, data_type).filter("value IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark's ``percentile`` holds a column's distinct values in one task. This uses a distributed
    sort instead and derives each quartile from the cumulative frequencies.
    """
    frequencies = ordered_window(
        compute_value_frequencies(df, columns, "double").withColumn(
            "mass", F.expr("value * frequency")
        ),
        ["column_name"],
        ["value"],
        through=running_total("frequency"),
        n=group_total("frequency"),
        total=group_total("mass"),
    )
    raw_sum_of_squares = F.expr("sum(frequency * pow(value - total / n, 2))")
    sum_of_squares = F.when(F.count("value") > 1, raw_sum_of_squares).otherwise(0.0)
    count = F.zeroifnull(F.max("n"))
    return (
        add_placeholder_rows(frequencies, columns)
        .groupBy("column_name")
        .agg(
            count.alias("value_count"),
            F.expr("max(total / n) AS mean_value"),
            F.when(count > 1, F.sqrt(sum_of_squares / (count - 1))).alias("std_dev"),
            F.min("value").alias("min_value"),
            *(
                _exact_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Estimate quartiles with a rank error of at most ``n / accuracy``. Count, min and max are exact."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    agg_template = f"""struct(
        count({{0}}) AS value_count, double(min({{0}})) AS low, double(max({{0}})) AS high,
        percentile_approx(double({{0}}), array({probabilities}), {accuracy:d}) AS quartiles)"""
    return _aggregate_per_column(
        _limit_partitions(df), columns, agg_template
    ).selectExpr(
        "column_name",
        "value.value_count",
        "value.low AS min_value",
        *(
            f"value.quartiles[{index}] AS {name}"
            for index, name in enumerate(QUARTILES)
        ),
        "value.high AS max_value",
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode for each column, breaking ties by lowest value."""
    return (
        add_placeholder_rows(compute_value_frequencies(df, columns, "string"), columns)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("frequency")).alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.expr("min_by(value, (-coalesce(frequency, 0), value)) AS top_value"),
            F.max("frequency").alias("top_count"),
        )
    )


def compute_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count of each text column, in ascending order."""
    counts = describe_text(df, columns).select("column_name", "distinct_count")
    return counts.orderBy("distinct_count", "column_name")


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate :func:`compute_cardinality`, shuffling only one small HLL sketch per column and task."""
    grouped = df.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(*(distinct_sketch(name).alias(name) for name in columns))
    estimate_exprs = (
        F.hll_sketch_estimate(F.hll_union_agg(quoted(name))).alias(name)
        for name in columns
    )
    estimates = sketches.agg(*estimate_exprs)
    return unpivot_columns(estimates, columns, "bigint").withColumnRenamed(
        "value", "distinct_estimate"
    )


def encode_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a 0-based ordinal code to each level of each text column, in code point order."""
    levels = compute_value_frequencies(df, columns, "string").drop("frequency")
    numbered_df = ordered_window(
        levels, ["column_name"], ["value"], position=row_number()
    )
    return numbered_df.selectExpr(
        "column_name", "value AS level", "position - 1 AS code"
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Apply a SQL aggregate to each column (substituted for ``{0}``), returning ``column_name`` and ``value``."""
    quoted_names = [quoted(name) for name in columns]
    summary = df.selectExpr(
        *(f"{agg_template.format(name)} AS {name}" for name in quoted_names)
    )
    return summary.unpivot([], quoted_names, "column_name", "value")


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task merges the sketches from all partitions."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))


def _exact_quantile(probability: float) -> Column:
    position = f"({probability}D * (n - 1))"
    lower = F.expr(f"min(value) FILTER (WHERE through > floor({position}))")
    upper = F.expr(f"min(value) FILTER (WHERE through > ceil({position}))")
    return lower + (upper - lower) * F.expr(f"max({position} % 1)")
