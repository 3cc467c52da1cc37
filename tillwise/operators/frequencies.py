"""Value counts and positive rates of a binary label by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column, quoted
from tillwise.operators.columns import unpivot_columns


def value_counts(df: DataFrame, *columns: str, drop_nulls: bool = False) -> DataFrame:
    """Return the ``frequency`` of each value or combination of values, most frequent first."""
    group_cols = [quoted(name) for name in columns]
    filtered_df = df.dropna(subset=group_cols) if drop_nulls else df
    counts = filtered_df.groupBy(group_cols).agg(F.count("*").alias("frequency"))
    return counts.orderBy(F.desc("frequency"), *group_cols)


def get_top_values(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``rank``, breaking ties by lowest value."""
    top_values = value_counts(df, col_name, drop_nulls=True).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), column(col_name)))
    return top_values.select(rank.alias("rank"), "*")


def overall_rate(df: DataFrame, label: str) -> DataFrame:
    """Return one row with ``total_rows``, ``labelled_rows``, ``positive_rows`` and the positive ``rate``."""
    return df.agg(F.count("*").alias("total_rows"), *_build_rate_aggregates(label))


def rate_by_group(df: DataFrame, group: str, label: str) -> DataFrame:
    """Compute the label's positive ``rate`` for each non-null group, highest first."""
    grouped = df.filter(column(group).isNotNull()).groupBy(column(group))
    return grouped.agg(*_build_rate_aggregates(label)).orderBy(
        F.desc_nulls_last("rate"), column(group)
    )


def compute_rate_by_level(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the positive ``rate`` for each level of each column, and its ``lift`` over the overall rate."""
    labelled_df = df.filter(column(label).isNotNull())
    baseline_rate = labelled_df.agg(F.avg(column(label))).scalar()
    return (
        unpivot_columns(labelled_df, columns, "string", keep=[label])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("level"))
        .agg(*_build_rate_aggregates(label))
        .withColumn("lift", F.try_divide("rate", baseline_rate))
    )


def _build_rate_aggregates(label: str) -> list[Column]:
    label_col = column(label)
    return [
        F.count(label_col).alias("labelled_rows"),
        F.count_if(label_col == 1).alias("positive_rows"),
        F.avg(label_col).alias("rate"),
    ]
