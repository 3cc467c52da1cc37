"""Row numbers, ranks and running totals that scale to groups of any size.

Spark evaluates each window partition in one task, so global or heavily skewed windows do not
scale. These operators range-partition the rows into evenly sized buckets instead. The window is
evaluated within each bucket, then adjusted with state carried over from the other buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.operators.columns import create_local_dataframe
from tillwise.operators.joins import join_aggregate

SortKeys = Sequence[Column | str]

# Approximate number of keys sampled per shuffle partition to choose the bucket boundaries.
_SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class WindowFunction:
    """A window function split into three phases, for use with :func:`ordered_window`.

    ``summary`` aggregates a group's rows within one bucket. ``carry`` combines those partial aggregates
    across the group's buckets. ``value`` computes a row's result from its bucket and the carried state.
    """

    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        F.count("*"),
        _sum_preceding_rows,
        lambda window, carry: F.row_number().over(window) + F.zeroifnull(carry),
    )


def running_total(col_name: str) -> WindowFunction:
    """Return the cumulative sum of a column through the current row, treating nulls as 0."""

    def compute_value(window: WindowSpec, carry: Column) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.zeroifnull(F.sum(col_name).over(cumulative_window)) + F.zeroifnull(
            carry
        )

    return WindowFunction(F.sum(col_name), _sum_preceding_rows, compute_value)


def group_total(col_name: str) -> WindowFunction:
    """Return the sum of a column over the whole group."""
    return WindowFunction(
        F.sum(col_name),
        _sum_over_partition,
        lambda window, carry: F.coalesce(carry, _sum_over_partition(col_name, window)),
    )


def lag(col_name: str) -> WindowFunction:
    """Return a column's value in the previous row, or null for the group's first row."""
    return _build_offset_function(col_name, F.lag, F.max_by, F.min_by)


def lead(col_name: str) -> WindowFunction:
    """Return a column's value in the next row, or null for the group's last row."""
    return _build_offset_function(col_name, F.lead, F.min_by, F.max_by)


def ordered_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    **functions: WindowFunction,
) -> DataFrame:
    """Add window columns in one shuffle, splitting large groups across tasks.

    ``order_by`` should be unique within a group, because tied rows cannot be split across buckets.
    Nulls sort as the lowest values.
    """
    bucketed_df = _assign_range_buckets(
        scratch.materialize(df), partition_by, order_by, descending
    )
    boundary_state = _compute_boundary_state(bucketed_df, partition_by, functions)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"_carry{key}"))
        for key in ("_slice", *partition_by)
    ]
    sort_keys = map(F.desc if descending else F.asc, order_by)
    window = Window.partitionBy("_slice", *partition_by).orderBy(*sort_keys)
    return (
        bucketed_df.select(*df.columns, "_slice")
        .repartitionById(_get_shuffle_partitions(df), "_slice")
        .join(F.broadcast(boundary_state), join_conditions, "left")
        .select(
            *df.columns,
            *(
                f.value(window, F.col(f"_carry{name}")).alias(name)
                for name, f in functions.items()
            ),
        )
    )


def add_surrogate_key(df: DataFrame, order_by: SortKeys, key_col: str) -> DataFrame:
    """Add ``key_col`` with consecutive row numbers starting at 1, using one shuffle."""
    positioned_df = _checkpoint_row_positions(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    return _add_row_numbers(positioned_df, positioned_df).select(
        *df.columns, F.col("_number").alias(key_col)
    )


def fill_missing_ids(
    df: DataFrame, id_col: str, last_id: Column, order_by: SortKeys
) -> DataFrame:
    """Fill null ids with consecutive values starting at ``last_id + 1``, without a shuffle.

    ``order_by`` applies only within each partition.
    """
    is_missing_id = F.col(id_col).isNull()
    positioned_df = _checkpoint_row_positions(
        df.sortWithinPartitions(is_missing_id.desc(), *order_by)
    )
    numbered_df = _add_row_numbers(positioned_df, positioned_df.filter(is_missing_id))
    return numbered_df.withColumn(
        id_col, F.coalesce(id_col, last_id + F.col("_number"))
    ).select(df.columns)


def rank_descending(
    df: DataFrame, value: str, rank_col: str, dense_rank_col: str
) -> DataFrame:
    """Add the global rank and dense rank by a non-null column, in descending order.

    Only distinct values are sorted, so this scales to any number of ties.
    """
    checkpointed_df = scratch.checkpoint(df)
    ranks = ordered_window(
        checkpointed_df.groupBy(value).agg(F.count("*").alias("_tied")),
        [],
        [value],
        descending=True,
        _at_least=running_total("_tied"),
        **{dense_rank_col: row_number()},
    ).withColumn(rank_col, F.expr("_at_least - _tied + 1"))
    return join_aggregate(checkpointed_df, ranks, [value], "inner").select(
        *df.columns, rank_col, dense_rank_col
    )


def paginate(
    df: DataFrame, order_by: SortKeys, limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of sorted rows. Each task retains at most ``offset + limit`` rows."""
    return df.orderBy(*order_by).offset(offset).limit(limit)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_range_buckets(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
) -> DataFrame:
    """Add each row's bucket id (``_slice``) and flag groups that may span buckets (``_at_edge``).

    Binary search over constant bounds keeps the assignment deterministic across reads and retries.
    """

    def hash_group(key: Column) -> Column:
        return F.xxhash64(F.lit(0), *(key[name] for name in partition_by))

    def advance_search(index: Column, step: Column) -> Column:
        exceeds_bound = F.col("_key") > F.try_element_at(bounds, index + step)
        return F.when(exceeds_bound, index + step).otherwise(index)

    keyed_df = df.withColumn("_key", F.struct(*partition_by, *order_by))
    bounds, boundary_groups = _compute_range_bounds(keyed_df, hash_group)
    num_bounds = len(boundary_groups)
    steps = F.lit([2**bit for bit in reversed(range(num_bounds.bit_length()))]).cast(
        "array<int>"
    )
    bucket_index = F.aggregate(steps, F.lit(0), advance_search)
    return keyed_df.withColumns(
        {
            "_slice": num_bounds - bucket_index if descending else bucket_index,
            "_at_edge": hash_group(F.col("_key")).isin(boundary_groups),
            "_descending": F.lit(descending),
        }
    )


def _compute_range_bounds(
    keyed_df: DataFrame, hash_group: Callable[[Column], Column]
) -> tuple[Column, list[int]]:
    """Return a constant, sorted array of upper bounds for all but the last bucket, and their group hashes."""
    num_buckets = _get_shuffle_partitions(keyed_df)
    stride = max(keyed_df.count() // (num_buckets * _SAMPLES_PER_BUCKET), 1)
    sample = keyed_df.filter(F.xxhash64("_key") % stride == 0).agg(
        F.collect_set("_key").alias("keys")
    )

    def is_bucket_boundary(_: Column, index: Column) -> Column:
        return (index > 0) & (
            index.cast("bigint") * num_buckets % F.size("keys") < num_buckets
        )

    def parse_bounds(json_col: Column) -> Column:
        return F.sort_array(F.from_json(json_col, sample.schema["keys"].dataType))

    bounds_expr = F.to_json(F.filter(F.sort_array("keys"), is_bucket_boundary))
    bounds_json, group_hashes = sample.select(
        bounds_expr, F.transform(parse_bounds(bounds_expr), hash_group)
    ).first()
    return parse_bounds(F.lit(bounds_json)), group_hashes


def _checkpoint_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition id and position, then checkpoint the result.

    Partition bounds depend on sampling and adaptive query execution. Checkpointing keeps them
    stable across reads and retries.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return scratch.checkpoint(df.withColumns(position_cols))


def _add_row_numbers(positioned_df: DataFrame, rows_to_number: DataFrame) -> DataFrame:
    """Add ``_number``, a 1-based sequence over ``rows_to_number``, which must come first in each partition."""
    # Only one row per shuffle partition is collected and broadcast.
    partition_stats = (
        rows_to_number.groupBy("_slice").agg(F.count("*"), F.min("_position")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_position))
        next_number += row_count
    offsets_df = F.broadcast(
        create_local_dataframe(
            positioned_df.sparkSession, offsets, "_slice int, _shift bigint"
        )
    )
    row_num = F.col("_position") + F.col("_shift")
    return positioned_df.join(offsets_df, "_slice", "left").withColumn(
        "_number", row_num
    )


def _compute_boundary_state(
    bucketed_df: DataFrame,
    partition_by: Sequence[str],
    functions: dict[str, WindowFunction],
) -> DataFrame:
    """Compute the state carried into each bucket for groups that span multiple buckets.

    Only a bucket's first and last groups can span buckets, so the result has at most two rows per
    shuffle partition regardless of table size. No other groups are shuffled to compute it.
    """
    partial_aggregates = (
        bucketed_df.filter("_at_edge")
        .groupBy("_slice", *partition_by)
        .agg(*(f.summary.alias(name) for name, f in functions.items()))
    )
    window = Window.partitionBy(*partition_by).orderBy("_slice")
    boundary_state = partial_aggregates.select(
        *(F.col(key).alias(f"_carry{key}") for key in ("_slice", *partition_by)),
        *(
            f.carry(name, window).alias(f"_carry{name}")
            for name, f in functions.items()
        ),
        _sum_over_partition(F.lit(1), window).alias("_slices"),
    )
    return boundary_state.filter("_slices > 1").drop("_slices")


def _build_offset_function(
    col_name: str, offset_fn: Callable, asc_agg: Callable, desc_agg: Callable
) -> WindowFunction:
    """Build a lag or lead. ``asc_agg`` or ``desc_agg`` selects a bucket's boundary value, by sort direction."""

    def compute_value(window: WindowSpec, carry: Column) -> Column:
        is_boundary_row = offset_fn("_slice").over(window).isNull()
        return F.when(is_boundary_row, carry).otherwise(
            offset_fn(col_name).over(window)
        )

    boundary_value = F.when(
        F.bool_or("_descending"), desc_agg(col_name, "_key")
    ).otherwise(asc_agg(col_name, "_key"))
    return WindowFunction(
        boundary_value,
        lambda summary, window: offset_fn(summary).over(window),
        compute_value,
    )


def _sum_preceding_rows(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_over_partition(value: Column | str, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)
