"""Deterministic stratified train/test split with exact class proportions."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.functions.text import map_values

TRAIN = "train"
TEST = "test"
# Maximum number of rows per class to sort in a single task.
MAX_SORTED_ROWS = 1_000_000

# Each shift buckets the 64-bit hashes by a longer prefix: their leading 12, 24, ... bits.
_BAND_SHIFTS = range(52, 0, -12)


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_share: float = 0.2,
    seed: int = 42,
    max_classes: int = 100,
) -> DataFrame:
    """Add a ``split`` column assigning ``test_share`` of each class, to the nearest row, to test.

    Rows are hashed on the seed and ``keys``, which must be unique and non-null. The lowest hashes
    in each class are held out, regardless of partitioning or retries. The input rows are never
    shuffled: each is compared with a precomputed threshold for its class. The thresholds are
    inlined in the query plan, so a label with more than ``max_classes`` classes raises an error.
    """
    row_hash = F.xxhash64(F.lit(seed), *map(column, keys))
    sort_key = F.struct(
        row_hash.alias("draw"),
        *(column(k).alias(f"key{i}") for i, k in enumerate(keys)),
    )
    is_test = F.lit(False)
    sort_keys_df = df.select(column(label).alias("label"), sort_key.alias("ticket"))
    for threshold in _find_split_thresholds(sort_keys_df, test_share, max_classes):
        max_test_key = F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in threshold.ticket.asDict().items()
            )
        )
        is_test |= (column(label) == threshold.label) & (sort_key <= max_test_key)
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def _find_split_thresholds(
    sort_keys_df: DataFrame, test_share: float, max_classes: int
) -> list[Row]:
    """Return the highest test set sort key for each class that has test rows.

    Hashes are uniformly distributed, so per-bucket row counts locate each threshold. Its bucket is
    subdivided until it is small enough, and only the rows in that bucket are sorted.
    """
    class_window = Window.partitionBy("label")
    target_rank = F.round(F.sum("rows").over(class_window) * Decimal(str(test_share)))
    for shift in _BAND_SHIFTS:
        bucket = F.shiftright("ticket.draw", shift)
        threshold_buckets = _find_threshold_buckets(
            sort_keys_df, bucket, target_rank
        ).take(max_classes + 1)
        if len(threshold_buckets) > max_classes:
            raise ValueError(
                f"Cannot stratify by a label with over {max_classes} classes"
            )
        if not threshold_buckets:
            return []
        target_rank = map_values(
            F.col("label"), {row.label: row.wanted for row in threshold_buckets}
        )
        target_bucket = map_values(
            F.col("label"), {row.label: row.band for row in threshold_buckets}
        )
        sort_keys_df = sort_keys_df.filter(bucket == target_bucket)
        if all(row.rows <= MAX_SORTED_ROWS for row in threshold_buckets):
            break
    is_threshold = F.row_number().over(class_window.orderBy("ticket")) == target_rank
    return sort_keys_df.withColumn("is_cut", is_threshold).filter("is_cut").collect()


def _find_threshold_buckets(
    sort_keys_df: DataFrame, bucket: Column, target_rank: Column
) -> DataFrame:
    """For each class, find the bucket holding ``target_rank`` and the rank within that bucket."""
    preceding_count = F.sum("rows").over(
        Window.partitionBy("label").orderBy("band")
    ) - F.col("rows")
    return (
        sort_keys_df.groupBy("label", bucket.alias("band"))
        .agg(F.count("*").alias("rows"))
        .withColumn("wanted", (target_rank - preceding_count).cast("bigint"))
        .filter("label IS NOT NULL AND wanted BETWEEN 1 AND rows")
    )
