import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, rows, rows_moved
from tillwise.operators import ordering

pytestmark = pytest.mark.usefixtures("many_tasks")

NUM_ROWS = 3000


@pytest.fixture
def events(spark):
    """Return skewed events: half share one key and a quarter have a null key. Some amounts are null."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 500) END AS owner",
        "xxhash64(id) AS moment",
        "IF(id % 3 = 0, NULL, id % 17) AS amount",
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ordered_window_matches_native_window(events, descending):
    actual_df = ordering.ordered_window(
        events,
        ["owner"],
        ["moment"],
        descending,
        position=ordering.row_number(),
        so_far=ordering.running_total("amount"),
        total=ordering.group_total("amount"),
        before=ordering.lag("amount"),
        after=ordering.lead("amount"),
    )
    owner_window = Window.partitionBy("owner")
    sorted_window = owner_window.orderBy(F.desc("moment") if descending else "moment")
    expected_df = events.select(
        "*",
        F.row_number().over(sorted_window),
        F.zeroifnull(F.sum("amount").over(sorted_window)),
        F.sum("amount").over(owner_window),
        F.lag("amount").over(sorted_window),
        F.lead("amount").over(sorted_window),
    )
    assert_same_rows(actual_df, rows(expected_df))


@pytest.mark.parametrize(
    "key",
    [
        "array(double('NaN'), double('inf'), double('-inf'), -0D, 0D, NULL)[id % 6]",
        "timestamp_micros(1699164000000000 + id * 7)",
        "nullif(concat(char(id % 200), '😀'), 'a😀')",
        "CAST(id % 50 AS decimal(38, 2)) * 100000000000000000000000000000BD",
    ],
)
def test_partition_boundaries_support_any_key_type(spark, key):
    df = spark.range(400).selectExpr("id", f"{key} AS key")
    actual_df = ordering.ordered_window(df, ["key"], ["id"], no=ordering.row_number())
    actual_df = ordering.ordered_window(
        actual_df, [], ["key", "id"], before=ordering.lag("id")
    )
    key_window = Window.partitionBy("key").orderBy("id")
    global_window = Window.orderBy("key", "id")
    expected_df = df.select(
        "*", F.row_number().over(key_window), F.lag("id").over(global_window)
    )
    assert_same_rows(actual_df.drop("key"), rows(expected_df.drop("key")))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_row_number_handles_fewer_rows_than_partitions(spark, size):
    numbered_df = ordering.ordered_window(
        spark.range(size), [], ["id"], no=ordering.row_number()
    )
    assert sorted(rows(numbered_df)) == [(i, i + 1) for i in range(size)]


def test_skewed_key_is_split_across_partitions(events):
    numbered_df = ordering.ordered_window(
        events, ["owner"], ["moment"], no=ordering.row_number()
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("no")
    )
    assert max(size for _, size, _ in rows(partition_stats_df)) < NUM_ROWS / 5
    assert (
        "hashpartitioning(_slice"
        not in get_final_plan(numbered_df).partition("BroadcastHashJoin")[0]
    )


def test_rows_are_shuffled_once_except_for_boundary_groups(spark, events):
    with rows_moved(spark) as metrics:
        ordering.ordered_window(
            events, ["moment"], ["amount"], no=ordering.row_number()
        ).collect()
    assert 0 < metrics["shuffled"] - NUM_ROWS < 100


def test_surrogate_key_is_dense_and_independent_of_partitioning(events):
    expected = list(
        enumerate(sorted(moment for (moment,) in rows(events, "moment")), start=1)
    )
    for input_df in (events, events.repartition(2, "amount")):
        numbered_df = ordering.add_surrogate_key(input_df, ["moment"], "id")
        assert sorted(rows(numbered_df, "id", "moment")) == expected


def test_fill_missing_ids_preserves_existing_ids_and_assigns_consecutive_ids(events):
    filled_df = ordering.fill_missing_ids(
        events.withColumn("id", events.amount), "id", F.lit(16), ["moment"]
    )
    ids = rows(filled_df, "amount", "id")
    assert all(old_id == new_id for old_id, new_id in ids if old_id is not None)
    assert sorted(new_id for old_id, new_id in ids if old_id is None) == list(
        range(17, 17 + NUM_ROWS // 3)
    )


def test_surrogate_keys_are_stable_across_task_retries(events):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    numbered_df = inject_failure(
        ordering.add_surrogate_key(inject_failure(events), ["moment"], "id")
    )
    assert [key for _, key in sorted(rows(numbered_df, "moment", "id"))] == list(
        range(1, NUM_ROWS + 1)
    )


def test_rank_descending_matches_native_ranks(events):
    amounts_df = events.dropna(subset="amount")
    window = Window.orderBy(F.desc("amount"))
    expected_df = amounts_df.select(
        "*", F.rank().over(window), F.dense_rank().over(window)
    )
    assert_same_rows(
        ordering.rank_descending(amounts_df, "amount", "rank", "dense"),
        rows(expected_df),
    )


def test_paginate_returns_consecutive_pages_without_full_sort(spark):
    pages = [
        ordering.paginate(spark.range(7), [F.desc("id")], 3, offset)
        for offset in (0, 3, 6, 9)
    ]
    assert [[row_id for (row_id,) in rows(page)] for page in pages] == [
        [6, 5, 4],
        [3, 2, 1],
        [0],
        [],
    ]
    assert "TakeOrderedAndProject" in get_final_plan(pages[1])
