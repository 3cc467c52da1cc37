import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, rows, rows_moved
from tillwise.operators import joins
from tillwise.operators.columns import create_local_dataframe
from tillwise.session import settings


@pytest.fixture
def parents(spark):
    return spark.range(0, 120, numPartitions=4).selectExpr(
        "id AS key", "id * 2 AS detail"
    )


@pytest.fixture
def children(spark):
    """Return child rows skewed on join key 0, including some null and orphaned keys."""
    key_expr = (
        "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 100 != 9 THEN 20 + id % 131 END AS key"
    )
    return spark.range(20_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS child"
    )


@pytest.fixture
def small_skew_limits(spark, many_tasks):
    """Use Spark's default skew join handling, with size thresholds scaled down to the test data."""
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        yield


def test_left_join_splits_skewed_partition(parents, children, small_skew_limits):
    joined_df = joins.skew_safe_left_join(parents, children, "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert_same_rows(joined_df, rows(parents.join(children, "key", "left")))


def test_full_join_splits_skewed_partition(parents, children, small_skew_limits):
    joined_df = joins.skew_safe_full_join(parents, children, "key")
    baseline_df = parents.join(children, parents.key == children.key, "full")
    expected_df = baseline_df.select(
        parents.key, "child", "detail", F.col("child").isNotNull()
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert_same_rows(joined_df, rows(expected_df))


def test_join_aggregate_splits_skewed_partition_unlike_plain_join(
    children, small_skew_limits
):
    counts_df = children.groupBy("key").count()
    baseline_df = children.join(counts_df, "key", "left")
    joined_df = joins.join_aggregate(children, counts_df, ["key"])
    assert "skew=true" not in get_final_plan(baseline_df)
    assert "skew=true" in get_final_plan(joined_df)
    assert_same_rows(joined_df, rows(baseline_df))


def test_cascade_delete_retains_orphans_and_parents_with_null_condition(spark):
    parents_df = create_local_dataframe(
        spark, [(1, True), (2, False), (3, None)], "key int, doomed boolean"
    )
    children_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 3), ("d", 4)], "name string, key int"
    )
    remaining_parents_df, remaining_children_df = joins.cascade_delete(
        parents_df, children_df, "key", F.col("doomed")
    )
    assert_same_rows(remaining_parents_df, [(2, False), (3, None)])
    assert_same_rows(remaining_children_df, [("b", 2), ("c", 3), ("d", 4)])


def test_have_same_rows_counts_duplicates_and_nulls(spark):
    def make_df(*values):
        return create_local_dataframe(
            spark, [(value,) for value in values], "value int"
        )

    assert joins.have_same_rows(make_df(1, None, 1), make_df(1, 1, None))
    assert not joins.have_same_rows(make_df(1, None, 1), make_df(1, None, None))


def test_have_same_rows_skips_input_sorts(spark):
    df = spark.range(1000, numPartitions=3).selectExpr("xxhash64(id) AS value")
    with rows_moved(spark) as metrics:
        assert joins.have_same_rows(df.orderBy("value"), df.orderBy(df.value.desc()))
    assert metrics["shuffled"] < 2100
