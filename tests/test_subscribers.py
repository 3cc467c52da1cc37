"""Test cleaning and profiling of subscriber tables. The malformed values are synthetic."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from tests.samples import make_subscriber, write_tables
from tests.support import assert_same_rows, get_final_plan, rows
from tillwise.operators import distributions, profiling
from tillwise.operators.columns import create_local_dataframe
from tillwise.operators.correlation import correlation_matrix
from tillwise.plans.subscribers import (
    clean_subscribers,
    get_feature_columns,
    preview_subscribers,
)
from tillwise.queries import subscribers as queries


def table(spark, schema, *records):
    numbered_records = [
        (row_no, *record) for row_no, record in enumerate(records, start=1)
    ]
    return create_local_dataframe(spark, numbered_records, f"row_no bigint, {schema}")


@pytest.mark.parametrize(
    "schema",
    [
        "tenure string, MonthlyCharges double, TotalCharges string",
        "` Tenure Months` string, `Monthly Charges` double, `Total Charges ` string",
    ],
)
def test_missing_total_charges_are_imputed_for_both_schemas(spark, schema):
    raw_df = table(
        spark, schema, ("3", 20.25, " "), ("new", 1.0, None), ("3", math.nan, " 5 ")
    )
    clean_df = clean_subscribers(raw_df)
    assert clean_df.columns == [name.strip() for name in raw_df.columns]
    assert sorted(rows(clean_df)) == [
        (1, 3, 20.25, 60.75),
        (2, None, 1, None),
        (3, 3, None, 5),
    ]


@pytest.mark.parametrize(
    ("kind", "labels"),
    [
        ("double", {1.0: ("1", 1), 0.9: ("0", 0), None: (None, None)}),
        ("string", {"1.0": ("Yes", 1), " 0": ("No", 0), None: (None, None)}),
        (
            "string",
            {
                " Yes ": ("Yes", 1),
                "No": ("No", 0),
                "yes": ("yes", None),
                "1": ("1", None),
            },
        ),
    ],
)
def test_label_encoding_is_inferred_from_entire_column(spark, kind, labels):
    schema = f"`Churn Label` {kind}, `Churn Score` int"
    clean_df = clean_subscribers(
        table(spark, schema, *((label, 50) for label in labels))
    )
    assert {row[1]: row[3:] for row in rows(clean_df)} == labels


def test_label_column_named_churn_is_replaced(spark):
    clean_df = clean_subscribers(table(spark, "Churn string", ("1",), ("0",)))
    assert sorted(rows(clean_df)) == [(1, "Yes", 1), (2, "No", 0)]


def test_deduplication_compares_raw_values(spark):
    records = [
        ("x", None),
        ("x ", None),
        (None, "x"),
        ("x", None),
        (None, None),
        ("", None),
    ]
    clean_df = clean_subscribers(
        table(spark, "`a.b` string, c string", *records, (None, None))
    )
    assert sorted(row_no for (row_no,) in rows(clean_df, "row_no")) == [1, 2, 3, 5, 6]


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    # These two churn reasons are crafted to produce an xxhash64 collision.
    halves = [("L0i00E00", "0000N0p0"), ("0c0KX0h`", "00000Q0t")]
    reasons = ["".join(half + "x" * 24 for half in pair) for pair in halves]
    subscribers = [
        make_subscriber(i, churn_reason=reason) for i, reason in enumerate(reasons)
    ]
    data_dir = write_tables(tmp_path, subscribers=subscribers)
    assert rows(queries.churn_overall_rate(spark, data_dir), "total_rows") == [(2,)]
    assert rows(queries.churn_cleaning_log(spark, data_dir), "repeated_rows") == [(0,)]


@pytest.mark.parametrize("copies", [2, 100])
def test_preview_deduplicates_and_infers_label_encoding_from_full_table(spark, copies):
    labels = [("1",)] * copies + [("0",)] * 100 + [("Yes",)]
    preview_df = preview_subscribers(table(spark, "churn_label string", *labels), n=2)
    assert rows(preview_df) == [(1, "1", "1", None), (copies + 1, "0", "0", None)]


def test_features_exclude_id_and_target_leakage_columns(spark):
    schema = "CustomerID int, Count int, City string, `Churn Score` int, `Reason of churn` string"
    assert get_feature_columns(table(spark, schema)) == (["Count"], ["City"])


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(5)
    x = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far.from zero": 1e6 + x + rng.normal(size=400),
            "tied": rng.integers(0, 4, 400).astype(float),
            "constant": 0.1,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    return pdf.assign(single=[2.0] + [None] * 399, missing=math.nan)


def to_spark(spark, pdf):
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    return create_local_dataframe(
        spark, list(records), ", ".join(f"`{name}` double" for name in pdf)
    )


def nan_to_none(values):
    return [None if math.isnan(value) else float(value) for value in values]


def test_describe_numeric_matches_pandas(spark, numbers, many_tasks):
    summary_df = profiling.describe_numeric(to_spark(spark, numbers), list(numbers))
    expected = numbers.describe().T.itertuples()
    assert_same_rows(
        summary_df,
        [(name, int(n), *nan_to_none(stats)) for name, n, *stats in expected],
    )


def test_correlations_match_pandas(spark, numbers, many_tasks):
    matrix_df = correlation_matrix(to_spark(spark, numbers), list(numbers))
    expected = numbers.corr()
    assert matrix_df.count() == expected.size
    for a, b, pair_count, corr in rows(matrix_df):
        assert pair_count == (numbers[a].notna() & numbers[b].notna()).sum()
        assert [corr] == pytest.approx(nan_to_none([expected[a][b]]), abs=1e-9)


def test_correlations_use_single_scan_without_explode(spark, numbers):
    plan = get_final_plan(correlation_matrix(to_spark(spark, numbers), list(numbers)))
    assert plan.count("MapInArrow") == 1
    assert "Generate" not in plan


def test_histogram_assigns_decimal_edge_values_to_upper_bin(spark):
    tenths = [(index / 10, 5.0, None) for index in range(1, 12)]
    df = create_local_dataframe(
        spark, tenths, "tenths double, constant double, missing double"
    )
    bins = sorted(rows(distributions.histogram(df, df.columns, bins=10)))
    assert [row[-1] for row in bins if row[0] == "tenths"] == [1] * 9 + [2]
    assert [row for row in bins[:10] if row[-1]] == [("constant", 6, 5.0, 5.1, 11)]
    assert len(bins) == 20


def test_density_curves_integrate_to_one(spark):
    records = [("many", float(x % 7)) for x in range(90)] + [("two", 1.0), ("two", 4.0)]
    skipped = [("flat", 2.0), ("flat", 2.0), (None, 1.0), (None, 2.0), ("none", None)]
    df = create_local_dataframe(spark, records + skipped, "kind string, charge double")
    curves = (
        distributions.density_by_group(df, "charge", "kind")
        .toPandas()
        .sort_values("point")
    )
    areas = {
        kind: np.trapezoid(c.density, c.point) for kind, c in curves.groupby("kind")
    }
    assert areas == pytest.approx({"many": 1, "two": 1}, abs=0.003)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    clean_pdf = queries.load_cleaned_subscribers(spark, data_dir).toPandas()
    estimates = rows(queries.churn_quartiles_approx(spark, data_dir))
    assert len(estimates) == 11
    for name, count, *quantiles in estimates:
        values = sorted(clean_pdf[name].dropna())
        assert count == len(values)
        if not values:
            assert quantiles == [None] * 5
            continue
        for fraction, value in zip((0, 0.25, 0.5, 0.75, 1), quantiles, strict=True):
            assert value in values
            assert (
                bisect_left(values, value)
                <= fraction * count
                <= bisect_right(values, value) + 1
            )


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    exact = dict(rows(queries.churn_cardinality(spark, data_dir)))
    assert list(exact.values()) == sorted(exact.values())
    estimated = dict(rows(queries.churn_cardinality_approx(spark, data_dir)))
    assert estimated == pytest.approx(exact, rel=0.03)


def test_estimate_cardinality_preserves_scan_parallelism(spark):
    ids_df = spark.range(0, 3000, numPartitions=100).selectExpr(
        "string(id % 1000) AS id"
    )
    estimate_df = profiling.estimate_cardinality(ids_df, ["id"])
    assert rows(estimate_df) == [("id", pytest.approx(1000, rel=0.03))]
    assert "Coalesce " not in get_final_plan(estimate_df)
