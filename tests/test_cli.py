"""End-to-end tests of CLI workflows on synthetic data."""

from random import Random

import pytest

from tests.samples import make_workbook
from tests.support import assert_same_rows, rows
from tillwise.cli import main
from tillwise.schemas import RETAIL_TABLES
from tillwise.sources import catalog
from tillwise.sources.datasets import read_table
from tillwise.sources.upserts import UpsertFolder


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_workbook_scoring_end_to_end(spark, run, tmp_path):
    rng = Random(2)
    source_dir = tmp_path / "workbooks"
    source_dir.mkdir()
    headers_by_branch = {
        "north": [
            "CustomerID",
            "Tenure Months",
            "Monthly Charges",
            "Contract",
            "Churn Label",
        ],
        "south": ["customerID", "tenure", "MonthlyCharges", "Contract", "Churn"],
    }
    for branch, headers in headers_by_branch.items():
        subscribers = [
            [f"{branch}{tenure}", tenure, rng.uniform(20, 90), rng.choice("AB"), label]
            for tenure, label in enumerate(["Yes"] * 9 + ["No"] * 21)
        ]
        (source_dir / f"{branch}.xlsx").write_bytes(
            make_workbook([headers, *subscribers])
        )
    base_path = tmp_path / "clean" / "subscribers"
    analysis_dir = tmp_path / "analysis"
    assert "|60 " in run("clean-workbooks", source_dir, tmp_path / "clean")
    run("csv-to-parquet", f"{base_path}.csv", f"{base_path}.parquet")
    assert "Monthly Charges" in run("overview", base_path)
    run("analyse-churn", base_path, analysis_dir)
    assert spark.read.parquet(f"{analysis_dir}/headline").first().roc_auc > 0.9
    histogram_df = spark.read.parquet(f"{analysis_dir}/tenure_histogram")
    assert sum(row.frequency for row in histogram_df.collect()) == 60
    run("score-subscribers", base_path, analysis_dir / "model", tmp_path / "scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 60
    feature_ranking = run(
        "explain-scores", base_path, analysis_dir / "model", tmp_path / "reasons"
    )
    assert feature_ranking.index("Tenure Months") < feature_ranking.index("Contract")
    assert "forest" in run("compare-models", base_path, tmp_path / "comparison")
    assert "roc_auc" in run("study-workbooks", source_dir, tmp_path / "study")
    test_scores_df = (
        spark.read.parquet(f"{tmp_path}/study/scores")
        .filter("split = 'test'")
        .drop("split")
    )
    expected_df = spark.read.parquet(f"{analysis_dir}/predictions")
    assert_same_rows(
        test_scores_df.drop("probability"), rows(expected_df.drop("probability"))
    )


def test_raw_subscriber_profiling_and_scoring_end_to_end(
    spark, run, odd_data, tmp_path
):
    base_path = tmp_path / "subscribers"
    with pytest.raises(SystemExit, match="Neither"):
        run("profile-subscribers", base_path, tmp_path / "profile")
    output = run(
        "clean-subscribers", f"{odd_data}/subscribers.parquet", f"{base_path}.parquet"
    )
    assert "imputed_totals" in output
    assert "tenure_months" in run(
        "profile-subscribers", base_path, tmp_path / "profile"
    )
    expected = {
        "overview": 35,
        "text_columns": 24,
        "correlations": 121,
        "histograms": 60,
    }
    actual = {
        name: spark.read.parquet(f"{tmp_path}/profile/{name}").count()
        for name in expected
    }
    assert actual == expected
    assert "intercept" in run("train-model", base_path, tmp_path / "model")
    raw_df = read_table(spark, odd_data, "subscribers")
    raw_df.write.parquet(f"{tmp_path}/inbox")
    run("stream-scores", tmp_path / "model", tmp_path / "inbox", tmp_path / "scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == raw_df.count()


def test_contact_submissions_are_deduplicated(spark, run, odd_data, tmp_path):
    run("validate-contacts", f"{odd_data}/contact_submissions.parquet", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 120


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-contacts", "contact_submissions"),
        ("stream-invoices", "invoice_lines"),
        ("stream-daily-revenue", "invoice_lines"),
        ("stream-sales {namespace}", "shop_order_items"),
    ],
)
def test_stream_processes_all_input_files(
    spark, run, odd_data, namespace, tmp_path, command, table
):
    catalog.create_tables(spark, namespace)
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    read_table(spark, odd_data, table).repartition(2).write.parquet(input_dir)
    run(
        *command.format(namespace=namespace).split(),
        input_dir,
        output_dir,
        "--files-per-batch",
        1,
    )
    assert UpsertFolder(spark, output_dir).version == 2
