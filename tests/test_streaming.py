"""Check that each streaming job matches its batch equivalent after being stopped and restarted."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import make_invoice_line
from tests.support import Stop, assert_same_rows, rows, fail_on_nth_call
from tillwise.jobs.merge import read_merged_tables
from tillwise.ml.features import Feature
from tillwise.ml.logistic import LogisticModel, Term
from tillwise.operators.columns import create_local_dataframe
from tillwise.plans.contacts import count_daily_errors, validate_contacts
from tillwise.plans.invoices import clean_lines
from tillwise.plans.shop import Shop
from tillwise.plans.subscribers import clean_charges
from tillwise.schemas import INVOICE_LINES_SCHEMA, RETAIL_TABLES
from tillwise.sources import files
from tillwise.sources.datasets import read_table
from tillwise.sources.upserts import UpsertFolder
from tillwise.streaming import contacts, invoices, sales, scoring
from tillwise.streaming.runner import Inbox


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Provide a runner that streams rows in three shuffled micro-batches and returns the output store.

    Two failures are injected in the second micro-batch: just before the commit and just after it.
    """
    original_upsert = UpsertFolder.upsert

    def fail_after_second_commit(store, delivery, changes):
        original_upsert(store, delivery, changes)
        if store.version == 2:
            raise Stop

    def run_with_restarts(df, start_query):
        source = Inbox(f"{tmp_path}/inbox", files_per_batch=1)
        output_dir = f"{tmp_path}/output"
        df.repartition(3).write.parquet(source.folder)
        fail_on_nth_call(monkeypatch, files, "create_text", call=2)
        monkeypatch.setattr(UpsertFolder, "upsert", fail_after_second_commit)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="Stop"):
                start_query(source, output_dir).awaitTermination()
        start_query(source, output_dir).awaitTermination()
        store = UpsertFolder(spark, output_dir)
        assert store.version == 3
        return store

    return run_with_restarts


def test_daily_revenue(spark, odd_data, replay):
    raw_df = read_table(spark, odd_data, "invoice_lines")
    store = replay(raw_df, partial(invoices.start_daily_revenue, spark))
    daily_groups = clean_lines(raw_df).groupBy(
        F.col("invoiced_at").cast("date"), "status"
    )
    expected_df = daily_groups.agg(
        F.count("*"), F.sum("quantity"), F.expr("sum(quantity * unit_price)")
    )
    assert_same_rows(store.read(invoices.DAILY_REVENUE), rows(expected_df))


def test_large_daily_revenue_does_not_overflow(spark, tmp_path):
    lines = [
        make_invoice_line(i, quantity="999999999", price="999999999")
        for i in range(200)
    ]
    create_local_dataframe(spark, lines, INVOICE_LINES_SCHEMA).write.parquet(
        f"{tmp_path}/inbox"
    )
    output_dir = f"{tmp_path}/output"
    invoices.start_daily_revenue(
        spark, Inbox(f"{tmp_path}/inbox"), output_dir
    ).awaitTermination()
    amounts_df = (
        UpsertFolder(spark, output_dir).read(invoices.DAILY_REVENUE).select("amount")
    )
    assert_same_rows(amounts_df, [(200.0 * 999999999**2,)])


def test_monthly_sales(spark, odd_data, replay):
    tables = Shop.in_folder(spark, odd_data)
    store = replay(
        tables["order_items"], partial(sales.start_monthly_sales, tables["orders"])
    )
    assert_same_rows(store.read(sales.MONTHLY_SALES), rows(tables["monthly_sales"]))


def test_contact_validation(spark, odd_data, replay):
    submissions_df = read_table(spark, odd_data, "contact_submissions")
    store = replay(submissions_df, partial(contacts.start_contact_validation, spark))
    validated_df = validate_contacts(submissions_df)
    valid_df = validated_df.filter("is_valid")
    invalid_df = validated_df.filter("NOT is_valid").drop("is_valid")
    assert_same_rows(
        store.read(contacts.DAILY_ERRORS), rows(count_daily_errors(validated_df))
    )
    assert_same_rows(
        store.read(contacts.VALID_SUBMISSIONS), rows(valid_df, *submissions_df.columns)
    )
    assert_same_rows(
        store.history(contacts.INVALID_SUBMISSIONS).drop("_version"), rows(invalid_df)
    )


def test_scoring_processes_each_batch_exactly_once(spark, odd_data, tmp_path):
    terms = [
        Term(Feature("total_charges"), 10, 5, 0.5),
        Term(Feature("city", "Zug"), 0.2, 0.4, -1),
    ]
    model = LogisticModel(terms, intercept=0.25)
    model.save(spark, f"{tmp_path}/model")
    raw_df = read_table(spark, odd_data, "subscribers")
    source = Inbox(f"{tmp_path}/inbox")
    for batch_filter in ("row_no > 100", "row_no <= 100", "false"):
        raw_df.filter(batch_filter).write.parquet(source.folder, mode="append")
        query = scoring.start_scoring(
            spark, f"{tmp_path}/model", source, f"{tmp_path}/scores"
        )
        query.awaitTermination()
    expected_df = model.score(clean_charges(raw_df), ["row_no", "customer_id"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores"), rows(expected_df))
