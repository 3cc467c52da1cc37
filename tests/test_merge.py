"""Tests for merging deliveries of invoice lines. All data is synthetic."""

from tests.samples import make_invoice_line
from tests.support import assert_same_rows, rows, rows_moved
from tillwise.jobs.merge import (
    read_item_outcomes,
    merge_delivery,
    merge_export,
    read_merged_tables,
)
from tillwise.operators.columns import create_local_dataframe
from tillwise.schemas import INVOICE_LINES_SCHEMA
from tillwise.sources.upserts import Delivery, UpsertFolder


def test_merge_preserves_ids_rounds_after_summing_and_is_idempotent(spark, tmp_path):
    first_batch = [
        make_invoice_line(10, stock_code="left alone"),
        make_invoice_line(11, stock_code="rounds alike", quantity="1.5"),
        make_invoice_line(12, stock_code="grows", quantity="0.4"),
    ]
    second_batch = [
        make_invoice_line(20, stock_code="rounds alike", quantity="0.5", price="9"),
        make_invoice_line(1, stock_code="grows", quantity="0.4", price="7"),
        make_invoice_line(22, stock_code="added"),
    ]
    for name, lines in [
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        store = UpsertFolder(spark, str(tmp_path))
        merge_delivery(
            store,
            Delivery(name),
            create_local_dataframe(spark, lines, INVOICE_LINES_SCHEMA),
        )
    assert_same_rows(
        read_item_outcomes(store).drop("order_id"),
        [
            ("left alone", 1, 2.5, "unchanged"),
            ("rounds alike", 2, 2.5, "unchanged"),
            ("grows", 1, 7, "updated"),
            ("added", 1, 2.5, "inserted"),
        ],
    )
    item_ids = dict(
        rows(read_merged_tables(store)["order_items"], "product_id", "order_item_id")
    )
    assert item_ids == {"grows": 1, "left alone": 2, "rounds alike": 3, "added": 4}


def test_small_merge_reads_and_shuffles_fraction_of_large_store(
    spark, tmp_path, many_tasks
):
    def make_lines_df(*range_args):
        return spark.range(*range_args).selectExpr(
            "id AS line_no",
            *(
                f"string(1000000 + id) AS {key}"
                for key in ("invoice", "stock_code", "customer_id")
            ),
            *(
                f"'1' AS {name}"
                for name in ("description", "quantity", "price", "country")
            ),
            "'2024-01-05 10:00:00' AS invoice_date",
        )

    store = UpsertFolder(spark, str(tmp_path))
    stored_row_count = 4 * 100_000
    merge_delivery(store, Delivery("large"), make_lines_df(100_000))
    late_and_new_df = make_lines_df(500, 505).union(make_lines_df(99_995, 100_010))
    with rows_moved(spark) as metrics:
        merge_delivery(store, Delivery("small"), late_and_new_df)
    assert 0 < metrics["read"] < stored_row_count / 10
    assert 0 < metrics["shuffled"] < stored_row_count / 400
    outcome_counts = dict(rows(read_item_outcomes(store).groupBy("outcome").count()))
    assert outcome_counts == {"inserted": 10, "updated": 10, "unchanged": 99_990}
