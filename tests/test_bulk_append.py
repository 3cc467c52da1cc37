"""Tests for bulk appending delivered files. All records, valid and invalid, are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import Stop, assert_same_rows, rows
from tillwise.jobs.bulk_append import LOG_TABLE, append_deliveries, read_deliveries
from tillwise.schemas import CUSTOMERS, PRODUCTS, RETAIL_TABLES
from tillwise.sources import catalog

FILES = {
    "customers": {
        1: ['1,"", Ek ,a@shop.test,2024-01-01,CL', "2,B,B,A@shop.test,2024-01-01,CL"],
        2: ["3,C,C,c@shop.test,2024-01-01,CL", "4,,D,d@shop.test,2024-01-01,CL"],
        3: ["5,E,E,e@shop.test,2024,CL"],
    },
    "products": {
        1: ['P1,"Mug,\nblue",Home,0'],
        2: ['P2,Jug,Home,"4,95"'],
        3: ["P3,Cup,Home,1,surplus"],
    },
    "orders": {
        1: ["10,3,2024-01-02,completed"],
        7: ["11,1,2024-01-02,completed", "12,2,2024-01-02,pending"],
    },
    "order_items": {
        1: ["1,11,P1,2,0.50"],
        2: ["2,10,P1,1,0.50"],
        3: ["3,11,P1,0,0.50"],
        4: ["4,11,P1,1,0.50", "5,11,P1,1,0.50"],
        5: ["4,12,P1,1,0.50"],
    },
}
STORED_ROW_COUNTS = {"customers": 2, "products": 1, "orders": 2, "order_items": 1}


def write_delivery(input_dir, table, batch_id, lines):
    batch_dir = input_dir / table.name / f"batch_id={batch_id}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    (batch_dir / "rows.csv").write_text("\n".join([",".join(table.columns), *lines]))


@pytest.fixture
def folder(tmp_path):
    for table in RETAIL_TABLES:
        for batch_id, lines in FILES[table.name].items():
            write_delivery(tmp_path, table, batch_id, lines)
    return str(tmp_path)


def sizes(spark, namespace):
    return {
        name: spark.table(f"{namespace}.{name}").count() for name in STORED_ROW_COUNTS
    }


def test_accepts_or_rejects_entire_files(spark, namespace, folder):
    report_df = append_deliveries(spark, folder, namespace)
    assert (
        dict(rows(report_df.filter("accepted"), "table_name", "appended_rows"))
        == STORED_ROW_COUNTS
    )
    assert sizes(spark, namespace) == STORED_ROW_COUNTS
    expected_customer = ("1", "", " Ek ", "a@shop.test", date(2024, 1, 1), "CL")
    assert expected_customer in rows(spark.table(f"{namespace}.customers"))
    rejected_df = spark.table(f"{namespace}.{LOG_TABLE}").filter("NOT accepted")
    assert_same_rows(
        rejected_df.select("table_name", "batch_id", "file_rows", "bad_rows", "error"),
        [
            ("customers", 2, 2, 1, "first_name is missing"),
            ("customers", 3, 1, 1, "signup_date is not of type date"),
            ("products", 2, 1, 1, "unit_price is not of type decimal(12,2)"),
            ("products", 3, 1, 1, "wrong number of fields"),
            ("orders", 1, 1, 1, "customer_id is not in customers"),
            ("order_items", 2, 1, 1, "order_id is not in orders"),
            ("order_items", 3, 1, 1, "quantity is not allowed"),
            ("order_items", 4, 2, 1, "order_item_id is not unique"),
            ("order_items", 5, 1, 1, "order_item_id is not unique"),
        ],
    )


def test_rerun_completes_partially_appended_file(spark, namespace, folder, monkeypatch):
    original_append_rows = catalog.append_rows

    def fail_during_orders_append(df, target, table):
        if table.name == "orders":
            original_append_rows(df.filter("order_id = '11'"), target, table)
            raise Stop
        original_append_rows(df, target, table)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(catalog, "append_rows", fail_during_orders_append)
        append_deliveries(spark, folder, namespace)
    accepted_df = append_deliveries(spark, folder, namespace).filter("accepted")
    appended_counts = dict(rows(accepted_df, "table_name", "appended_rows"))
    assert appended_counts == {
        "customers": 0,
        "products": 0,
        "orders": 1,
        "order_items": 1,
    }
    assert sizes(spark, namespace) == STORED_ROW_COUNTS


def test_treats_each_file_as_batch_when_batch_id_is_missing(spark, namespace, tmp_path):
    customer_lines = [",".join(CUSTOMERS.columns), *FILES["customers"][1]]
    (tmp_path / "customers.csv").write_text("\n".join(customer_lines))
    (tmp_path / "products").mkdir()
    for name, line in {
        "good.csv": "P1,Mug,Home,1",
        "bad.csv": "P2,Jug,Home,-1",
    }.items():
        (tmp_path / "products" / name).write_text(
            ",".join(PRODUCTS.columns) + "\n" + line
        )
    append_deliveries(spark, str(tmp_path), namespace)
    log_rows = rows(spark.table(f"{namespace}.{LOG_TABLE}"), "file", "appended_rows")
    appended_counts = {file.rpartition("/")[2]: count for file, count in log_rows}
    assert appended_counts == {"customers.csv": 2, "good.csv": 1, "bad.csv": 0}


def test_revalidates_accepted_batch_when_content_changes(spark, namespace, tmp_path):
    write_delivery(tmp_path, PRODUCTS, 1, ["P1,Mug,Home,1"])
    append_deliveries(spark, str(tmp_path), namespace)
    write_delivery(tmp_path, PRODUCTS, 1, ["P2,Jug,Home,-1"])
    report_df = append_deliveries(spark, str(tmp_path), namespace)
    assert rows(report_df) == [("products", 1, 1, 1, False, 0)]


def test_type_mismatch_reports_error_instead_of_silent_null(spark, folder):
    assert_same_rows(
        read_deliveries(spark, f"{folder}/products", PRODUCTS).drop("file"),
        [
            (1, "P1", "Mug,\nblue", "Home", 0, None),
            (2, "P2", "Jug", "Home", None, "unit_price is not of type decimal(12,2)"),
            (3, "P3", "Cup", "Home", 1, "wrong number of fields"),
        ],
    )


def test_read_fails_on_reordered_header(spark, tmp_path):
    header = ["batch_id", *reversed(CUSTOMERS.columns)]
    (tmp_path / "rows.csv").write_text(
        ",".join(header) + "\n1,CL,2024-01-01,a@shop.test,A,A,1\n"
    )
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_deliveries(spark, str(tmp_path), CUSTOMERS).collect()
