"""Tests for workbook parsing and cleaning, using synthetic valid and corrupt files."""

import io
import re
import zipfile
from random import Random

import pytest

from tests.samples import EDGE_CASE_SHEETS, make_workbook, make_workbook_from_xml
from tests.support import assert_same_rows, rows, sample_data
from tillwise.jobs.churn_study import study_workbooks
from tillwise.jobs.workbooks import clean_folder, clean_workbooks
from tillwise.operators.columns import create_local_dataframe
from tillwise.plans import workbooks
from tillwise.queries import workbooks as queries
from tillwise.sources import xlsx
from tillwise.sources.datasets import read_table
from tillwise.sources.workbooks import read_sheets

CLEAN_ROWS = [
    (1, 2, "a", 3.0, 20.25, 60.75, "Yes", 1),
    (1, 4, "a ", 3.0, 20.25, 60.75, "yes", None),
    (1, 6, None, None, 10.0, None, "1", None),
    (1, 7, "7", 2.0, 5.0, 9.5, "No", 0),
    (2, 2, "b", None, None, 1.5, "1", 1),
    (2, 3, "c", 1.0, None, None, "0", 0),
    (2, 4, 'say "d",\r\ntwice', 2.0, None, None, None, None),
    (3, 2, None, None, 1.0, None, "Yes", 1),
    (3, 3, None, None, 2.0, None, "No", 0),
    (3, 4, None, None, 3.0, None, "Yes", 1),
    (3, 5, None, None, 4.0, None, None, None),
    (4, 2, None, None, None, None, "1", None),
    (4, 3, None, None, None, None, "maybe", None),
    (6, 2, None, None, None, None, None, None),
]


def decode(content):
    return dict(xlsx.read_first_sheet(content))


def test_decodes_all_cell_types():
    shared_strings_xml = """<si><t>plain_x000D_ _x005F_x0041_</t></si><si><t/></si>
        <si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"""
    sheet_xml = """
        <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
        <row r="5"><c r="Z5" s="1"/><c><f>1+1</f><v>2</v></c><c r="XFD5" t="b"><v>1</v></c></row>
        <row><c t="e"><v>#N/A</v></c><c t="str"><v>12</v></c></row>"""
    strict_namespace = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    assert decode(
        make_workbook_from_xml(sheet_xml, shared_strings_xml, strict_namespace)
    ) == {
        1: {1: "plain\r _x0041_", 3: "rich "},
        5: {27: 2.0, 16384: "TRUE"},
        6: {1: "#N/A", 2: "12"},
    }


def test_corrupt_file_decodes_unchanged_or_raises_read_error():
    content = make_workbook(EDGE_CASE_SHEETS[1])
    rng = Random(1)
    for offset in range(len(content)):
        corrupted = content[:offset] + rng.randbytes(1) + content[offset + 1 :]
        try:
            sheet = decode(corrupted)
        except xlsx.WORKBOOK_READ_ERRORS:
            continue
        assert sheet == decode(content)


def test_cell_values_round_trip(spark, odd_data):
    expected = []
    for workbook_id, sheet in EDGE_CASE_SHEETS.items():
        header_row = sheet[0] if sheet else []
        headers = {
            col_no: str(text).strip()
            for col_no, text in enumerate(header_row, 1)
            if text is not None
        }
        for sheet_row, values in enumerate(sheet[1:], start=2):
            for col_no, value in enumerate(values, start=1):
                if value is not None:
                    typed_values = (
                        (None, value)
                        if isinstance(value, str)
                        else (float(value), None)
                    )
                    expected.append(
                        (
                            workbook_id,
                            sheet_row,
                            col_no,
                            headers.get(col_no),
                            *typed_values,
                        )
                    )
    assert_same_rows(queries.workbook_cells(spark, odd_data), expected)
    unreadable = rows(queries.workbook_unreadable_files(spark, odd_data), "file_name")
    assert sorted(unreadable) == [("cut.xlsx",), ("empty.xlsx",), ("text.xlsx",)]


def test_large_sheet_is_never_partially_read(spark):
    rows_xml = "".join(f"<row><c><v>{i}</v></c></row>" for i in range(1, 3001))
    suffixes = ["", "<row>", '<row r="7"><c><v>0</v></c></row>']
    contents = [make_workbook_from_xml(rows_xml + suffix) for suffix in suffixes]
    files_df = create_local_dataframe(
        spark, list(enumerate(contents)), "workbook_id int, file_bytes binary"
    )
    cells_df = workbooks.explode_cells(read_sheets(files_df)).select(
        "workbook_id", "header", "number_value"
    )
    assert_same_rows(cells_df, [(0, "1", float(i)) for i in range(2, 3001)])


def test_column_roles(spark, odd_data):
    assert_same_rows(
        queries.workbook_column_roles(spark, odd_data).filter(
            "workbook_id NOT IN (1, 3)"
        ),
        [
            (2, 1, "Churn Value", 2, "numeric", "label"),
            (2, 2, "customerID", 3, "text", "id"),
            (2, 3, "tenure", 2, "numeric", "feature"),
            (2, 4, "tenure", 2, "numeric", "feature"),
            (2, 5, "TotalCharges", 2, "text", "feature"),
            (2, 6, "Churn", 2, "text", "leak"),
            (2, 7, "Unused", 0, "empty", "feature"),
            (4, 1, "churn", 2, "text", "label"),
            (4, 3, "", 2, "text", "feature"),
            (4, 4, "2024", 2, "numeric", "feature"),
            (5, 1, "customerID", 0, "empty", "id"),
            (5, 2, "Churn", 0, "empty", "label"),
        ],
    )


def test_cleaning_resolves_headers_and_labels_per_workbook(spark, odd_data, many_tasks):
    cleaned_df = workbooks.clean_rows(
        read_sheets(read_table(spark, odd_data, "subscriber_workbooks"))
    )
    assert_same_rows(cleaned_df.select(*workbooks.CORE_COLUMNS), CLEAN_ROWS)


def reference_clean_sheet(sheet):
    """Clean one decoded sheet in plain Python, yielding rows without the workbook ID."""
    headers = {
        col_no: "".join(text.lower().split())
        for col_no, text in sorted(sheet.pop(1).items())
    }
    label_column = next(
        (col_no for col_no, header in headers.items() if "churn" in header), None
    )
    labels = [row[label_column] for row in sheet.values() if label_column in row]

    def get_cell(row, *names):
        return row.get(
            next(
                (col_no for col_no, header in headers.items() if header in names), None
            )
        )

    def to_text(value):
        return f"{value:g}" if isinstance(value, float) else value.strip()

    def to_number(value):
        return float(value) if re.fullmatch(r"\s*-?\d+\.?\d*\s*", str(value)) else None

    def parse_label(value):
        if value is None:
            return None, None
        if all(isinstance(label, float) for label in labels):
            return str(int(value)), int(value)
        if all(to_text(label) in ("0", "1", "0.0", "1.0") for label in labels):
            return ("Yes", 1) if float(value) else ("No", 0)
        return to_text(value), {"Yes": 1, "No": 0}.get(to_text(value))

    seen = []
    for sheet_row, row in sheet.items():
        if row not in seen:
            seen.append(row)
            tenure = to_number(get_cell(row, "tenure", "tenuremonths"))
            monthly, total = (
                to_number(get_cell(row, f"{prefix}charges"))
                for prefix in ("monthly", "total")
            )
            if total is None and None not in (tenure, monthly):
                total = round(tenure * monthly, 2)
            numeric_values = tenure, monthly, total
            yield sheet_row, get_cell(row, "customerid"), *numeric_values, *parse_label(
                row.get(label_column)
            )


def test_cleaning_matches_reference_implementation(spark):
    files_df = read_table(spark, sample_data("sf0.1"), "subscriber_workbooks")
    expected = []
    for workbook_id, _, content in rows(files_df):
        if zipfile.is_zipfile(io.BytesIO(content)):
            expected += [
                (workbook_id, *row) for row in reference_clean_sheet(decode(content))
            ]
    cleaned_df = workbooks.clean_rows(read_sheets(files_df))
    assert_same_rows(cleaned_df.select(*workbooks.CORE_COLUMNS), expected)


def test_every_file_is_read_or_reported_as_unreadable(spark, tmp_path):
    input_dir = tmp_path / "in"
    valid_bytes = make_workbook(EDGE_CASE_SHEETS[3])
    (input_dir / "east" / "coast").mkdir(parents=True)
    for name in ("a.xlsx", "east/a.xlsx", "_north.xlsx", "east/coast/.old.xlsx"):
        (input_dir / name).write_bytes(valid_bytes)
    (input_dir / "east" / "empty.xlsx").write_bytes(b"")
    # Mislabel deflated parts as LZMA. The method field is at offset 10 of each central directory entry.
    (input_dir / "lzma.xlsx").write_bytes(
        re.sub(rb"(?s)(PK\x01\x02.{6})\x08", b"\\1\x0e", valid_bytes)
    )
    cleaned_df = clean_folder(spark, str(input_dir), f"{tmp_path}/out")
    assert set(rows(cleaned_df, "workbook_id")) == {("a.xlsx",), ("east/a.xlsx",)}
    unreadable = rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_files"), "workbook_id"
    )
    expected = ["_north.xlsx", "east/coast/.old.xlsx", "east/empty.xlsx", "lzma.xlsx"]
    assert sorted(name for (name,) in unreadable) == expected
