"""Small edge-case test tables. All names, addresses and invalid values are synthetic."""

import io
import math
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.schemas import ORDER_STATUSES, SUBSCRIBERS_SCHEMA
from tillwise.sources.datasets import TABLE_SCHEMAS

SHEET_XMLNS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_XMLNS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "12d",
    "1f",
    "NaN",
    "Infinity",
    "4,95",
    "0x1p3",
    "1e",
    ".",
    "٣",
]


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to ``data_dir`` as Parquet. All other tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_invoice_line(line_no: int, **overrides: str | None) -> tuple:
    """Build a raw invoice line from valid defaults and the given field overrides."""
    defaults = {
        "invoice": "500",
        "stock_code": "A",
        "description": "Mug",
        "quantity": "1",
        "invoice_date": "2024-01-05 10:00:00",
        "price": "2.50",
        "customer_id": "17.0",
        "country": "Chile",
    }
    return line_no, *(defaults | overrides).values()


def make_subscriber(row_no: int, **fields: object) -> tuple:
    """Build a raw subscriber row. Unspecified fields are null."""
    column_names = [column.split()[0] for column in SUBSCRIBERS_SCHEMA.split(",")]
    return row_no, *(fields.get(name) for name in column_names[1:])


def make_workbook(rows: Sequence[Sequence[object]]) -> bytes:
    """Build an xlsx file with ``rows`` in its first sheet. Cells set to None are omitted."""

    def render_cell(row_no: int, col_index: int, value: object) -> str:
        cell_ref = (
            "A" * (col_index // 26) + chr(ord("A") + col_index % 26) + str(row_no)
        )
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    xml_rows = [
        f'<row r="{row_no}">'
        + "".join(render_cell(row_no, *cell) for cell in enumerate(row))
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    ]
    return make_workbook_from_xml("".join(xml_rows))


def make_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", xmlns: str = SHEET_XMLNS
) -> bytes:
    """Build an xlsx file whose first tab is stored as sheet2.xml, after a dummy sheet1.xml."""

    def render_relationships(targets: Mapping[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_XMLNS}/{rel_type}" Target="{target}"/>'
            for index, (target, rel_type) in enumerate(targets.items())
        )
        return f"<Relationships>{entries}</Relationships>"

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    namespaces = f'xmlns="{xmlns}" xmlns:r="{_RELATIONSHIPS_XMLNS}"'
    dummy_data = "<row><c><v>0</v></c></row><row><c><v>0</v></c></row>"
    parts = {
        "_rels/.rels": render_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            {
                "sheet1.xml": "worksheet",
                "/xl/sheet2.xml": "worksheet",
                "texts.xml": "sharedStrings",
            }
        ),
        "xl/sheet1.xml": f"<worksheet {namespaces}><sheetData>{dummy_data}</sheetData></worksheet>",
        "xl/sheet2.xml": f"<worksheet {namespaces}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/texts.xml": f"<sst {namespaces}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, with hot keys, orphans, nulls and duplicates."""
    rng = Random(seed)
    tables = {
        "invoice_lines": make_edge_case_invoice_lines(rng),
        "subscribers": _make_edge_case_subscribers(rng),
        "contact_submissions": _make_edge_case_submissions(rng),
        "subscriber_workbooks": [
            *(
                (file_no, f"{file_no}.xlsx", make_workbook(sheet))
                for file_no, sheet in EDGE_CASE_SHEETS.items()
            ),
            (90, "cut.xlsx", make_workbook(EDGE_CASE_SHEETS[1])[:300]),
            (91, "text.xlsx", b"export failed"),
            (92, "empty.xlsx", b""),
        ],
    }
    for name, rows in _make_edge_case_shop(rng, range(1, 25), 1).items():
        tables[f"shop_{name}"] = rows
    for name, rows in _make_edge_case_shop(rng, range(23, 60), 480).items():
        tables[f"staged_{name}"] = _make_staging_rows(rng, rows)
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_edge_case_invoice_lines(rng: Random) -> list[tuple]:
    """Generate raw invoice lines whose fields are randomly padded, unusual or invalid."""
    valid_values = {
        "invoice": [
            "9",
            "9",
            "9",
            "10",
            "C10",
            "c10",
            "A7",
            " 501\u3000",
            "é",
            "\U0001f9fe",
        ],
        "stock_code": ["A", "A", "a", "B\xa0", "C", "D", "Ａ", "\U0001f4e6"],
        "description": [None, "", "Mug", ' a "big",\r\nmug ', "NA"],
        "quantity": ["1", "-2", "+3", "0.1", "0.2", "1.5", ".5", "2.", "1e1", "\t4\n"],
        "invoice_date": [
            "2024-01-31 23:59:59",
            "2024-03-10 02:30:00",
            " 11/3/2024 1:30\u2003",
        ],
        "price": ["3", "1.005", "-1.005", "2.675", "0", "1.2E1", "-0.004", " 9.99 "],
        "customer_id": ["17", "17.0", " 17 ", "18.5", "19.5", "-0.4", "1e2"],
        "country": [None, "", "Chile", " Peru"],
    }
    valid_values["invoice"] += map(str, range(600, 640))
    valid_values["invoice_date"] += (f"{month}/9/2025 9:05" for month in range(1, 13))
    invalid_numbers = [*INVALID_NUMBERS, "1e9", "-1e9", "1e999"]
    invalid_values = {
        "invoice": [None, "", "\xa0"],
        "stock_code": [None, "\n"],
        "quantity": [*invalid_numbers, "0", "-0.0"],
        "invoice_date": [
            None,
            "2023-02-30 10:00:00",
            "2024-01-05",
            "13/1/2024 1:00",
            "soon",
        ],
        "price": invalid_numbers,
        "customer_id": invalid_numbers,
    }

    def sample_value(name: str) -> str | None:
        return rng.choice(
            invalid_values.get(name, [None])
            if rng.random() < 0.1
            else valid_values[name]
        )

    return [
        make_invoice_line(3 * i, **{name: sample_value(name) for name in valid_values})
        for i in range(401)
    ]


EDGE_CASE_SHEETS = {
    1: [
        [
            " Customer ID ",
            "Tenure\xa0Months",
            "Monthly Charges",
            "Total Charges",
            "Churn Label",
        ],
        ["a", 3, 20.25, " ", " Yes "],
        ["a", 3, 20.25, " ", " Yes "],
        ["a ", " 3 ", 20.25, "1,204.50", "yes"],
        [],
        [None, "new", 10, None, "1"],
        [7, 2, "5e0", 9.5, "No", "beyond the headers"],
    ],
    2: [
        [
            "Churn Value",
            "customerID",
            "tenure",
            "tenure",
            "TotalCharges",
            "Churn",
            "Unused",
        ],
        [1, "b", None, 5, 1.5, "Yes"],
        [0.9, "c", 1, 6, "n/a", "No"],
        [None, 'say "d",\r\ntwice', 2],
    ],
    3: [["churn", "MonthlyCharges"], ["1.0", 1], [" 0", 2], [1, 3], [None, 4]],
    4: [["churn", None, " ", 2024], [1, "x", "y", 1], ["maybe", "x", " ", 2.5]],
    5: [["customerID", "Churn"]],
    6: [[], ["no header", 1]],
    7: [],
}


def _make_edge_case_shop(
    rng: Random, ids: range, first_item_no: int
) -> dict[str, list[tuple]]:
    prices = [Decimal(text) for text in ("0.00", "10.00", "10.00", "0.01", "25.50")]
    dates = [
        date(2023, 11, 30) + timedelta(days)
        for days in (0, 1, 31, 32, 32, 150, 200, 400)
    ]
    customers = [
        (str(i), "", f"Ø{i} ", f"{i}@shop.test", dates[i % 8], "CL") for i in ids
    ]
    categories = ["Toys", "toys", "Toys ", ""]
    products = [
        (f"P{i}", f'"{i}",\n\U0001f381', categories[i % 4], prices[i % 5]) for i in ids
    ]
    customer_keys = [str(i) for i in ids[:-3]] + [str(ids[0])] * 12 + ["01", "1 "]
    order_ids = [
        str(i) for i in range(first_item_no // 3 + 1, first_item_no // 3 + 163)
    ]
    statuses = [*ORDER_STATUSES, *["completed"] * 30, "Completed", "completed ", ""]
    orders = [
        (order_id, *map(rng.choice, (customer_keys, dates, statuses)))
        for order_id in order_ids
    ]
    orders.append((f"last{first_item_no}", str(ids[1]), date(2025, 4, 1), "cancelled"))
    order_keys = order_ids[:-20] + order_ids[8:9] * 70 + ["none", "9 "]
    product_keys = [f"P{i}" for i in ids[:-3]] + [f"P{ids[0]}"] * 12 + ["p1"]
    items = [
        (i * i * i, *map(rng.choice, (order_keys, product_keys, [1, 1, 2], prices)))
        for i in range(first_item_no, first_item_no + 482)
    ]
    items.append(
        (
            -first_item_no,
            order_ids[0],
            product_keys[0],
            2**31 - 1,
            Decimal("9999999999.99"),
        )
    )
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": items,
    }


def _make_staging_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    def maybe_corrupt(value: object) -> object:
        draw = rng.random()
        if draw < 0.02:
            return None
        return -value if draw < 0.04 and isinstance(value, int | Decimal) else value

    staged = [(index // 3, *map(maybe_corrupt, row)) for index, row in enumerate(rows)]
    return [*staged, staged[10], staged[10], (999, *staged[20][1:])]


def _make_edge_case_subscribers(rng: Random) -> list[tuple]:
    choices = {
        "customer_id": [None, "a", "a ", "A", *map(str, range(200))],
        "head_count": [1, 1, 1, None],
        "country": ["X"],
        "city": [None, "NA", "", " ", "Zürich", "Zug", "Zug", "Ａ", "\U0001f3d9"],
        "zip_code": [41000, 41001, 45403, None],
        "latitude": [0.1, 0.1, math.nan, math.inf, None],
        "gender": ["a", "b", None],
        "senior_citizen": ["a", "b", None],
        "tenure_months": [
            *map(str, range(0, 73, 6)),
            " 12 ",
            "0.5",
            "1e1",
            "new",
            None,
        ],
        "contract": ["Month-to-month", "One year", "one year", "Two year ", None],
        "monthly_charges": [0.1, 0.3, 0.7, 1.2, 2.25, 3.1, -math.inf, math.nan, None],
        "total_charges": [
            *map(str, range(30)),
            "\u30005.5\n",
            "-1",
            "1e999",
            *INVALID_NUMBERS,
        ],
        "churn_label": [*["Yes", "No", "No"] * 4, " Yes\xa0", "yes", "1", "", None],
        "churn_value": [0, 1],
        "churn_score": [1, 49, 50, 51, 100, None],
        "churn_reason": [
            None,
            None,
            "",
            "Price",
            "price",
            'It was "slow",\r\nat night ',
            "null",
        ],
    }
    records = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(160)
    ]
    # These two records differ only in which of two adjacent columns is null.
    records += [
        {"gender": "a", "churn_label": "No"},
        {"senior_citizen": "a", "churn_label": "No"},
    ]
    records += [records[0]] * 80 + records[1:6] + [{}, {}, {"contract": "Trial"}]
    rng.shuffle(records)
    return [make_subscriber(2 * i, **fields) for i, fields in enumerate(records)]


def _make_edge_case_submissions(rng: Random) -> list[tuple]:
    texts = [None, "", " \t\u3000", "Ann", " two\nlines\xa0", "\u200b"]
    emails = [
        None,
        "",
        "a@b.co",
        " A@B.CO\n",
        "a@b",
        "a b@c.de",
        "a@@b.co",
        "@b.co",
        "a@.co",
    ]
    emails += [
        "a@b.",
        "a@..c",
        "a@b..",
        "a.b@c",
        "a@b\xa0c.de",
        "\U0001f4e7@\U0001f310.x",
    ]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 23, 59),
        datetime(2024, 1, 1),
    ]
    rows = [
        (i, *map(rng.choice, (timestamps, texts, emails, texts))) for i in range(120)
    ]
    return rows + rows[:10] + rows[:1] * 60
