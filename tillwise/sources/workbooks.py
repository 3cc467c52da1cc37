"""Read ``.xlsx`` workbooks with arbitrary layouts in parallel.

Workbooks are not splittable, but the format limits their size, so each is decoded in one task.
"""

import pickle
import sys
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.text import WHITESPACE_CHARS
from tillwise.operators.columns import union_all
from tillwise.sources import files, listing, xlsx

HEADER_ROW = 1

_SHEET_ROW_SCHEMA = """
    sheet_row int,
    cells array<struct<column_no int, header string, number_value double, text_value string>>,
    error string
"""
_ROWS_PER_BATCH = 1024

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read every file as ``workbook_id`` (its relative path) and ``file_bytes``.

    Spark cannot read entries whose names start with ``_`` or ``.``, so their bytes are null.
    """
    files.require_exists(spark, input_dir, "Workbook folder")
    binary_df = spark.read.load(
        input_dir, format="binaryFile", recursiveFileLookup=True
    )
    content_df = binary_df.selectExpr(
        "input_file_name() AS name", "content AS file_bytes"
    )
    skipped_df = listing.list_input_files(binary_df).join(
        content_df, "name", "left_anti"
    )
    empty_files_df = skipped_df.withColumn("file_bytes", F.lit(b""))
    workbook_id = listing.relative_to(spark, F.col("name"), input_dir).alias(
        "workbook_id"
    )
    all_files_df = union_all(
        [content_df, empty_files_df, listing.list_hidden_entries(spark, input_dir)]
    )
    return all_files_df.select(workbook_id, "file_bytes")


def read_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, including the header row.

    ``cells`` lists the row's non-empty cells from left to right, each with its column's trimmed
    header. An unreadable file yields a single row with only ``workbook_id`` and ``error`` set.
    """
    schema = StructType(
        [workbooks_df.schema["workbook_id"], *StructType.fromDDL(_SHEET_ROW_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (workbook_id.as_py(), *row)
            for batch in batches
            for workbook_id, content in zip(*batch.columns, strict=True)
            for row in _parse_sheet_rows(content.as_py())
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return workbooks_df.select("workbook_id", "file_bytes").mapInArrow(decode, schema)


def _parse_sheet_rows(content: bytes | None) -> Iterator[tuple]:
    """Yield the first sheet's rows, or a single error row if the file is unreadable.

    Rows are buffered in compressed batches so that a corrupt file produces no partial output.
    """
    if content is None:
        yield None, None, "Not opened, because its name starts with _ or ."
        return
    compressed_batches, raw_headers = [], {}
    try:
        for batch in batched(xlsx.read_first_sheet(content), _ROWS_PER_BATCH):
            raw_headers = dict(batch).get(HEADER_ROW, raw_headers)
            compressed_batches.append(zlib.compress(pickle.dumps(batch), level=1))
    except xlsx.WORKBOOK_READ_ERRORS as error:
        yield None, None, f"{type(error).__name__}: {error}"
        return
    headers = {
        column_no: _format_header(value) for column_no, value in raw_headers.items()
    }
    for batch in compressed_batches:
        for sheet_row, values in pickle.loads(zlib.decompress(batch)):
            yield sheet_row, [
                _build_cell(col, headers.get(col), values[col])
                for col in sorted(values)
            ], None


def _format_header(value: float | str) -> str:
    return (
        value.strip(WHITESPACE_CHARS)
        if isinstance(value, str)
        else repr(value).removesuffix(".0")
    )


def _build_cell(column_no: int, header: str | None, value: float | str) -> tuple:
    if isinstance(value, str):
        return column_no, header, None, value
    return column_no, header, value, None
