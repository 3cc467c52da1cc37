"""Auditing and cleaning of parsed subscriber workbooks, using each workbook's own headers.

The input is the output of :func:`tillwise.sources.workbooks.read_sheets`. The file format limits
the size of a sheet, so partitioning by workbook cannot overload a task.
"""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import coerce_number, finite_or_null, format_number
from tillwise.functions.text import normalize_header, strip
from tillwise.operators import cleaning
from tillwise.plans.subscribers import (
    ID_HEADERS,
    LABEL_COLUMN,
    LABEL_TEXT_COLUMN,
    LABEL_KEYWORD,
    MONTHLY_HEADERS,
    TENURE_HEADERS,
    TOTAL_HEADERS,
)
from tillwise.sources.workbooks import HEADER_ROW
from tillwise.sources.xlsx import MAX_COLUMNS

ROW_KEYS = ("workbook_id", "sheet_row")
_NUMERIC_HEADERS = {
    "tenure_months": TENURE_HEADERS,
    "monthly_charges": MONTHLY_HEADERS,
    "total_charges": TOTAL_HEADERS,
}
_CORE_HEADERS = {"customer_id": ID_HEADERS, **_NUMERIC_HEADERS}
CORE_COLUMNS = (*ROW_KEYS, *_CORE_HEADERS, LABEL_TEXT_COLUMN, LABEL_COLUMN)

_COLUMN_KIND_EXPR = """
    CASE WHEN filled_cells = 0 THEN 'empty' WHEN text_cells = 0 THEN 'numeric' ELSE 'text' END
"""
_COLUMN_TYPE_EXPR = """
    CASE WHEN count(text_value) > 0 OR count(number_value) = 0 THEN 'string'
         WHEN bool_and(try_cast(number_value AS bigint) <=> number_value) THEN 'bigint'
         ELSE 'double' END
"""


def get_unreadable_files(sheets_df: DataFrame) -> DataFrame:
    """Return the files that could not be read as workbooks, with the error for each."""
    return sheets_df.filter("error IS NOT NULL").select("workbook_id", "error")


def explode_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, excluding the header row."""
    return sheets_df.filter(_is_data_row()).select(*ROW_KEYS, F.inline("cells"))


def infer_column_roles(sheets_df: DataFrame) -> DataFrame:
    """Return the non-empty cell count, ``kind`` and model ``role`` per column with a header."""
    column_stats_df = (
        sheets_df.select(*ROW_KEYS, F.inline("cells"))
        .filter("header IS NOT NULL")
        .groupBy("workbook_id", "column_no", "header")
        .agg(
            F.count_if(_is_data_row()).alias("filled_cells"),
            F.count_if(_is_data_row() & F.col("text_value").isNotNull()).alias(
                "text_cells"
            ),
        )
    )
    header = normalize_header("header")
    churn_column_no = F.when(header.contains(LABEL_KEYWORD), F.col("column_no"))
    label_column_no = F.min(churn_column_no).over(Window.partitionBy("workbook_id"))
    role = (
        F.when(header.isin(*ID_HEADERS), "id")
        .when(churn_column_no == label_column_no, "label")
        .when(churn_column_no.isNotNull(), "leak")
        .otherwise("feature")
    )
    return column_stats_df.withColumns(
        {"kind": F.expr(_COLUMN_KIND_EXPR), "role": role}
    ).drop("text_cells")


def clean_rows(sheets_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each workbook and apply the subscriber table's cleaning rules.

    The result has the :data:`CORE_COLUMNS`, followed by the row's ``cells`` and its workbook's
    ``layout``, which :func:`pivot_to_wide_table` uses to restore the remaining columns.
    """
    sheets_df = sheets_df.repartition("workbook_id")
    deduplicated_df = (
        sheets_df.filter(_is_data_row())
        .groupBy("workbook_id", "cells")
        .agg(F.min("sheet_row").alias("sheet_row"))
    )
    joined_df = deduplicated_df.join(_infer_layouts(sheets_df), "workbook_id", "left")
    extracted_df = joined_df.withColumns(
        {role: _get_cell_by_role(role) for role in (*_CORE_HEADERS, "label")}
    )
    numeric_columns = {name: _number(F.col(name)) for name in _NUMERIC_HEADERS}
    typed_df = extracted_df.withColumns(
        {"customer_id": _cell_to_text(F.col("customer_id")), **numeric_columns}
    )
    imputed_df = cleaning.impute_product(
        typed_df, "total_charges", "monthly_charges", "tenure_months"
    )
    return _add_label_columns(imputed_df).select(
        *CORE_COLUMNS, _build_cleaned_cells().alias("cells"), "layout"
    )


def pivot_to_wide_table(
    cleaned_df: DataFrame,
    distinct_headers: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Pivot the cleaned rows into a wide table with one column per header across all workbooks.

    Headers that differ only in case or whitespace map to the same column, as do the two tenure
    aliases. A column is numeric if all its cells are numeric. Tenure and charges hold their
    cleaned values, and the normalized label comes last. ``distinct_headers`` drops columns whose
    header is missing or duplicates an earlier one. Raises ``ValueError`` if the workbooks have
    more than ``max_columns`` columns in total.
    """
    fields = _infer_wide_schema(cleaned_df, max_columns)
    if distinct_headers:
        fields = [field for field in fields if field.key.endswith(" 0")]
    names = _deduplicate_column_names(
        (field.name for field in fields),
        taken=(*ROW_KEYS, LABEL_TEXT_COLUMN, LABEL_COLUMN),
    )
    entries = F.transform(
        "cells",
        lambda cell: F.struct(_get_column_key(cell["column_no"]), _cell_to_text(cell)),
    )
    values = F.col("values")
    columns = (values[field.key].cast(field.kind) for field in fields)
    mapped_df = cleaned_df.withColumn("values", F.map_from_entries(entries))
    return mapped_df.select(*ROW_KEYS, *columns, LABEL_TEXT_COLUMN, LABEL_COLUMN).toDF(
        *ROW_KEYS, *names, LABEL_TEXT_COLUMN, LABEL_COLUMN
    )


def _is_data_row() -> Column:
    return F.col("sheet_row") > HEADER_ROW


def _infer_layouts(sheets_df: DataFrame) -> DataFrame:
    """Build a ``layout`` struct per workbook that maps each role to its leftmost column number.

    For each column with a header, ``keys`` holds its cross-workbook key (the normalized header
    plus an occurrence index), and ``blanks`` holds an empty placeholder cell.
    """
    predicates = {
        role: f"IN ({', '.join(map(repr, names))})"
        for role, names in _CORE_HEADERS.items()
    }
    predicates["label"] = f"LIKE '%{LABEL_KEYWORD}%'"
    role_positions = [
        F.expr(
            f"get(filter(cells, (cell, i) -> folded[i] {predicate}), 0).column_no AS {role}"
        )
        for role, predicate in predicates.items()
    ]
    keys_sql = "transform(folded, (h, i) -> h || ' ' || size(filter(slice(folded, 1, i), g -> g = h)))"
    blank_cells = F.transform(
        "cells",
        lambda cell: _build_numeric_cell(cell["column_no"], None, cell["header"]),
    )
    layout = F.struct(
        *role_positions,
        F.expr(f"map_from_arrays(cells.column_no, {keys_sql}) AS keys"),
        blank_cells.alias("blanks"),
    )
    return (
        sheets_df.filter(F.col("sheet_row") == HEADER_ROW)
        .withColumn("folded", F.transform("cells.header", _normalize_header))
        .select("workbook_id", layout.alias("layout"))
    )


def _normalize_header(header: Column) -> Column:
    normalized = normalize_header(header)
    return F.when(normalized.isin(*TENURE_HEADERS), TENURE_HEADERS[0]).otherwise(
        normalized
    )


def _get_column_key(column_no: Column) -> Column:
    """Return a column's cross-workbook key, falling back to its number if it has no header."""
    return F.coalesce(
        F.try_element_at("layout.keys", column_no), column_no.cast("string")
    )


def _infer_wide_schema(cleaned_df: DataFrame, max_columns: int) -> list[Row]:
    """Collect the ``key``, ``name`` and ``kind`` (data type) of each wide column, in order."""
    all_cells = F.expr("flatten(array_compact(array(cells, layout.blanks)))")
    fields = (
        cleaned_df.select("layout", F.inline(all_cells))
        .groupBy(_get_column_key(F.col("column_no")).alias("key"))
        .agg(
            F.expr(
                "coalesce(min(nullif(header, '')), 'column ' || min(column_no)) AS name"
            ),
            F.expr(_COLUMN_TYPE_EXPR).alias("kind"),
            F.min("column_no").alias("place"),
        )
        .orderBy("place", "key")
        .take(max_columns + 1)
    )
    if len(fields) > max_columns:
        raise ValueError(
            f"The workbooks have over {max_columns} headers, too many for one table"
        )
    return fields


def _get_cell_by_role(role: str) -> Column:
    return F.expr(f"get(filter(cells, cell -> cell.column_no = layout.{role}), 0)")


def _build_cleaned_cells() -> Column:
    """Rebuild the row's cells, replacing raw tenure and charges with their cleaned values."""
    positions_sql = ", ".join(f"layout.{name}" for name in _NUMERIC_HEADERS)
    other_cells = F.expr(
        f"filter(cells, cell -> (cell.column_no IN ({positions_sql})) IS NOT TRUE)"
    )
    numeric_cells = [
        _build_numeric_cell(F.col(f"layout.{name}"), F.col(name))
        for name in _NUMERIC_HEADERS
    ]
    return F.concat(
        other_cells,
        F.filter(F.array(numeric_cells), lambda cell: cell["column_no"].isNotNull()),
    )


def _build_numeric_cell(
    column_no: Column, value: Column | None, header: Column | None = None
) -> Column:
    return F.struct(
        column_no.alias("column_no"),
        F.lit(header).cast("string").alias("header"),
        F.lit(value).cast("double").alias("number_value"),
        F.lit(None).cast("string").alias("text_value"),
    )


def _cell_to_text(cell: Column) -> Column:
    return F.coalesce(cell["text_value"], format_number(cell["number_value"]))


def _number(cell: Column) -> Column:
    return F.coalesce(
        finite_or_null(cell["number_value"]), coerce_number(cell["text_value"])
    )


def _add_label_columns(df: DataFrame) -> DataFrame:
    """Parse ``label`` cells into text and binary columns, inferring the encoding per workbook."""
    workbook_window = Window.partitionBy("workbook_id")
    label_text = F.col("label_text")
    all_numeric = F.count("label.text_value").over(workbook_window) == 0
    all_binary = F.bool_and(cleaning.is_binary_digit(label_text)).over(workbook_window)
    label_from_number, binary_from_number = cleaning.parse_numeric_label(
        F.col("label.number_value")
    )
    label_from_text, binary_from_text = cleaning.parse_text_label(
        label_text, all_binary
    )
    return df.withColumn(
        "label_text", strip(_cell_to_text(F.col("label")))
    ).withColumns(
        {
            LABEL_TEXT_COLUMN: F.when(all_numeric, label_from_number).otherwise(
                label_from_text
            ),
            LABEL_COLUMN: F.when(all_numeric, binary_from_number).otherwise(
                binary_from_text
            ),
        }
    )


def _deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Resolve case-insensitive name collisions with a suffix: ``Churn``, ``Churn (2)``."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name} ({suffix})" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
