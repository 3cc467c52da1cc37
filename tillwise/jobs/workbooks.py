"""Cleaning a folder of subscriber workbooks into one CSV table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.operators import frequencies, profiling
from tillwise.operators.columns import numeric_columns, text_columns
from tillwise.plans import workbooks
from tillwise.plans.subscribers import LABEL_COLUMN, LABEL_TEXT_COLUMN
from tillwise.plans.workbooks import CORE_COLUMNS, ROW_KEYS
from tillwise.sources import files
from tillwise.sources.delimited import write_csv
from tillwise.sources.parquet import write_parquet, write_results
from tillwise.sources.workbooks import read_sheets, read_workbook_files

log = logging.getLogger(__name__)

CLEANED_CSV = "subscribers.csv"


def decode_workbooks(workbook_files: DataFrame, output: str) -> DataFrame:
    """Decode all files once. Unreadable ones are listed in ``<output>/unreadable_files``."""
    sheets = scratch.materialize(read_sheets(workbook_files))
    path = files.join(output, "unreadable_files")
    if unreadable := write_parquet(
        workbooks.get_unreadable_files(sheets), path
    ).count():
        log.warning("%d files are no readable workbook; see %s", unreadable, path)
    return sheets


def clean_folder(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """The cleaned rows of every workbook in a folder, once :func:`decode_workbooks` has run."""
    if files.is_within(spark, output, input_folder):
        raise ValueError(
            f"The next run would take the output in {output} for workbooks"
        )
    return workbooks.clean_rows(
        decode_workbooks(read_workbook_files(spark, input_folder), output)
    )


def clean_workbooks(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Clean every workbook in a folder, and return the columns that all layouts share.

    Below ``output`` it writes ``subscribers.csv`` with all columns, and beside it the Parquet
    summaries ``unreadable_files``, ``overall_rate``, ``label_counts``, ``numeric_columns`` and
    ``text_columns``. Each replaces its earlier version.
    """
    cleaned = scratch.materialize(clean_folder(spark, input_folder, output))
    wide = workbooks.pivot_to_wide_table(cleaned)
    write_csv(wide, files.join(output, CLEANED_CSV))
    numeric = numeric_columns(wide, ROW_KEYS)
    text = text_columns(wide, ROW_KEYS)
    summaries = {
        "overall_rate": partial(frequencies.overall_rate, wide, LABEL_COLUMN),
        "label_counts": partial(frequencies.value_counts, wide, LABEL_TEXT_COLUMN),
        "numeric_columns": partial(profiling.describe_numeric, wide, numeric),
        "text_columns": partial(profiling.describe_text, wide, text),
    }
    write_results(spark, output, summaries)
    return cleaned.select(*CORE_COLUMNS)
