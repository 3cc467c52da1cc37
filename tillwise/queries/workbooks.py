"""Queries on the subscriber workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.jobs.workbooks import decode_workbooks
from tillwise.plans import workbooks
from tillwise.sources import datasets
from tillwise.sources.workbooks import read_sheets


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of all workbooks. Unreadable files are recorded separately."""
    return workbooks.explode_cells(
        decode_workbooks(
            _read_workbooks(spark, data_dir), scratch.create_temp_dir(spark)
        )
    )


def workbook_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that cannot be parsed as workbooks, with the error for each."""
    file_names_df = datasets.read_table(spark, data_dir, "subscriber_workbooks").drop(
        "file_bytes"
    )
    unreadable_df = workbooks.get_unreadable_files(
        read_sheets(_read_workbooks(spark, data_dir))
    )
    return file_names_df.join(unreadable_df, "workbook_id")


def workbook_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each workbook column's type and role: ID, label, target leakage or feature."""
    return workbooks.infer_column_roles(read_sheets(_read_workbooks(spark, data_dir)))


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    workbooks_df = datasets.read_table(spark, data_dir, "subscriber_workbooks")
    return datasets.repartition_if_needed(workbooks_df, "workbook_id")
