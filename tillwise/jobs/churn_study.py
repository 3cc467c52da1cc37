"""Run the end-to-end churn study on a directory of workbooks with differing schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.jobs.churn_analysis import analyse_table
from tillwise.jobs.workbooks import CLEANED_CSV, clean_folder
from tillwise.plans import workbooks
from tillwise.plans.subscribers import LABEL_COLUMN
from tillwise.plans.workbooks import ROW_KEYS
from tillwise.sources import files
from tillwise.sources.delimited import write_csv
from tillwise.sources.parquet import write_parquet


def study_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean and combine the workbooks, then profile, train and evaluate on the combined rows.

    If a sheet has duplicate headers, the leftmost column is used. Under ``output_dir``, writes
    ``unreadable_files``, the combined ``subscribers.csv`` and ``subscribers.parquet``, all outputs
    of :func:`analyse_table`, and the ``scores`` of the labelled rows. Returns the scores.
    """
    with scratch.materialized(clean_folder(spark, input_dir, output_dir)) as cleaned_df:
        wide_df = workbooks.pivot_to_wide_table(cleaned_df, distinct_headers=True)
        subscribers_df = write_parquet(
            wide_df, files.join(output_dir, "subscribers.parquet")
        )
    write_csv(subscribers_df, files.join(output_dir, CLEANED_CSV))
    holdout, _ = analyse_table(subscribers_df, output_dir)
    scores_df = holdout.model.score(holdout.rows, [*ROW_KEYS, LABEL_COLUMN, "split"])
    return write_parquet(scores_df, files.join(output_dir, "scores"))
