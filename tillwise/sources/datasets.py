"""Read input tables stored as ``<name>.parquet`` in a data directory.

Schemas are explicit, so no schema inference job runs and type mismatches fail at scan time.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.sources import files

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES_SCHEMA,
    "subscribers": schemas.SUBSCRIBERS_SCHEMA,
    "subscriber_workbooks": schemas.WORKBOOK_FILES_SCHEMA,
    "contact_submissions": schemas.CONTACT_SUBMISSIONS_SCHEMA,
    **{f"shop_{table.name}": table.schema for table in schemas.RETAIL_TABLES},
    **{
        f"staged_{t.name}": f"batch_id bigint, {t.schema}"
        for t in schemas.RETAIL_TABLES
    },
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def repartition_if_needed(
    df: DataFrame, key: str, num_splits: int | None = None
) -> DataFrame:
    """Repartition by a unique key if too few input splits would leave most cores idle.

    Use this before expensive per-row work. A DataFrame with enough splits is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions() if num_splits is None else num_splits
    return df.repartition(parallelism, key) if 2 * num_splits < parallelism else df
