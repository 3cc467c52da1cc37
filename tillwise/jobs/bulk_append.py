"""Append incoming CSV files to the retail tables, accepting or rejecting each file in full.

A table's input is read from ``<folder>/<table>.csv`` or ``<folder>/<table>/``. Rows are accepted
or rejected per batch, and by default each file is one batch. A ``batch_id`` overrides this: a
``batch_id=<id>`` partition folder groups the files of a large delivery, while a leading
``batch_id`` column lets many small deliveries share a file.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.functions.aggregates import checksum
from tillwise.plans.integrity import judge_rows
from tillwise.plans.shop import Shop
from tillwise.schemas import RETAIL_TABLES, TableSpec
from tillwise.session import run_concurrently
from tillwise.sources import catalog, files
from tillwise.sources.csv_scan import column_names, scan_csv

LOG_TABLE = "delivery_log"

_LOG_SCHEMA = """
    run_id string, table_name string, batch_id bigint, checksum string, file_rows bigint,
    bad_rows bigint, accepted boolean, appended_rows bigint, error string, file string
"""
_REPORT_COLUMNS = (
    "table_name",
    "batch_id",
    "file_rows",
    "bad_rows",
    "accepted",
    "appended_rows",
)


def append_deliveries(
    spark: SparkSession, folder: str, namespace: str, multiline: bool = True
) -> DataFrame:
    """Append files that satisfy all constraints, parent tables first, and report on every file.

    Validation results are written to the namespace's ``delivery_log`` before rows are appended,
    with one sample error per rejected file. Reruns are idempotent: a previously accepted file is
    identified by its checksum, and only the rows missed by an interrupted run are appended.
    """
    files.require_exists(spark, folder, "Delivery folder")
    catalog.create_tables(spark, namespace)
    log_table = catalog.table_name(namespace, LOG_TABLE)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} ({_LOG_SCHEMA}) USING parquet")
    run_id = uuid.uuid4().hex
    for table, df in _read_folder(spark, folder, multiline):
        _validate_and_append(df, table, namespace, run_id)
    return (
        spark.table(log_table)
        .filter(F.col("run_id") == run_id)
        .select(*_REPORT_COLUMNS)
    )


def read_deliveries(
    spark: SparkSession, path: str, table: TableSpec, multiline: bool = True
) -> DataFrame:
    """Read CSV rows cast to the table schema, adding ``batch_id``, ``read_error`` and ``file``.

    Fields are cast here because Spark's CSV reader would parse the price ``4,95`` as 495 and
    cannot reject files individually. A header mismatch fails the read.
    """
    column_types = {"batch_id": "bigint", **table.columns}
    source_columns = (
        column_types if "batch_id" in column_names(spark, path) else table.columns
    )
    read_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unparsed"}
    raw_df = scan_csv(
        spark, path, [*source_columns, "_unparsed"], multiline, **read_options
    )
    if "batch_id" not in source_columns:
        raw_df = raw_df.withColumn("batch_id", F.xxhash64("_file"))
    cast_exprs = {
        name: _build_cast_expr(name, dtype) for name, dtype in column_types.items()
    }
    error_cases = [
        "WHEN _unparsed IS NOT NULL THEN 'wrong number of fields'",
        "WHEN batch_id IS NULL THEN 'batch_id is missing'",
    ]
    error_cases += (
        f"WHEN {name} IS NOT NULL AND {cast_exprs[name]} IS NULL THEN '{name} is not of type {dtype}'"
        for name, dtype in column_types.items()
        if dtype != "string"
    )
    return raw_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"CASE {' '.join(error_cases)} END AS read_error",
        "_file AS file",
    )


def _read_folder(
    spark: SparkSession, folder: str, multiline: bool
) -> list[tuple[TableSpec, DataFrame]]:
    """Parse and materialize all deliveries concurrently, returning parent tables first."""

    def read(table: TableSpec, path: str) -> tuple[TableSpec, DataFrame]:
        return table, scratch.materialize(
            read_deliveries(spark, path, table, multiline)
        )

    table_paths = [
        (t, files.join(folder, t.name + suffix))
        for t in RETAIL_TABLES
        for suffix in ("", ".csv")
    ]
    read_tasks = (
        partial(read, table, path)
        for table, path in table_paths
        if files.exists(spark, path)
    )
    return run_concurrently(spark, read_tasks)


def _validate_and_append(
    df: DataFrame, table: TableSpec, namespace: str, run_id: str
) -> None:
    spark = df.sparkSession
    log_table = catalog.table_name(namespace, LOG_TABLE)

    def read_accepted_batches() -> DataFrame:
        return spark.table(log_table).filter(
            F.col("accepted") & (F.col("table_name") == table.name)
        )

    existing_tables = Shop.in_namespace(spark, namespace)
    with scratch.materialized(judge_rows(df, table, existing_tables)) as validated_df:
        summary_df = _summarize_validation(validated_df, table, read_accepted_batches())
        summary_df.select(F.lit(run_id), F.lit(table.name), "*").write.insertInto(
            log_table
        )
        accepted_df = read_accepted_batches().filter(F.col("run_id") == run_id)
        new_rows_df = validated_df.filter("NOT is_stored").join(
            accepted_df, "batch_id", "left_semi"
        )
        catalog.append_rows(new_rows_df, namespace, table)


def _summarize_validation(
    validated_df: DataFrame, table: TableSpec, accepted_df: DataFrame
) -> DataFrame:
    """Build one log row per batch, ignoring errors on stored rows of previously accepted batches."""
    error = F.coalesce("read_error", "error")
    is_new = ~F.col("is_stored")
    batch_stats_df = validated_df.groupBy("batch_id").agg(
        checksum(table.columns).alias("checksum"),
        F.count("*").alias("file_rows"),
        F.count(error).alias("faults"),
        F.count_if(is_new & error.isNotNull()).alias("new_faults"),
        F.count_if(is_new).alias("new_rows"),
        F.min(error).alias("error"),
        F.min("file").alias("file"),
    )
    join_keys = ["batch_id", "checksum"]
    known_batches_df = accepted_df.select(
        *join_keys, F.lit(True).alias("is_known")
    ).distinct()
    return (
        batch_stats_df.join(known_batches_df, join_keys, "left")
        .withColumn("bad_rows", F.expr("IF(is_known, new_faults, faults)"))
        .selectExpr(
            *join_keys,
            "file_rows",
            "bad_rows",
            "bad_rows = 0 AS accepted",
            "IF(bad_rows = 0, new_rows, 0) AS appended_rows",
            "IF(bad_rows = 0, NULL, error) AS error",
            "file",
        )
    )


def _build_cast_expr(name: str, dtype: str) -> str:
    # Require a full ISO date, since a plain cast would parse "2024" as 2024-01-01.
    source_expr = (
        rf"regexp_substr({name}, r'\A\d{{4}}-\d\d-\d\d\z')" if dtype == "date" else name
    )
    return f"try_cast({source_expr} AS {dtype})"
