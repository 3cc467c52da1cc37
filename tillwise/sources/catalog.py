"""Manage the four retail tables as Parquet tables in a catalog namespace."""

import json
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.functions.names import quoted
from tillwise.schemas import RETAIL_TABLES, TableSpec
from tillwise.sources import files
from tillwise.sources.parquet import write_results

_LOAD_PREFIX = "load-"


def table_name(namespace: str, table: str) -> str:
    """Return the qualified table name, quoted for safe use in SQL."""
    return f"{quoted(namespace)}.{quoted(table)}"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist. ``location`` defaults to Spark's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            f"{statement} LOCATION :path",
            args={"path": files.qualify_path(spark, location)},
        )


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create an empty namespace whose files are deleted when the application exits."""
    namespace = f"scratch_{uuid.uuid4().hex}"
    create_namespace(spark, namespace, scratch.create_temp_dir(spark))
    return namespace


def create_tables(spark: SparkSession, namespace: str) -> None:
    """Create the namespace and the four retail tables if they do not exist."""
    create_namespace(spark, namespace)
    for table in RETAIL_TABLES:
        columns_ddl = ", ".join(
            (
                f"{name} {data_type} COMMENT :{name}"
                if name in table.comments
                else f"{name} {data_type}"
            )
            for name, data_type in table.columns.items()
        )
        statement = f"CREATE TABLE IF NOT EXISTS {table_name(namespace, table.name)} ({columns_ddl})"
        spark.sql(f"{statement} USING parquet", args=dict(table.comments))


def register_external_table(
    spark: SparkSession, namespace: str, table: TableSpec, path: str
) -> None:
    """Register existing Parquet files as an external table, without copying them."""
    statement = f"CREATE TABLE {table_name(namespace, table.name)} ({table.schema}) USING parquet"
    spark.sql(
        f"{statement} LOCATION :path", args={"path": files.qualify_path(spark, path)}
    )


def append_rows(rows: DataFrame, namespace: str, table: TableSpec) -> None:
    """Cast rows to the table's schema and append them."""
    _cast_to_schema(rows, table).write.insertInto(table_name(namespace, table.name))


def write_tables(
    spark: SparkSession, folder: str, rows_of: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Cast and write the four tables, then read them back. Values that fail to cast become null."""

    def cast_table(table: TableSpec) -> DataFrame:
        return _cast_to_schema(rows_of(table.name), table, "try_cast")

    return write_results(
        spark, folder, {t.name: partial(cast_table, t) for t in RETAIL_TABLES}
    )


class StagedLoad:
    """Context manager that stages a full reload of all four tables in a new directory.

    The staged files are deleted on exit unless :meth:`switch` was called. The previous files are
    always retained so that active readers can finish; see :func:`list_superseded_loads`.
    """

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        self._spark, self._namespace = spark, namespace
        self._folder = files.join(
            _get_namespace_location(spark, namespace), _LOAD_PREFIX + uuid.uuid4().hex
        )
        self._may_be_live = False

    def __enter__(self) -> "StagedLoad":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._may_be_live:
            file_system, path = files.resolve_path(self._spark, self._folder)
            file_system.delete(path, True)

    def write(self, rows_of: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        """Stage each table's new rows and read them back, using :func:`write_tables`."""
        return write_tables(self._spark, self._folder, rows_of)

    def switch(self) -> None:
        """Point all four tables at the staged files, rolling back on failure."""
        self._may_be_live = True
        with ExitStack() as rollback:
            for table in RETAIL_TABLES:
                name = table_name(self._namespace, table.name)
                rollback.callback(
                    _set_table_location,
                    self._spark,
                    name,
                    _get_table_location(self._spark, name),
                )
                _set_table_location(
                    self._spark, name, files.join(self._folder, table.name)
                )
            rollback.pop_all()


def list_superseded_loads(spark: SparkSession, namespace: str) -> list[str]:
    """List the load directories that no table references.

    They are safe to delete once no reader or reload is running.
    """
    namespace_dir = _get_namespace_location(spark, namespace)
    active_locations = [
        unquote(_get_table_location(spark, table_name(namespace, t.name)))
        for t in RETAIL_TABLES
    ]
    loads = (
        name
        for name in files.list_names(spark, namespace_dir)
        if name.startswith(_LOAD_PREFIX)
    )
    return [
        files.join(namespace_dir, name)
        for name in sorted(loads)
        if not any(name in loc for loc in active_locations)
    ]


def _cast_to_schema(
    rows: DataFrame, table: TableSpec, cast_func: str = "CAST"
) -> DataFrame:
    return rows.selectExpr(
        *(
            f"{cast_func}({c} AS {data_type}) AS {c}"
            for c, data_type in table.columns.items()
        )
    )


def _get_namespace_location(spark: SparkSession, namespace: str) -> str:
    return unquote(spark.catalog.getDatabase(quoted(namespace)).locationUri)


def _get_table_location(spark: SparkSession, name: str) -> str:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])[
        "location"
    ]


def _set_table_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION :location", args={"location": location})
