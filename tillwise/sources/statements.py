"""Parameterized Spark SQL with ``:name`` markers. Bound values are never interpreted as SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SqlParams = Mapping[str, object]


def run_query(
    spark: SparkSession, query: str, params: SqlParams | None = None
) -> DataFrame:
    """Run a read-only query. Statements that modify state fail with a syntax error."""
    # Spark's grammar allows only queries in parentheses.
    return spark.sql(
        f"(\n{query.strip().removesuffix(';')}\n)", args=dict(params or {})
    )


def run_statement(
    spark: SparkSession,
    statement: str,
    params: SqlParams | None = None,
    target: str | None = None,
) -> int | None:
    """Run DDL or an INSERT INTO, and return the number of rows that it added to ``target``.

    Spark does not report affected rows, so the table is counted before and after using its Parquet
    footers. There must be no concurrent writers. Return ``None`` if no target is given.
    """
    count_before = spark.table(target).count() if target else None
    spark.sql(statement, args=dict(params or {}))
    return spark.table(target).count() - count_before if target else None
