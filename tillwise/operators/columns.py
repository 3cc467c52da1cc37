"""Column lookup and reshaping helpers for DataFrames whose schema is only known at run time."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tillwise.functions.names import quoted
from tillwise.functions.text import WHITESPACE_CHARS


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip(WHITESPACE_CHARS) for name in df.columns))


def find_column(df: DataFrame, *candidates: str) -> str | None:
    """Return the first column matching any candidate, ignoring case, whitespace and underscores."""
    normalized_names = {_normalize_column_name(candidate) for candidate in candidates}
    return next(
        (
            name
            for name in df.columns
            if _normalize_column_name(name) in normalized_names
        ),
        None,
    )


def find_columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names containing ``substring`` (case-insensitive), in schema order."""
    return [name for name in df.columns if substring.lower() in name.lower()]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _get_columns_by_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _get_columns_by_type(df, StringType, exclude)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``column_name`` and ``value`` as ``dtype``.

    This lets profiling aggregate every column of a wide table in a single pass.
    """
    id_cols = [quoted(name) for name in keep]
    if not columns:
        return df.selectExpr(
            *id_cols, "'' AS column_name", f"CAST(NULL AS {dtype}) AS value"
        ).limit(0)
    value_cols = [quoted(name) for name in columns]
    typed_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS {dtype}) AS {name}" for name in value_cols)
    )
    return typed_df.unpivot(id_cols, value_cols, "column_name", "value")


def add_placeholder_rows(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null-filled row per ``column_name`` so that columns with no values are reported."""
    placeholders = create_local_dataframe(
        unpivoted_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return union_all([unpivoted_df, placeholders])


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    evaluate them twice per row. Filters on a generator's output are not pushed down.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no tasks to read it."""
    struct = StructType.fromDDL(schema)
    column_data = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(column_data), struct)


def _get_columns_by_type(
    df: DataFrame, dtype: type, exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()
