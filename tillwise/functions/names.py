"""Quoting helpers for source column names that may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Return the column with this exact name, or ``value`` unchanged if it is already a Column."""
    return F.col(quoted(value)) if isinstance(value, str) else value
