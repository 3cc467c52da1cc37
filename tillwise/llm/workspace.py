"""Scoped storage for the intermediate tables of multi-step operators."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillwise.scratch import materialize, materialized
from tillwise.session import settings

# Settings applied while writing a table: always split skewed join partitions, keep Parquet row
# groups small even for large rows, and clean up shuffle files as soon as the table is written.
_WRITE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace(ExitStack):
    """Keeps tables in shared storage, where they survive executor loss, until the context exits."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once and return a DataFrame that reads the stored rows."""
        with settings(df.sparkSession, _WRITE_CONF):
            return self.enter_context(materialized(df))


def persist_result(df: DataFrame) -> DataFrame:
    """Materialize a result that must outlive its workspace, until the application ends."""
    with settings(df.sparkSession, _WRITE_CONF):
        return materialize(df)
