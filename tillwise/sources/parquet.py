"""Write results as Parquet."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources import files
from tillwise.sources.outputs import require_safe_overwrite


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous output, and read it back."""
    require_safe_overwrite(df, path)
    df.write.options(**options or {}).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_results(
    spark: SparkSession,
    folder: str,
    results: Mapping[str, Callable[[], DataFrame]],
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Compute results concurrently, write each to ``<folder>/<name>``, and read them back."""

    def write_result(name: str) -> DataFrame:
        return write_parquet(results[name](), files.join(folder, name), options)

    written_dfs = run_concurrently(
        spark, (partial(write_result, name) for name in results)
    )
    return dict(zip(results, written_dfs, strict=True))
