"""Shared test helpers for Spark session setup, sample data and result comparison."""

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import session_builder
from tillwise.sources.datasets import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a local session with task retries. Results must not depend on its non-UTC time zone."""
    spark = (
        session_builder("tillwise-tests")
        .master("local[*, 2]")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count input (``read``) and shuffle write (``shuffled``) records for jobs run in the block."""
    metrics = Counter()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over ``data_dir`` and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> None:
    """Assert that Spark and DuckDB return the same columns, types and rows."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir, tables)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal regardless of order, within floating-point tolerance."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


class Stop(Exception):
    """Raised to simulate a killed job."""


def fail_on_nth_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call: int
) -> None:
    """Patch a function to raise :class:`Stop` on call number ``call``. Other calls run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
