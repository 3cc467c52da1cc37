"""Temporary storage for intermediate results that survives executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.parquet import write_parquet

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set the checkpoint directory if unset.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONFIG_KEY} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="tillwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    temp_dir = files.join(get_shared_dir(spark), f"tillwise-{uuid.uuid4().hex}")
    file_system, path = files.resolve_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def create_temp_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new directory from :func:`create_temp_dir`."""
    return files.join(create_temp_dir(spark), name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet to enable column pruning and accurate size statistics."""
    return write_parquet(df, create_temp_path(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`materialize`, and delete the files when the context exits."""
    temp_dir = create_temp_dir(df.sparkSession)
    try:
        yield write_parquet(df, files.join(temp_dir, "rows"))
    finally:
        file_system, path = files.resolve_path(df.sparkSession, temp_dir)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
