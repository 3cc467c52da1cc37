"""Atomic multi-table upserts on plain Parquet.

Each batch (a :class:`Delivery`) writes only its changed rows to a new directory, then commits by
creating one small file. Uncommitted writes are invisible to readers, and replays of a committed
batch can be detected. Concurrent writers are not supported.

Rows are sorted by key, so a batch reads only the Parquet pages that may contain its keys.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import scratch
from tillwise.operators.columns import create_local_dataframe, union_all
from tillwise.operators.key_ranges import filter_by_key_ranges
from tillwise.sources import files
from tillwise.sources.parquet import write_results

# Keep pages and row groups small for finer-grained data skipping on key lookups.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.block.size": str(32 << 20),
}


@dataclass(frozen=True)
class KeyedTable:
    """A table whose non-null ``keys`` columns form its primary key.

    The store tracks a high-water mark for each integer column in ``counters``.
    A ``small`` table is always read in full, so it is not sorted.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    counters: tuple[str, ...] = ()
    small: bool = False


@dataclass(frozen=True)
class Delivery:
    """A batch identifier. ``number`` must be strictly increasing within each ``source``."""

    source: str
    number: int = 0


class UpsertFolder:
    """Keyed tables stored under ``root``, as of the latest commit.

    Once there are ``max_folders`` active directories, the next upsert compacts the recent ones to
    limit read cost. Compacted directories are not deleted; see :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, root: str, max_folders: int = 16) -> None:
        self.spark = spark
        self.root = root
        self._max_folders = max_folders
        self._commits = files.join(root, "commits")
        self._state = {
            "version": 0,
            "tables": [],
            "folders": [],
            "applied": {},
            "highest": {},
        }
        if version := self._last_commit():
            self._state = json.loads(files.read_text(spark, self._commit_path(version)))

    @property
    def version(self) -> int:
        """The number of batches committed so far."""
        return self._state["version"]

    def has_applied(self, delivery: Delivery) -> bool:
        """Return whether this batch has already been committed."""
        return self._state["applied"].get(delivery.source, -1) >= delivery.number

    def read(self, table: KeyedTable) -> DataFrame:
        """Read the table's current snapshot."""
        return self._current(table, self._state["folders"])

    def read_matching(self, table: KeyedTable, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows whose keys occur in ``lookup_df``, which is evaluated repeatedly."""
        history_df = self.history(table)
        if self.version:
            history_df = filter_by_key_ranges(history_df, lookup_df, table.keys[0])
        keys_df = lookup_df.select(*table.keys).distinct()
        return _get_latest_records(
            table, history_df.join(keys_df, list(table.keys), "left_semi")
        )

    def highest(self, *counters: str) -> int:
        """Return the high-water mark across these counter columns, or 0 if there is none."""
        return max(self._state["highest"].get(name, 0) for name in counters)

    def superseded_folders(self) -> list[str]:
        """List the data directories that the latest commit does not reference.

        They are safe to delete once no reader or writer is running. Do not delete by age, because
        the oldest directory may still be active.
        """
        data_dirs = {
            name
            for name in files.list_names(self.spark, self.root)
            if name[0].isdigit()
        }
        return [
            files.join(self.root, name)
            for name in sorted(data_dirs - {*self._state["folders"]})
        ]

    def history(self, table: KeyedTable) -> DataFrame:
        """Read current rows and superseded rows not yet compacted, each with its ``_version``."""
        return self._scan(table, self._state["folders"])

    def upsert(
        self, delivery: Delivery, changes: Mapping[KeyedTable, Callable[[], DataFrame]]
    ) -> None:
        """Atomically upsert into every table in the store. Changes must have one row per key."""
        table_names = sorted(table.name for table in changes)
        if self.version and table_names != self._state["tables"]:
            raise ValueError(
                f"{self.root} holds the tables {self._state['tables']}, not {table_names}"
            )
        version = self.version + 1
        retained_dirs, dirs_to_compact = self._kept_and_absorbed()

        def build_output(table: KeyedTable) -> DataFrame:
            df = changes[table]().to(StructType.fromDDL(table.schema))
            if dirs_to_compact:
                df = _upsert_rows(
                    table, self._current(table, dirs_to_compact), scratch.checkpoint(df)
                )
            df = df if table.small else df.orderBy(*table.keys)
            return df.withColumn("_version", F.lit(version))

        version_dir = f"{version:010d}-{uuid.uuid4().hex}"
        builders = {table.name: partial(build_output, table) for table in changes}
        written_dfs = write_results(
            self.spark,
            files.join(self.root, version_dir),
            builders,
            _PARQUET_WRITE_OPTIONS,
        )
        state = {
            "version": version,
            "tables": table_names,
            "folders": [*retained_dirs, version_dir],
            "applied": {**self._state["applied"], delivery.source: delivery.number},
            "highest": self._raised(
                [written_dfs[t.name].select(*t.counters) for t in changes]
            ),
        }
        files.create_text(
            self.spark, self._commits, f"{version:010d}.json", json.dumps(state)
        )
        self._state = state

    def _commit_path(self, version: int) -> str:
        return files.join(self._commits, f"{version:010d}.json")

    def _last_commit(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _raised(self, counter_dfs: Sequence[DataFrame]) -> dict[str, int]:
        """Return each counter's high-water mark, updated with the values in ``counter_dfs``."""
        if not (dfs := [df for df in counter_dfs if df.columns]):
            return {}
        combined_df = union_all(dfs)
        max_values = (
            combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
            .first()
            .asDict()
        )
        return {
            name: max(value or 0, self.highest(name))
            for name, value in max_values.items()
        }

    def _kept_and_absorbed(self) -> tuple[list[str], list[str]]:
        """Split the active directories into those to retain and those to compact.

        A large, old directory is rewritten only once the newer ones total at least its size.
        """
        data_dirs = self._state["folders"]
        if len(data_dirs) < self._max_folders:
            return data_dirs, []
        sizes = [
            files.size(self.spark, files.join(self.root, data_dir))
            for data_dir in data_dirs
        ]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        split_index = next(candidates, len(data_dirs) - 1)
        return data_dirs[:split_index], data_dirs[split_index:]

    def _current(self, table: KeyedTable, data_dirs: Sequence[str]) -> DataFrame:
        """Return the latest row per key. The oldest directory is the largest and needs no window."""
        changes_df = self._scan(table, data_dirs[1:])
        latest_df = (
            _get_latest_records(table, changes_df)
            if len(data_dirs) > 2
            else changes_df.drop("_version")
        )
        return _upsert_rows(
            table, self._scan(table, data_dirs[:1]).drop("_version"), latest_df
        )

    def _scan(self, table: KeyedTable, data_dirs: Sequence[str]) -> DataFrame:
        schema = f"{table.schema}, _version int"
        if not data_dirs:
            return create_local_dataframe(self.spark, [], schema)
        paths = [files.join(self.root, data_dir, table.name) for data_dir in data_dirs]
        return self.spark.read.schema(schema).parquet(*paths)


def increment_totals(
    store: UpsertFolder, table: KeyedTable, increments_df: DataFrame
) -> DataFrame:
    """Add ``increments_df`` to a small table's running totals and return only the affected rows."""
    measures = [name for name in increments_df.columns if name not in table.keys]
    flagged_df = increments_df.withColumn("_is_new", F.lit(True))
    return (
        flagged_df.unionByName(store.read(table), allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("_is_new").alias("_changed"),
        )
        .filter("_changed")
        .drop("_changed")
    )


def _get_latest_records(table: KeyedTable, history_df: DataFrame) -> DataFrame:
    latest_version = F.max("_version").over(Window.partitionBy(*table.keys))
    flagged_df = history_df.withColumn(
        "_is_current", F.col("_version") == latest_version
    )
    return flagged_df.filter("_is_current").drop("_is_current", "_version")


def _upsert_rows(
    table: KeyedTable, target_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    join_keys = list(table.keys)
    return changes_df.unionByName(
        target_df.join(changes_df.select(join_keys), join_keys, "left_anti")
    )
