"""Apply vectorized functions to a column in slices whose size is independent of the table size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm.arrays import byte_lengths, list_lengths, row_offsets

BatchFunction = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, max_size: str = "8m") -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several batches off-heap. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max_size)


def sanitize_text(column_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a string column."""
    return F.coalesce(F.make_valid_utf8(column(column_name)), F.lit(""))


def iter_slices(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield row slices within both limits. A row larger than ``max_size`` gets its own slice."""
    offsets, start = row_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_slices(
    input_col: Column,
    make_batch_fn: Callable[[], BatchFunction],
    return_type: str,
    max_size: int = 1 << 20,
    max_rows: int = 10_000,
) -> Column:
    """Apply a function to slices of a string, binary or array column.

    Each task calls ``make_batch_fn`` once to create the function. A slice holds at most
    ``max_size`` bytes or elements, unless a single value is larger.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            sizes = (
                list_lengths(batch)
                if pa.types.is_list(batch.type)
                else byte_lengths(batch)
            )
            for row_slice in iter_slices(sizes, max_size, max_rows):
                yield batch_fn(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it per filter and field.
    return F.arrow_udf(apply, return_type).asNondeterministic()(input_col)


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as columns, evaluating the struct only once."""
    temp_col = fields[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: F.col(temp_col)[name] for name in fields}
    )
