"""Pairwise correlation matrices for heat maps."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.operators.columns import create_local_dataframe

_MOMENTS_SCHEMA = """
    a bigint, b bigint, n bigint, products double, mean_a double, mean_b double,
    squares_a double, squares_b double
"""


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations in long format: ``col_a``, ``col_b``, ``pair_rows``, ``corr``.

    Each correlation uses the rows where both columns are non-null, and is null if either column
    is constant on those rows. Each Arrow batch is reduced to central moments for the upper
    triangle of the matrix, so only these partial aggregates are shuffled and merged.
    """
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    has_variance_template = "(max(squares_{0}) > 0 OR min(mean_{0}) < max(mean_{0}))"
    norm_template = "sqrt(sum(squares_{0} + n * shift_{0} * shift_{0}))"
    upper_triangle = (
        _compute_batch_moments(df, columns)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("pair_rows"),
            F.expr(" AND ".join(map(has_variance_template.format, "ab"))).alias(
                "both_vary"
            ),
            F.expr(" * ".join(map(norm_template.format, "ab"))).alias("spreads"),
            F.expr("sum(products + n * shift_a * shift_b) AS products"),
        )
    )
    column_pairs = [
        (name_a, name_b, min(a, b), max(a, b))
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, column_pairs, "col_a string, col_b string, a bigint, b bigint"
    )
    pearson = "greatest(-1, least(1, try_divide(products, spreads)))"
    return pairs_df.join(upper_triangle, ["a", "b"], "left").selectExpr(
        "col_a",
        "col_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        f"CASE WHEN both_vary THEN IF(a = b, 1, {pearson}) END AS corr",
    )


def _compute_batch_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    field_names = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            valid_mask, rows = ~np.isnan(values), []
            for a, b in zip(*np.triu_indices(len(values)), strict=True):
                if (
                    pair_values := values[[a, b]].compress(
                        valid_mask[a] & valid_mask[b], axis=1
                    )
                ).size:
                    # Offset by the first value so that the mean of a constant column is exact.
                    means = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(
                        axis=1
                    )
                    pair_values -= means[:, None]
                    products = pair_values @ pair_values.T
                    rows.append(
                        (
                            a,
                            b,
                            pair_values.shape[1],
                            products[0, 1],
                            *means,
                            *products.diagonal(),
                        )
                    )
            if rows:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows, strict=True))], field_names
                )

    numeric_df = df.select(
        *(column(name).cast("double").alias(name) for name in columns)
    )
    return numeric_df.toDF(*(f"c{i}" for i in range(len(columns)))).mapInArrow(
        aggregate_batches, _MOMENTS_SCHEMA
    )
