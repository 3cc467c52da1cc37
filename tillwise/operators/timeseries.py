"""Gap filling and window aggregates for time series.

Inputs have one row per series and period, so window size is bounded by the number of periods,
regardless of the source data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.dates import date_series

DAY = "INTERVAL '1' DAY"
MONTH = "INTERVAL '1' MONTH"


def fill_missing_periods(
    df: DataFrame,
    period_col: str,
    step: str,
    partition_by: Sequence[str] = (),
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing period.

    Each series is filled from its first period to its last, or across ``bounds``, which must cover
    that range. Each row generates the missing periods after it, so only the sparse input is shuffled.
    """
    current_period = F.col(period_col)
    interval = F.expr(step)
    start, end = bounds or (current_period, current_period)
    window = Window.partitionBy(*partition_by).orderBy(period_col)
    period_ranges = df.withColumns(
        {
            "_from": F.when(
                F.lag(current_period).over(window).isNull(), start
            ).otherwise(current_period),
            "_to": F.coalesce(F.lead(current_period).over(window) - interval, end),
        }
    )
    is_observed = F.col("_period") == current_period
    measures = [name for name in df.columns if name not in (period_col, *partition_by)]
    return period_ranges.withColumn(
        "_period", date_series("_from", "_to", interval)
    ).select(
        *partition_by,
        F.col("_period").alias(period_col),
        *(
            F.zeroifnull(F.when(is_observed, F.col(name))).alias(name)
            for name in measures
        ),
    )


def cumulative_sum(measure: str, window: WindowSpec) -> Column:
    """Return the cumulative sum of a measure through the current period."""
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def moving_average(measure: str, window: WindowSpec, window_size: int = 7) -> Column:
    """Return the trailing mean over ``window_size`` periods, or fewer at the start of a series.

    Divides the exact sum by the period count, because ``avg`` would round a decimal to six places.
    """
    trailing_window = window.rowsBetween(1 - window_size, Window.currentRow)
    period_count = F.least(F.row_number().over(window), F.lit(window_size))
    return F.sum(measure).over(trailing_window).cast("double") / period_count
