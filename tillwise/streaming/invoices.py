"""Streaming jobs for raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.jobs.merge import merge_delivery
from tillwise.plans.invoices import clean_lines
from tillwise.schemas import INVOICE_LINES_SCHEMA
from tillwise.session import settings
from tillwise.sources.upserts import Delivery, KeyedTable, UpsertFolder
from tillwise.streaming.runner import Inbox, start_upsert_stream

DAILY_REVENUE = KeyedTable(
    "daily_revenue",
    ("invoice_day", "status"),
    "invoice_day date, status string, line_rows bigint, units double, amount double",
    small=True,
)
_STATE_PARTITIONS = 4


def start_invoice_load(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the four retail tables in ``output``."""
    return start_upsert_stream(
        inbox.read(spark, INVOICE_LINES_SCHEMA), inbox, output, merge_delivery
    )


def start_daily_revenue(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Start a stream that maintains :data:`DAILY_REVENUE` in ``output``.

    The state is only two rows per calendar day, so no watermark is needed and late-arriving lines
    always update their day's totals.
    """
    daily_totals_df = (
        clean_lines(inbox.read(spark, INVOICE_LINES_SCHEMA))
        .groupBy(F.to_date("invoiced_at").alias("invoice_day"), "status")
        .agg(
            F.count("*").alias("line_rows"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
        )
    )
    # The shuffle partition count is fixed at query start, and each partition has a state store.
    with settings(spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}):
        return start_upsert_stream(
            daily_totals_df, inbox, output, _upsert_daily_revenue, mode="update"
        )


def _upsert_daily_revenue(
    folder: UpsertFolder, delivery: Delivery, days: DataFrame
) -> None:
    folder.upsert(delivery, {DAILY_REVENUE: lambda: days})
