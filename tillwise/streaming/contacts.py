"""Streaming validation of contact form submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise import scratch
from tillwise.operators.columns import union_all
from tillwise.operators.key_ranges import filter_by_key_ranges
from tillwise.plans.contacts import count_daily_errors, validate_contacts
from tillwise.schemas import CONTACT_SUBMISSIONS_SCHEMA
from tillwise.sources.upserts import (
    Delivery,
    KeyedTable,
    UpsertFolder,
    increment_totals,
)
from tillwise.streaming.runner import Inbox, start_upsert_stream

VALID_SUBMISSIONS = KeyedTable("valid", ("submission_id",), CONTACT_SUBMISSIONS_SCHEMA)
INVALID_SUBMISSIONS = KeyedTable(
    "invalid",
    ("submission_id",),
    f"{CONTACT_SUBMISSIONS_SCHEMA}, name_error string, email_error string, message_error string",
)
DAILY_ERRORS = KeyedTable(
    "daily_errors",
    ("submitted_on",),
    """submitted_on date, submissions bigint, valid_submissions bigint, name_errors bigint,
       email_errors bigint, message_errors bigint""",
    small=True,
)


def start_contact_validation(
    spark: SparkSession, inbox: Inbox, output: str
) -> StreamingQuery:
    """Start a stream that validates submissions and upserts the results into ``output``.

    It maintains :data:`VALID_SUBMISSIONS`, :data:`INVALID_SUBMISSIONS` and :data:`DAILY_ERRORS`.
    Duplicates may arrive months late, beyond any watermark, so submissions are deduplicated
    against the stored IDs.
    """
    return start_upsert_stream(
        inbox.read(spark, CONTACT_SUBMISSIONS_SCHEMA),
        inbox,
        output,
        _upsert_submissions,
    )


def _upsert_submissions(
    folder: UpsertFolder, delivery: Delivery, submissions: DataFrame
) -> None:
    history_df = union_all(
        folder.history(table) for table in (VALID_SUBMISSIONS, INVALID_SUBMISSIONS)
    )
    existing_df = filter_by_key_ranges(history_df, submissions, "submission_id")
    new_df = validate_contacts(submissions).join(
        existing_df, "submission_id", "left_anti"
    )
    with scratch.materialized(new_df) as validated_df:
        changes = {
            VALID_SUBMISSIONS: lambda: validated_df.filter("is_valid"),
            INVALID_SUBMISSIONS: lambda: validated_df.filter("NOT is_valid"),
            DAILY_ERRORS: lambda: increment_totals(
                folder, DAILY_ERRORS, count_daily_errors(validated_df)
            ),
        }
        folder.upsert(delivery, changes)
