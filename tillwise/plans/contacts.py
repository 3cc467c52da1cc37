"""Validation of contact form submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import is_email, strip

# User-facing error messages shown on the form.
NAME_ERROR = "Name is required"
EMAIL_ERROR = "Invalid email address"
MESSAGE_ERROR = "Message cannot be empty"


def validate_contacts(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions, trim their fields, and add per-field errors and an ``is_valid`` flag."""
    fields = ("sender_name", "email", "message")
    errors = {
        "name_error": F.when(F.col("sender_name") == "", NAME_ERROR),
        "email_error": F.when(~is_email("email"), EMAIL_ERROR),
        "message_error": F.when(F.col("message") == "", MESSAGE_ERROR),
    }
    return (
        submissions.dropDuplicates(["submission_id"])
        .withColumns({name: F.coalesce(strip(name), F.lit("")) for name in fields})
        .withColumns(errors)
        .withColumn("is_valid", F.coalesce(*errors).isNull())
    )


def count_daily_errors(validated_df: DataFrame) -> DataFrame:
    """Count total submissions, valid submissions and failures of each check per day."""
    return validated_df.groupBy(F.to_date("submitted_at").alias("submitted_on")).agg(
        F.count("*").alias("submissions"),
        F.count_if("is_valid").alias("valid_submissions"),
        F.count("name_error").alias("name_errors"),
        F.count("email_error").alias("email_errors"),
        F.count("message_error").alias("message_errors"),
    )
