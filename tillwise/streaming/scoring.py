"""Score a stream of subscriber records with a saved churn model."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.ml.logistic import LogisticModel
from tillwise.plans.subscribers import ColumnRoles, clean_charges
from tillwise.schemas import SUBSCRIBERS_SCHEMA
from tillwise.streaming.runner import Inbox


def start_scoring(
    spark: SparkSession,
    model_path: str,
    source: Inbox,
    output: str,
    schema: str = SUBSCRIBERS_SCHEMA,
) -> StreamingQuery:
    """Append a score for every raw record to the Parquet table ``output``.

    The query is stateless and needs no shuffle. Spark's file sink commits each batch exactly once.
    """
    records = clean_charges(source.read(spark, schema))
    scores = LogisticModel.load(spark, model_path).score(
        records, ColumnRoles.of(records).identifiers
    )
    return source.start(
        scores.writeStream.format("parquet").option("path", output), output
    )
