"""Command-line interface. Each subcommand's arguments are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.jobs import (
    bulk_append,
    churn_analysis,
    churn_comparison,
    churn_model,
    churn_profile,
    churn_study,
    database,
    database_reload,
    database_reports,
    layout,
    maintenance,
    merge,
    reload,
    reporting,
    workbooks,
)
from tillwise.operators.profiling import table_info
from tillwise.plans import contacts, integrity, subscribers
from tillwise.plans.sales import REPORTING_START
from tillwise.plans.shop import Shop
from tillwise.schemas import COMPLETED, CONTACT_SUBMISSIONS_SCHEMA
from tillwise.session import session_builder
from tillwise.sources import catalog, delimited, files
from tillwise.sources.bound_select import POSITION, select_bound
from tillwise.sources.jdbc import Database
from tillwise.sources.parquet import write_parquet
from tillwise.sources.statements import run_query
from tillwise.sources.upserts import UpsertFolder
from tillwise.streaming.contacts import start_contact_validation
from tillwise.streaming.invoices import start_daily_revenue, start_invoice_load
from tillwise.streaming.runner import Inbox
from tillwise.streaming.sales import start_monthly_sales
from tillwise.streaming.scoring import start_scoring

Command = Callable[..., DataFrame | StreamingQuery | str | None]
Texts = Sequence[str]

_COMMANDS: list[Command] = []
_MAX_DISPLAY_ROWS = 50


def command(function: Command) -> Command:
    """Register a function as a subcommand under its name in kebab-case."""
    _COMMANDS.append(function)
    return function


@command
def reload_export(
    spark: SparkSession,
    export: str,
    namespace: str,
    multiline: bool = True,
    layouts: Texts = (),
) -> None:
    """Replace the four retail tables from a CSV export; fails if any row is invalid."""
    result = reload.reload_export(spark, export, namespace, multiline, layouts)
    print(f"Dropped lines: {result.export.dropped or 'none'}")
    _require_loaded(result.report)


@command
def quarantine_export(
    spark: SparkSession,
    export: str,
    output: str,
    multiline: bool = True,
    layouts: Texts = (),
) -> DataFrame:
    """Quarantine the CSV export rows that a load would drop, with their rejection reasons."""
    raw_df = reload.read_export(spark, export, multiline)
    return reload.quarantine(raw_df, output, layouts).groupBy("reason").count()


@command
def merge_export(
    spark: SparkSession,
    export: str,
    folder: str,
    multiline: bool = True,
    layouts: Texts = (),
) -> DataFrame:
    """Incrementally merge a CSV export into the retail tables stored in a folder."""
    store = UpsertFolder(spark, folder)
    merge.merge_export(store, export, multiline, layouts)
    return merge.read_merged_items(store).groupBy("outcome").count()


@command
def superseded_loads(spark: SparkSession, namespace: str) -> str:
    """List folders from previous reloads that are no longer referenced by a namespace's tables."""
    return "\n".join(catalog.list_superseded_loads(spark, namespace))


@command
def superseded_merges(spark: SparkSession, folder: str) -> str:
    """List the subfolders that the merged or streamed tables in a folder no longer need."""
    return "\n".join(UpsertFolder(spark, folder).superseded_folders())


@command
def publish_merged(spark: SparkSession, folder: str, namespace: str) -> None:
    """Replace the four retail tables with merged or streamed ones; fails if any row is invalid."""
    merged_tables = merge.read_merged_tables(UpsertFolder(spark, folder))
    _require_loaded(reload.replace_if_valid(spark, merged_tables, namespace))


@command
def append_deliveries(
    spark: SparkSession, folder: str, namespace: str, multiline: bool = True
) -> DataFrame:
    """Append incoming CSV files to the retail tables, accepting or rejecting each file in full."""
    report_df = bulk_append.append_deliveries(spark, folder, namespace, multiline)
    return report_df.orderBy("accepted", "table_name", "batch_id")


@command
def audit_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Count the constraint violations in the retail tables."""
    return integrity.audit(Shop.in_namespace(spark, namespace))


@command
def refresh_reports(spark: SparkSession, namespace: str, output: str) -> DataFrame:
    """Publish the reporting views and write all business reports."""
    return reporting.refresh_reports(spark, namespace, output)


@command
def rewrite_layout(spark: SparkSession, namespace: str, target_namespace: str) -> None:
    """Copy orders and items into a storage layout optimized for filters, lookups and joins."""
    layout.rewrite_layout(Shop.in_namespace(spark, namespace), target_namespace)


@command
def delete_orders(
    spark: SparkSession, namespace: str, condition: str, output: str
) -> str:
    """Write orders and items, excluding orders that match a SQL condition and their items."""
    result = maintenance.delete_orders(
        Shop.in_namespace(spark, namespace), F.expr(condition), output
    )
    return f"Deleted {result.deleted_orders} orders and {result.deleted_items} items"


@command
def archive_orders(
    spark: SparkSession, namespace: str, status: str, before: date
) -> str:
    """Copy orders with the given status dated before a cutoff to the archive table."""
    Shop.in_namespace(spark, namespace).publish("orders")
    archive_table = maintenance.create_archive(spark, namespace)
    return f"Archived {maintenance.archive_orders(spark, archive_table, status, before)} orders"


@command
def query(
    spark: SparkSession,
    namespace: str,
    sql: str,
    values: str = "{}",
    output: str | None = None,
) -> DataFrame:
    """Run a SELECT over the tables and views; values is a JSON object of :name bind parameters."""
    Shop.in_namespace(spark, namespace).publish()
    result_df = run_query(spark, sql, json.loads(values))
    return write_parquet(result_df, output) if output else result_df


@command
def load_database(spark: SparkSession, namespace: str) -> DataFrame:
    """Load the retail tables and their view into the database at TILLWISE_JDBC_URL."""
    target_db = Database.from_environment()
    metrics_df = database.load_tables(Shop.in_namespace(spark, namespace), target_db)
    database_reports.publish_views(spark, target_db)
    return metrics_df


@command
def reload_database(
    spark: SparkSession,
    export: str,
    schema: str = database_reload.SCHEMA,
    multiline: bool = True,
    layouts: Texts = (),
) -> DataFrame:
    """Atomically replace the constrained retail tables at TILLWISE_JDBC_URL from a CSV export."""
    target_db = Database.from_environment()
    lines_df = reload.parse_export(
        reload.read_export(spark, export, multiline), layouts
    ).lines
    result = database_reload.reload_database(
        spark, reload.derive_tables(lines_df), target_db, schema
    )
    if result.refusal:
        raise SystemExit(f"Nothing was loaded. {result.refusal}")
    return result.report


@command
def query_database(
    spark: SparkSession, sql: str, values: str = "{}", output: str | None = None
) -> DataFrame:
    """Run a SELECT against TILLWISE_JDBC_URL; values is a JSON object of :name bind parameters."""
    result_df = select_bound(
        spark, Database.from_environment(), sql, json.loads(values)
    )
    return (write_parquet(result_df, output) if output else result_df).orderBy(POSITION)


@command
def extract_items(
    spark: SparkSession,
    output: str,
    status: str = COMPLETED,
    since: date = REPORTING_START,
) -> None:
    """Extract order items to Parquet from the database at TILLWISE_JDBC_URL."""
    write_parquet(
        database.extract_items(spark, Database.from_environment(), status, since),
        output,
    )


@command
def clean_workbooks(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean a folder of subscriber workbooks into one CSV table, with summaries."""
    workbooks.clean_workbooks(spark, folder, output)
    return spark.read.parquet(files.join(output, "overall_rate"))


@command
def study_workbooks(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean and combine a folder of workbooks, then write chart tables, a model and its scores."""
    churn_study.study_workbooks(spark, folder, output)
    return spark.read.parquet(files.join(output, "headline"))


@command
def clean_subscribers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean a raw Parquet subscriber table and report cleaning metrics."""
    raw_df = spark.read.parquet(source)
    write_parquet(subscribers.clean_subscribers(raw_df), output)
    return subscribers.compute_cleaning_metrics(raw_df)


@command
def csv_to_parquet(
    spark: SparkSession, source: str, output: str, multiline: bool = True
) -> None:
    """Convert CSV with a header row to Parquet, inferring the schema."""
    delimited.csv_to_parquet(spark, source, output, multiline)


@command
def overview(spark: SparkSession, base: str) -> DataFrame:
    """Describe the columns of BASE.parquet (fallback: BASE.csv)."""
    return table_info(delimited.read_preferred(spark, base)[0])


@command
def profile_subscribers(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Write summaries, histograms and correlations for BASE.parquet (fallback: BASE.csv)."""
    return churn_profile.profile_subscribers(spark, base, output)["numeric_columns"]


@command
def analyse_churn(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Write chart tables, a model and its evaluation for BASE.parquet (fallback: BASE.csv)."""
    return churn_analysis.analyse_churn(spark, base, output)


@command
def train_model(spark: SparkSession, base: str, model: str) -> DataFrame:
    """Fit and save the churn model on all labelled rows of BASE.parquet (fallback: BASE.csv)."""
    fitted_model = churn_model.train_model(
        delimited.read_preferred(spark, base)[0], model
    )
    return (
        fitted_model.to_frame(spark)
        .select("feature", "weight")
        .orderBy(F.desc(F.abs("weight")))
    )


@command
def score_subscribers(spark: SparkSession, base: str, model: str, output: str) -> None:
    """Score BASE.parquet (fallback: BASE.csv) with a saved churn model."""
    churn_model.score_subscribers(
        delimited.read_preferred(spark, base)[0], model, output
    )


@command
def explain_scores(
    spark: SparkSession, base: str, model: str, output: str
) -> DataFrame:
    """Write per-column contributions to a saved model's scores and rank columns by importance."""
    churn_model.explain_scores(delimited.read_preferred(spark, base)[0], model, output)
    return spark.read.parquet(files.join(output, "ranking")).orderBy(
        F.desc("importance")
    )


@command
def compare_models(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Compare a class-weighted random forest with the logistic model on held-out subscribers."""
    churn_comparison.compare_models(delimited.read_preferred(spark, base)[0], output)
    return spark.read.parquet(files.join(output, "metrics"))


@command
def validate_contacts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate contact-form submissions from Parquet and write every row with its errors."""
    submissions_df = spark.read.schema(CONTACT_SUBMISSIONS_SCHEMA).parquet(source)
    validated_df = write_parquet(contacts.validate_contacts(submissions_df), output)
    return validated_df.groupBy("is_valid").count()


@command
def stream_invoices(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Update the retail tables in a folder from a stream of invoice lines."""
    return start_invoice_load(spark, inbox, folder)


@command
def stream_daily_revenue(
    spark: SparkSession, inbox: Inbox, folder: str
) -> StreamingQuery:
    """Update daily revenue totals from a stream of invoice lines."""
    return start_daily_revenue(spark, inbox, folder)


@command
def stream_sales(
    spark: SparkSession, namespace: str, inbox: Inbox, folder: str
) -> StreamingQuery:
    """Update monthly sales from a stream of items for a namespace's orders."""
    return start_monthly_sales(
        Shop.in_namespace(spark, namespace)["orders"], inbox, folder
    )


@command
def stream_contacts(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Validate a stream of contact-form submissions and count errors per day."""
    return start_contact_validation(spark, inbox, folder)


@command
def stream_scores(
    spark: SparkSession, model: str, inbox: Inbox, output: str
) -> StreamingQuery:
    """Score a stream of subscriber records with a saved churn model."""
    return start_scoring(spark, model, inbox, output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and display its result."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    if "inbox" in args:
        trigger_options = args.pop("files_per_batch"), args.pop("interval")
        args["inbox"] = Inbox(args["inbox"], *trigger_options)
    # Use the Hive metastore so namespaces persist across commands.
    spark = (
        SparkSession.getActiveSession()
        or session_builder().enableHiveSupport().getOrCreate()
    )
    try:
        result = args.pop("function")(spark, **args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Retail and churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = date.fromisoformat if parameter.annotation is date else str
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation == Texts:
        parser.add_argument(f"--{parameter.name}", default=parameter.default, nargs="+")
    elif parameter.annotation is bool:
        action = argparse.BooleanOptionalAction
        parser.add_argument(
            f"--{parameter.name}", default=parameter.default, action=action
        )
    else:
        parser.add_argument(
            f"--{parameter.name}", default=parameter.default, type=arg_type
        )
    if parameter.annotation is Inbox:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep watching the inbox, as in "1 minute"'
        )


def _require_loaded(report_df: DataFrame) -> None:
    report_df.show()
    if not report_df.filter("bad_rows > 0").isEmpty():
        raise SystemExit(
            "Nothing was loaded, because some rows break the tables' constraints"
        )
