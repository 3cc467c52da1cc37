"""Delete and archive orders."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession

from tillwise.operators.joins import cascade_delete
from tillwise.plans.shop import Shop
from tillwise.schemas import ORDERS
from tillwise.sources import catalog
from tillwise.sources.parquet import write_results
from tillwise.sources.statements import run_statement

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "orders_archive"


@dataclass(frozen=True)
class DeleteResult:
    """The tables written after a delete, and the number of rows deleted from each."""

    remaining: Shop
    deleted_orders: int
    deleted_items: int


def delete_orders(tables: Shop, condition: Column, output_dir: str) -> DeleteResult:
    """Write orders and items to ``output_dir``, excluding the matching orders and their items.

    Parquet cannot be modified in place. The source is left unchanged, so an interrupted job can
    safely be rerun.
    """
    orders, items = cascade_delete(
        tables["orders"], tables["order_items"], ORDERS.key, condition
    )
    results = {"orders": lambda: orders, "order_items": lambda: items}
    written_dfs = write_results(orders.sparkSession, output_dir, results)
    deleted_counts = [
        tables[name].count() - df.count() for name, df in written_dfs.items()
    ]
    log.info("Deleted %d orders and %d items", *deleted_counts)
    return DeleteResult(Shop.of(**written_dfs), *deleted_counts)


def create_archive(spark: SparkSession, namespace: str) -> str:
    """Create the namespace's archive table if it does not exist, and return its qualified name."""
    archive_table = catalog.table_name(namespace, ARCHIVE_TABLE)
    run_statement(
        spark,
        f"CREATE TABLE IF NOT EXISTS {archive_table} ({ORDERS.schema}) USING parquet",
    )
    return archive_table


def archive_orders(
    spark: SparkSession, archive_table: str, status: str, cutoff: date
) -> int:
    """Copy the session's ``orders`` with ``status`` dated before ``cutoff`` to the archive.

    Already archived orders are skipped, so the job is idempotent. Returns the inserted row count.
    """
    insert_sql = f"""
        INSERT INTO {archive_table} BY NAME
        SELECT * FROM orders ANTI JOIN {archive_table} USING (order_id)
        WHERE status = :status AND order_date < :before
    """
    return run_statement(
        spark, insert_sql, {"status": status, "before": cutoff}, target=archive_table
    )
