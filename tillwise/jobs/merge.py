"""Incrementally merge new invoice lines into the stored retail tables without a full reload.

The stored rows are the mergeable aggregates from :mod:`tillwise.plans.normalize`, so the result
does not depend on how lines are batched into deliveries or on the order in which those arrive.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.functions.aggregates import checksum
from tillwise.jobs.reload import EXPORT_HEADERS, read_export
from tillwise.operators.columns import union_all
from tillwise.operators.ordering import fill_missing_ids
from tillwise.plans import normalize
from tillwise.plans.invoices import clean_lines
from tillwise.plans.normalize import (
    CUSTOMER_FOLD,
    ITEM_FOLD,
    ORDER_FOLD,
    PRODUCT_FOLD,
    Fold,
)
from tillwise.plans.shop import Shop
from tillwise.schemas import PRICE_TYPE
from tillwise.sources.upserts import Delivery, KeyedTable, UpsertFolder

log = logging.getLogger(__name__)

_CUSTOMERS = KeyedTable(
    "customers",
    CUSTOMER_FOLD.keys,
    "customer_id string, signup_date date, country string, country_line bigint",
    counters=("country_line",),
)
_PRODUCTS = KeyedTable(
    "products",
    PRODUCT_FOLD.keys,
    f"""product_id string, product_name string, category string, unit_price {PRICE_TYPE},
        product_name_line bigint, category_line bigint, unit_price_line bigint""",
    counters=("product_name_line", "category_line"),
)
_ORDERS = KeyedTable(
    "orders",
    ORDER_FOLD.keys,
    "order_id string, buyer bigint, order_date date, buyer_line bigint",
)
_ITEMS = KeyedTable(
    "order_items",
    ITEM_FOLD.keys,
    f"""order_item_id bigint, order_id string, product_id string, exact_quantity decimal(38,18),
        unit_price {PRICE_TYPE}, unit_price_line bigint, merged_in int, quantity_before bigint""",
    counters=("order_item_id", "unit_price_line"),
)
# These cover every line that supplied a first value; an order's first line is also an item's.
_FIRST_LINE_COLUMNS = (*_CUSTOMERS.counters, *_PRODUCTS.counters, "unit_price_line")


def merge_delivery(
    folder: UpsertFolder,
    delivery: Delivery,
    raw: DataFrame,
    date_layouts: Sequence[str] = (),
) -> None:
    """Upsert raw lines into all four tables at once, skipping an already applied delivery.

    ``line_no`` must be unique across deliveries, since first values come from the lowest one.
    Reads only the stored rows near the delivery's keys, and writes only the rows with those keys.
    """
    if folder.has_applied(delivery):
        log.info("%s is already merged into %s", delivery, folder.root)
        return
    with scratch.materialized(clean_lines(raw, date_layouts)) as lines:
        changes = {
            _CUSTOMERS: partial(
                _merge_with_existing, folder, _CUSTOMERS, CUSTOMER_FOLD, lines
            ),
            _PRODUCTS: partial(
                _merge_with_existing, folder, _PRODUCTS, PRODUCT_FOLD, lines
            ),
            _ORDERS: partial(_merge_with_existing, folder, _ORDERS, ORDER_FOLD, lines),
            _ITEMS: partial(_merge_items, folder, lines),
        }
        folder.upsert(delivery, changes)


def merge_export(
    folder: UpsertFolder,
    export_path: str,
    multiline: bool = True,
    date_layouts: Sequence[str] = (),
) -> None:
    """Merge a CSV export, ordering its lines after all previously merged lines.

    Exports are identified by content, so a reused file name is merged and a renamed copy is not.
    """
    raw = read_export(folder.spark, export_path, multiline)
    line_count, content_checksum = raw.agg(
        F.count("*"), checksum(EXPORT_HEADERS.values())
    ).first()
    delivery = Delivery(f"export of {line_count} lines, checksum {content_checksum}")
    renumbered_df = raw.withColumn(
        "line_no", F.col("line_no") + folder.highest(*_FIRST_LINE_COLUMNS)
    )
    merge_delivery(folder, delivery, renumbered_df, date_layouts)


def read_merged_tables(folder: UpsertFolder) -> Shop:
    """Return the four retail tables as of the latest merge."""
    table_specs = {
        "customers": (_CUSTOMERS, normalize.as_customers),
        "products": (_PRODUCTS, normalize.as_products),
        "orders": (_ORDERS, normalize.as_orders),
        "order_items": (_ITEMS, normalize.as_order_items),
    }
    return Shop.of(
        **{
            name: transform(folder.read(table))
            for name, (table, transform) in table_specs.items()
        }
    )


def read_item_outcomes(folder: UpsertFolder) -> DataFrame:
    """Return all items with their outcome in the latest merge: inserted, updated or unchanged."""
    return _classify_outcomes(folder, folder.read(_ITEMS))


def read_merged_items(folder: UpsertFolder) -> DataFrame:
    """Like :func:`read_item_outcomes`, but read only the items in the latest delivery."""
    return _classify_outcomes(
        folder, folder.history(_ITEMS).filter(F.col("merged_in") == folder.version)
    )


def _classify_outcomes(folder: UpsertFolder, items_df: DataFrame) -> DataFrame:
    quantity = normalize.whole_quantity()
    prev_quantity = F.col("quantity_before")
    outcome = (
        F.when(
            (F.col("merged_in") < folder.version) | (prev_quantity == quantity),
            "unchanged",
        )
        .when(prev_quantity.isNull(), "inserted")
        .otherwise("updated")
    )
    return items_df.select(
        *_ITEMS.keys, quantity.alias("quantity"), "unit_price", outcome.alias("outcome")
    )


def _merge_with_existing(
    folder: UpsertFolder, table: KeyedTable, fold: Fold, lines: DataFrame
) -> DataFrame:
    return fold.combine(
        fold.start(lines).unionByName(folder.read_matching(table, lines))
    )


def _merge_items(folder: UpsertFolder, lines: DataFrame) -> DataFrame:
    """Merge items, preserving existing ids and assigning new ids above the current maximum."""
    existing_df = folder.read_matching(_ITEMS, lines)
    previous_df = existing_df.withColumn("quantity_before", normalize.whole_quantity())
    merged_df = ITEM_FOLD.combine(
        union_all([ITEM_FOLD.start(lines), previous_df]),
        F.max("order_item_id").alias("order_item_id"),
        F.max("quantity_before").alias("quantity_before"),
    )
    items_df = fill_missing_ids(
        merged_df, "order_item_id", F.lit(folder.highest("order_item_id")), _ITEMS.keys
    )
    return items_df.withColumn("merged_in", F.lit(folder.version + 1))
