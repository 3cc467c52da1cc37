"""The four retail tables and the reporting views built on them.

Revenue is always quantity times the unit price at checkout, summed over completed orders. The
views are defined in SQL so that DataFrames and catalog views share a single definition.
"""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import RETAIL_TABLES
from tillwise.sources import catalog, datasets

# Each view pre-aggregates its facts by join key, so a skewed order, customer or product
# contributes only one row to the join. Later views depend on earlier ones.
VIEWS = {
    "completed_orders": """
        SELECT o.order_id, o.customer_id, o.order_date, totals.revenue, totals.units
        FROM {orders} AS o
        LEFT JOIN (
            SELECT order_id, sum(quantity * unit_price) AS revenue, sum(quantity) AS units
            FROM {order_items}
            GROUP BY order_id
        ) AS totals ON totals.order_id = o.order_id
        WHERE o.status = 'completed'
    """,
    "monthly_sales": """
        SELECT trunc(order_date, 'month') AS month,
               CAST(sum(revenue) AS decimal(38,2)) AS revenue,
               count(*) AS orders,
               sum(units) AS units
        FROM {completed_orders}
        WHERE revenue IS NOT NULL
        GROUP BY ALL
    """,
    "customer_revenue": """
        SELECT customer_id, first_name, last_name, email,
               CAST(zeroifnull(spent) AS decimal(38,2)) AS revenue,
               zeroifnull(placed) AS completed_orders
        FROM {customers}
        LEFT JOIN (
            SELECT customer_id, sum(revenue) AS spent, count(*) AS placed
            FROM {completed_orders}
            GROUP BY customer_id
        ) USING (customer_id)
    """,
    "product_performance": """
        SELECT product_id, product_name, category,
               zeroifnull(units) AS units_sold,
               CAST(zeroifnull(takings) AS decimal(38,2)) AS revenue
        FROM {products}
        LEFT JOIN (
            SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) AS takings
            FROM {order_items}
            WHERE order_id IN (SELECT order_id FROM {orders} WHERE status = 'completed')
            GROUP BY product_id
        ) USING (product_id)
    """,
}


class Shop:
    """Provides access to the retail tables and views by name, e.g. ``shop["orders"]``.

    Each DataFrame is loaded on first access and then reused, so all readers see the same files.
    """

    def __init__(
        self, table_loader: Callable[[str], DataFrame], **preloaded: DataFrame
    ) -> None:
        self._open_table = table_loader
        self._opened = preloaded

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create an instance from the given DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, prefix: str = "shop_"
    ) -> Shop:
        """Create an instance that reads the ``<prefix><name>`` tables in a data directory."""
        return cls(lambda name: datasets.read_table(spark, data_dir, prefix + name))

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str) -> Shop:
        """Create an instance that reads the tables in a catalog namespace."""
        return cls(lambda name: spark.table(catalog.table_name(namespace, name)))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._open_view(name) if name in VIEWS else self._open_table(name)
            self._opened.setdefault(name, df)
        return self._opened[name]

    def snapshot(self) -> Shop:
        """Return a copy with all four tables resolved now, isolating it from later loads."""
        return Shop.of(**{table.name: self[table.name] for table in RETAIL_TABLES})

    def using(self, **overrides: DataFrame) -> Shop:
        """Return a copy with some DataFrames replaced, e.g. a view by its materialized result."""
        return Shop(self._open_table, **(self._opened | overrides))

    def sales(self) -> DataFrame:
        """Return the completed orders that have items, with their ``revenue`` and ``units``."""
        return self["completed_orders"].filter("revenue IS NOT NULL")

    def publish(self, *names: str) -> None:
        """Create or replace temp views for the given names (default: all tables and views)."""
        for name in names or (*(table.name for table in RETAIL_TABLES), *VIEWS):
            self[name].createOrReplaceTempView(name)

    def _open_view(self, name: str) -> DataFrame:
        inputs = {
            source: self[source]
            for _, source, _, _ in Formatter().parse(VIEWS[name])
            if source
        }
        return next(iter(inputs.values())).sparkSession.sql(VIEWS[name], **inputs)


def create_views(spark: SparkSession, namespace: str) -> None:
    """Create or replace the views in a catalog namespace so other sessions can query them."""
    names = (*(table.name for table in RETAIL_TABLES), *VIEWS)
    qualified_names = {name: catalog.table_name(namespace, name) for name in names}
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_names[name]} AS {query.format(**qualified_names)}"
        )
