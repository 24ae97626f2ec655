"""Ad hoc SQL queries over the tables in the lake."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import quoted
from tillhouse.schema import LOOKUPS
from tillhouse.sources.files import require_non_blank
from tillhouse.sources.lake import BRONZE, SETUP, InputTables, Lake

# Pre-aggregate both sides of the join so that a hot order ID cannot overload a single task.
LINES_BY_STATUS_SQL = r"""
WITH line AS (
    SELECT order_id, status, count(*) AS lines,
           sum(try_cast(quantity AS DOUBLE))
               FILTER (WHERE quantity RLIKE r'^[\s\d.eE+-]+\z') AS units
    FROM order_item GROUP BY order_id, status
), head AS (
    SELECT order_id, status, count(*) AS copies FROM `order` GROUP BY order_id, status
)
SELECT order_status, order_item_status,
       sum(lines * coalesce(copies, 1)) AS line_count,
       count(DISTINCT line.order_id) AS order_count,
       sum(units * coalesce(copies, 1)) AS total_quantity
FROM line
LEFT JOIN head ON head.order_id = line.order_id
LEFT JOIN order_status_lookup ON order_status_lookup_id = head.status
LEFT JOIN order_item_status_lookup ON order_item_status_lookup_id = line.status
GROUP BY order_status, order_item_status
"""


def run_sql(
    spark: SparkSession, lake_root: str, layers: Sequence[str], statement: str
) -> DataFrame:
    """Run a Spark SQL statement with each table in `layers` registered as a temporary view."""
    require_non_blank(statement=statement)
    with layer_views(Lake(spark, lake_root), layers):
        return spark.sql(statement)


@contextmanager
def layer_views(lake: Lake, layers: Sequence[str]) -> Iterator[None]:
    """Register the tables in `layers` as temporary views for the duration of a `with` block.

    Existing temporary views with the same names are restored on exit.
    """
    tables = [(layer, name) for layer in layers for name in lake.table_names(layer)]
    duplicate_names = [
        n for n, count in Counter(n.lower() for _, n in tables).items() if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"several of these layers have a table {', '.join(duplicate_names)}"
        )
    spark = lake.spark
    existing_views = {
        row.viewName for row in spark.sql("SHOW VIEWS").collect() if row.isTemporary
    }
    with ExitStack() as stack:
        for layer, name in tables:
            if name.lower() in existing_views:
                stack.callback(
                    spark.table(quoted(name)).createOrReplaceTempView, quoted(name)
                )
            lake.read(layer, name).createOrReplaceTempView(quoted(name))
            stack.callback(spark.catalog.dropTempView, name)
        yield


def sql_over_layer(
    spark: SparkSession, data_dir: str, statement: str = LINES_BY_STATUS_SQL
) -> DataFrame:
    """Run SQL over orders, lines and lookups; by default, count lines per pair of status labels."""
    lake = InputTables(spark, data_dir).lake(
        None, needs=("order", "order_item", *LOOKUPS)
    )
    return run_sql(spark, lake.root, (SETUP, BRONZE), statement)
