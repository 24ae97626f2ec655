"""Silver layer: order lines enriched with order, product, status label and calendar columns.

Join keys are compared as exact strings, and nothing is filtered or deduplicated: an orphan line has
null order columns, and a duplicate order or product fans out the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    month,
    spark_partition_id,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.dates import format_date, utc_date
from tillhouse.functions.readings import instant, written_date
from tillhouse.operators.joins import skew_left_join
from tillhouse.operators.skew import (
    find_hot_keys,
    can_broadcast,
    null_safe_isin,
    find_fanout_keys,
)
from tillhouse.schema import LOOKUPS
from tillhouse.sources.csv_files import export_csv, read_csv_export
from tillhouse.sources.keyed import (
    TASK_COLUMN,
    KeyedTable,
    PartitionLayout,
    TaskPartitioning,
)
from tillhouse.sources.lake import BRONZE, SILVER, SOURCES, InputTables, Lake
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.table import PARTITION_COLUMN

SILVER_LINES = "order_item_silver"
SILVER_INPUTS = ("order_item", "order", "product", *LOOKUPS)
# Columns of the silver table, in schema order.
SILVER_COLUMNS = (
    "order_id",
    "order_status",
    "order_amount",
    "currency",
    "order_item_id",
    "order_item_status",
    "product_id",
    "product_name",
    "quantity",
    "order_date",
    "order_utc_date",
    "order_year",
    "order_month",
    "order_week",
)

_SOURCE_TABLES = [(BRONZE, "order"), (BRONZE, "order_item")]
_LINE_INPUT_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "status"]


def build_silver(
    spark: SparkSession, lake_root: str, sort: bool = True
) -> dict[str, DataFrame]:
    """Overwrite the silver table from the bronze and setup tables, and return the stored result.

    The table is partitioned by order id like the bronze orders. With `sort`, each file is sorted by
    order id and line id as strings, with orphans first. No report depends on this ordering.
    """
    lake = Lake(spark, lake_root)
    inputs = lake.inputs()
    table = lake.table(SILVER, SILVER_LINES)
    layout = KeyedTable(lake.table(BRONZE, "order"), "order_id").layout
    lines = build_partitioned_silver_lines(inputs["order_item"], inputs, layout, sort)
    metadata = layout.notes({**table.notes(), SOURCES: get_source_versions(lake)})
    lake.apply([table.replacement(lines, metadata)])
    return {SILVER_LINES: table.read()}


def open_keyed_silver(lake: Lake) -> KeyedTable:
    """Open the silver table for updates keyed by order id."""
    has_order = coalesce(
        "order_status", "order_amount", "currency", "order_utc_date"
    ).isNotNull()
    table = lake.sliced_table(SILVER, SILVER_LINES)
    layout = lake.keyed_input("order").layout
    return KeyedTable(table, "order_id", layout, _storage_sort_keys(has_order))


def get_source_versions(lake: Lake) -> list[str | None]:
    return [lake.stamp(*source) for source in _SOURCE_TABLES]


def is_silver_current(lake: Lake) -> bool:
    """Return whether silver is up to date with the bronze orders and order lines."""
    return lake.in_step([(SILVER, SILVER_LINES)], _SOURCE_TABLES)


def refresh_silver_if_stale(lake: Lake) -> None:
    """Rebuild silver if a job has modified bronze without updating silver."""
    if not is_silver_current(lake):
        build_silver(lake.spark, lake.root)


def silver_order_items(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the silver table of enriched order lines and return the stored result."""
    lake = InputTables(spark, data_dir).lake(lake_root, needs=SILVER_INPUTS)
    return build_silver(spark, lake.root)[SILVER_LINES]


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the enriched order lines as headerless CSV to a new folder, and read them back.

    Set `compression` to `none` to write uncompressed files.
    """
    inputs = InputTables(spark, data_dir)
    lines = silver_lines(inputs["order_item"], inputs)
    folder = folder or scratch_path(spark, "csv")
    export_csv(lines, folder, compression=compression)
    return read_csv_export(spark, folder, lines.schema)


def silver_lines(lines: DataFrame, inputs: InputTables) -> DataFrame:
    """Enrich raw order lines with the orders, products and lookups in `inputs`.

    If neither lines nor orders can be broadcast, they are scanned more than once in exchange for
    being shuffled only once.
    """
    if can_broadcast(lines) or can_broadcast(inputs["order"]):
        return _enrich(lines, inputs).select(*SILVER_COLUMNS)
    layout = PartitionLayout.for_rows(
        lines.sparkSession, "order_id", inputs["order"].count()
    )
    joined, skewed = _enrich_copartitioned(lines, inputs, layout)
    return (joined if skewed is None else joined.unionByName(skewed)).select(
        *SILVER_COLUMNS
    )


def build_partitioned_silver_lines(
    lines: DataFrame, inputs: InputTables, layout: PartitionLayout, sort: bool = True
) -> DataFrame:
    """Enrich stored lines and partition them by order id for writing, according to `layout`.

    Lines are joined to orders in the task that writes them, so the wide rows are never shuffled.
    Only skewed orders, with too many rows for one task, are joined first and then repartitioned.
    """
    sort_keys = _storage_sort_keys(col("has_order")) if sort else ()
    partitioned = layout.gather(
        *_enrich_copartitioned(lines, inputs, layout), sort_keys
    )
    return partitioned.select(*SILVER_COLUMNS, PARTITION_COLUMN)


def build_sorted_silver_lines(lines: DataFrame, inputs: InputTables) -> DataFrame:
    """Enrich lines and sort them by order id and line id as strings, with orphans first."""
    # The last sort key acts as a salt, letting duplicates of one line spread across tasks.
    enriched = _enrich(lines, inputs).withColumn("origin", spark_partition_id())
    return enriched.orderBy(*_storage_sort_keys(col("has_order")), "origin").select(
        *SILVER_COLUMNS
    )


def with_status_label(df: DataFrame, lookup: DataFrame, label_col: str) -> DataFrame:
    """Add `label_col` by left joining `status` to the lookup table for that label."""
    labels = lookup.select(col(f"{label_col}_lookup_id").alias("status"), label_col)
    return df.join(labels, "status", "left").select(*df.columns, label_col)


def with_order_details(lines: DataFrame, inputs: InputTables) -> DataFrame:
    """Left join lines to orders. Dates are parsed before the join: once per order, not per line."""
    orders = _select_order_details(_orders_with_status_label(inputs))
    return skew_left_join(lines, orders, "order_id", sampled=inputs["order"])


def _orders_with_status_label(inputs: InputTables) -> DataFrame:
    orders = with_status_label(
        inputs["order"], inputs["order_status_lookup"], "order_status"
    )
    return orders.select(
        "order_id", "order_status", "order_amount", "currency", "order_date"
    )


def _select_order_details(orders: DataFrame) -> DataFrame:
    return orders.select(
        *[name for name in orders.columns if name != "order_date"],
        *[expr.alias(name) for name, expr in calendar_columns("order_date").items()],
        lit(True).alias("has_order"),
    )


def with_product_name(lines: DataFrame, inputs: InputTables) -> DataFrame:
    """Add the product name to each line."""
    return skew_left_join(
        lines, _select_product_names(inputs), "product_id", hashed=True
    )


def _select_product_names(inputs: InputTables) -> DataFrame:
    return inputs["product"].select("product_id", "product_name")


def calendar_columns(raw_date_col: str) -> dict[str, Column]:
    """Derive the calendar columns from an order's raw date string.

    The day is converted to UTC, while year, month and week use the local date, ignoring the offset:
    `2023-12-31T23:30:00-05:00` is day 2024-01-01, but year 2023, month 12, week 52.
    """
    local_date = written_date(raw_date_col)
    return {
        "order_date": format_date(utc_date(instant(raw_date_col))),
        "order_utc_date": col(raw_date_col),
        "written_date": local_date,
        "order_year": year(local_date),
        "order_month": month(local_date),
        "order_week": weekofyear(local_date),
    }


def _storage_sort_keys(has_order: Column) -> list[Column]:
    return [when(has_order, col("order_id")), col("order_item_id")]


def _enrich(lines: DataFrame, inputs: InputTables) -> DataFrame:
    lines = lines[_LINE_INPUT_COLUMNS]
    # Join orders last so that their many columns are not shuffled by the product join.
    joined = with_order_details(with_product_name(lines, inputs), inputs)
    return with_status_label(
        joined, inputs["order_item_status_lookup"], "order_item_status"
    )


def _enrich_copartitioned(
    lines: DataFrame, inputs: InputTables, layout: PartitionLayout
) -> tuple[DataFrame, DataFrame | None]:
    """Enrich lines with a co-partitioned join, returning lines of any skewed orders separately."""
    key = "order_id"
    raw_orders = inputs["order"]
    orders = _orders_with_status_label(inputs)
    skewed_keys = [
        *find_hot_keys(lines, key),
        *find_fanout_keys(lines, raw_orders, key),
    ]
    is_skewed = null_safe_isin(key, skewed_keys)
    partitioning = layout.tasks(lines)
    lines = lines[_LINE_INPUT_COLUMNS]
    # The calendar columns depend only on the date string, so derive them after the shuffle.
    order_details = _select_order_details(
        partitioning.align(orders.filter(~is_skewed).dropna(subset=key))
    )
    product_lines = _copartition_with_product_names(
        lines.filter(~is_skewed), inputs, partitioning
    )
    joined = product_lines.join(order_details, [key, TASK_COLUMN], "left").drop(
        TASK_COLUMN
    )
    if not skewed_keys:
        return joined, None
    skewed_lines = _with_line_status_label(
        with_product_name(lines.filter(is_skewed), inputs), inputs
    )
    return joined, skew_left_join(
        skewed_lines,
        _select_order_details(orders.filter(is_skewed)),
        key,
        sampled=raw_orders,
    )


def _copartition_with_product_names(
    lines: DataFrame, inputs: InputTables, partitioning: TaskPartitioning
) -> DataFrame:
    """Repartition lines by task and add their status labels and product names.

    If the names are too large to broadcast, each is replicated to the tasks that reference its
    product, which avoids shuffling the lines by product. That shuffle is only needed when a product
    has enough duplicates to require a salted join.
    """
    key = "product_id"
    product_names = _select_product_names(inputs)
    if can_broadcast(product_names) or find_fanout_keys(lines, product_names, key):
        return partitioning.align(
            _with_line_status_label(with_product_name(lines, inputs), inputs)
        )
    lines_with_task = partitioning.number(lines)
    tasks_by_product = lines_with_task.groupBy(key).agg(
        collect_set(TASK_COLUMN).alias(TASK_COLUMN)
    )
    replicated_names = partitioning.deal(
        product_names.join(tasks_by_product, key).withColumn(
            TASK_COLUMN, explode(TASK_COLUMN)
        )
    )
    partitioned_lines = partitioning.deal(
        _with_line_status_label(lines_with_task, inputs)
    )
    return partitioned_lines.join(
        replicated_names.hint("shuffle_hash"), [key, TASK_COLUMN], "left"
    )


def _with_line_status_label(lines: DataFrame, inputs: InputTables) -> DataFrame:
    return with_status_label(
        lines, inputs["order_item_status_lookup"], "order_item_status"
    ).drop("status")
