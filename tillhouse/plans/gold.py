"""Gold layer: two daily reports from bronze orders and two product reports from silver lines.

The product reports use only the week or month number, so they combine the same week or month across
years. See `tillhouse.reports.products` for year-aware versions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    month,
    year,
)

from tillhouse.functions.dates import format_date, month_before, today
from tillhouse.functions.readings import cents, number, written_date
from tillhouse.operators.joins import union_all
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.orders import is_live, is_sold, order_day
from tillhouse.plans.silver import (
    SILVER_INPUTS,
    SILVER_LINES,
    build_silver,
    with_order_details,
    with_product_name,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import TASK_COLUMN, KeyedTable, PartitionLayout
from tillhouse.sources.lake import (
    BRONZE,
    GOLD,
    SILVER,
    SOURCES,
    STATE,
    InputTables,
    Lake,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.staging import PendingWrite

# Table names used to store and publish the four reports.
ORDERS_BY_DATE = "orderByDate"
TOTAL_BY_DATE = "orderTotalByDate"
PRODUCT_WEEKLY = "ordersByProductPerWeek"
TOP_PRODUCTS = "mostSoldProductLastMonth"
DAILY_REPORTS = {ORDERS_BY_DATE: "order_count", TOTAL_BY_DATE: "order_total"}
PRODUCT_REPORTS = (PRODUCT_WEEKLY, TOP_PRODUCTS)
REPORTS = (*DAILY_REPORTS, *PRODUCT_REPORTS)

TOP_PRODUCT_COUNT = 10

# Additive metrics behind the reports, persisted in the state layer for later restatements.
# Each sum measure maps to the column that counts its non-null inputs.
DAILY_FIGURES = "daily_figure"
PRODUCT_FIGURES = "product_figure"
DAILY_MEASURES = {
    "order_count": None,
    "amount_count": None,
    "order_total": "amount_count",
    "amount_cents": "amount_count",
}
PRODUCT_KEYS = ("product_id", "product_name", "order_year", "order_month", "order_week")
PRODUCT_MEASURES = {
    "line_count": None,
    "quantity_count": None,
    "total_quantity": "quantity_count",
}


def build_gold(
    spark: SparkSession,
    lake_root: str,
    run_date: date | None = None,
    by_year: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the four gold tables together and return the stored tables.

    `run_date` defaults to today. With `by_year`, last month's top products exclude the same month
    in other years.
    """
    lake = Lake(spark, lake_root)
    builders = [
        partial(_build_daily_reports, lake),
        partial(_build_product_reports, lake, run_date, by_year),
    ]
    daily_writes, product_writes = run_concurrently(
        spark, lambda build: build(), builders
    )
    lake.apply(daily_writes + product_writes)
    return {name: lake.read(GOLD, name) for name in REPORTS}


def refresh_daily_reports_if_stale(lake: Lake) -> None:
    """Rebuild the daily reports unless they are up to date with the bronze orders."""
    tables = [(STATE, DAILY_FIGURES), *[(GOLD, name) for name in DAILY_REPORTS]]
    if not lake.in_step(tables, [(BRONZE, "order")]):
        lake.apply(_build_daily_reports(lake))


def are_product_reports_current(lake: Lake) -> bool:
    tables = [(STATE, PRODUCT_FIGURES), *[(GOLD, name) for name in PRODUCT_REPORTS]]
    return lake.in_step(tables, [(SILVER, SILVER_LINES)])


def refresh_product_reports_if_stale(lake: Lake, run_date: date | None) -> None:
    """Rebuild the product reports unless they are up to date with the silver table."""
    if not are_product_reports_current(lake):
        by_year = lake.table(GOLD, TOP_PRODUCTS).notes().get("by_year", False)
        lake.apply(_build_product_reports(lake, run_date, by_year))


def prepare_daily_writes(
    lake: Lake, metrics_df: DataFrame, source_version: str | None
) -> list[PendingWrite]:
    """Prepare writes for the daily metrics and both reports, recording the bronze orders version."""
    tables = {
        (GOLD, name): build_daily_report(metrics_df, measure)
        for name, measure in DAILY_REPORTS.items()
    }
    tables[STATE, DAILY_FIGURES] = metrics_df
    return [
        lake.table(*table_id).replacement(df, {SOURCES: [source_version]})
        for table_id, df in tables.items()
    ]


def prepare_product_writes(
    lake: Lake,
    weekly_df: DataFrame,
    top_products_df: DataFrame,
    source_version: str | None,
    run_date: date | None,
    by_year: bool,
) -> list[PendingWrite]:
    """Prepare writes for both product reports, recording the silver table version."""
    metadata = {
        SOURCES: [source_version],
        "run_date": str(run_date or today()),
        "by_year": by_year,
    }
    tables = {
        PRODUCT_WEEKLY: weekly_df.orderBy("product_id", "order_week"),
        TOP_PRODUCTS: top_products_df,
    }
    return [
        lake.table(GOLD, name).replacement(df, metadata) for name, df in tables.items()
    ]


def _build_daily_reports(lake: Lake) -> list[PendingWrite]:
    metrics_df = materialize(compute_daily_metrics(lake.read(BRONZE, "order")))
    return prepare_daily_writes(lake, metrics_df, lake.stamp(BRONZE, "order"))


def _build_product_reports(
    lake: Lake, run_date: date | None, by_year: bool
) -> list[PendingWrite]:
    """Write the product metrics in one scan of silver, then prepare both reports from them."""
    table = lake.table(STATE, PRODUCT_FIGURES)
    source_version = lake.stamp(SILVER, SILVER_LINES)
    layout = KeyedTable(lake.table(BRONZE, "product"), "product_id").layout
    partitioned_df = compute_partitioned_product_metrics(
        lake.read(SILVER, SILVER_LINES), layout
    )
    lake.apply(
        [table.replacement(partitioned_df, layout.notes({SOURCES: [source_version]}))]
    )
    metrics_df = table.read()
    top_products_df = top_products_from_metrics(metrics_df, run_date, by_year)
    # Range-partition once so the weekly aggregation and the output sort share a shuffle.
    weekly_df = weekly_report_from_metrics(
        metrics_df.repartitionByRange("product_id", "order_week")
    )
    return prepare_product_writes(
        lake, weekly_df, top_products_df, source_version, run_date, by_year
    )


def compute_daily_metrics(orders_df: DataFrame) -> DataFrame:
    """Count and sum raw live orders per UTC day. Undated orders are grouped under a null date.

    Amounts are summed without currency conversion. `orders_df` may be a streaming DataFrame.
    """
    amount = number("order_amount").alias("amount")
    amount_cents = cents("order_amount").alias("cents")
    return (
        orders_df.filter(is_live())
        .select(order_day().alias("order_date"), amount, amount_cents)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.count("amount").alias("amount_count"),
            F.sum("amount").alias("order_total"),
            F.sum("cents").alias("amount_cents"),
        )
        .withColumn("order_date", format_date("order_date"))
    )


def compute_product_metrics(lines_df: DataFrame) -> DataFrame:
    """Count sold silver lines and sum their units per product, year, month and week."""
    return _aggregate_sales(_select_sales(lines_df))


def compute_partitioned_product_metrics(
    lines_df: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Like `compute_product_metrics` on stored lines, but partitioned by a product ID `layout`.

    Most products have too few lines per week to benefit from partial aggregation before a shuffle,
    so they are aggregated in the task that writes them. Hot and null product IDs could overload
    that task, so they are aggregated first and repartitioned afterwards.
    """
    key = "product_id"
    is_hot = isnull(key) | null_safe_isin(key, find_hot_keys(lines_df, key))
    sales_df = _select_sales(lines_df.filter(~is_hot))
    metrics_df = _aggregate_sales(
        layout.tasks(sales_df).align(sales_df), TASK_COLUMN
    ).drop(TASK_COLUMN)
    return layout.gather(
        metrics_df, compute_product_metrics(lines_df.filter(is_hot)), PRODUCT_KEYS
    )


def _select_sales(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(is_sold()).select(
        *PRODUCT_KEYS, number("quantity").alias("units")
    )


def _aggregate_sales(sales_df: DataFrame, *extra_keys: str) -> DataFrame:
    metrics_df = sales_df.groupBy(*extra_keys, *PRODUCT_KEYS).agg(
        F.count("*"), F.count("units"), F.sum("units")
    )
    return metrics_df.toDF(*extra_keys, *PRODUCT_KEYS, *PRODUCT_MEASURES)


def weekly_report_from_metrics(metrics_df: DataFrame) -> DataFrame:
    return _sum_quantity(metrics_df, "order_week")


def top_products_from_metrics(
    metrics_df: DataFrame, run_date: date | None, by_year: bool
) -> DataFrame:
    return _top_n_by_quantity(
        _sum_quantity(metrics_df.filter(is_in_previous_month(run_date, by_year))),
        TOP_PRODUCT_COUNT,
    )


def _sum_quantity(metrics_df: DataFrame, *period_cols: str) -> DataFrame:
    total_quantity = F.sum("total_quantity").alias("total_quantity")
    return metrics_df.groupBy("product_id", "product_name", *period_cols).agg(
        total_quantity
    )


def _top_n_by_quantity(totals_df: DataFrame, count: int) -> DataFrame:
    return totals_df.orderBy(
        desc("total_quantity"), "product_id", "product_name"
    ).limit(count)


def build_daily_report(metrics_df: DataFrame, *measures: str) -> DataFrame:
    """Select the given measures from the daily metrics, sorted by date descending."""
    return metrics_df.select("order_date", *measures).orderBy(
        desc_nulls_last("order_date")
    )


def product_weekly(lines_df: DataFrame) -> DataFrame:
    """Sum the units sold per product and ISO week number."""
    return sum_units_by_product(lines_df.filter(is_sold()), "order_week").orderBy(
        "product_id", "order_week"
    )


def top_products_last_month(
    lines_df: DataFrame,
    run_date: date | None = None,
    count: int = TOP_PRODUCT_COUNT,
    by_year: bool = False,
) -> DataFrame:
    """Return the best sellers of the month before `run_date`, which defaults to today."""
    return select_best_sellers(
        lines_df.filter(is_sold() & is_in_previous_month(run_date, by_year)), count
    )


def select_best_sellers(
    lines_df: DataFrame, count: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top `count` products by units, breaking ties by ascending ID, then name."""
    return _top_n_by_quantity(sum_units_by_product(lines_df), count)


def sum_units_by_product(lines_df: DataFrame, *period_cols: str) -> DataFrame:
    """Sum the parseable quantities per product ID, product name and any `period_cols`."""
    total_quantity = F.sum(number("quantity")).alias("total_quantity")
    return lines_df.groupBy("product_id", "product_name", *period_cols).agg(
        total_quantity
    )


def is_in_previous_month(run_date: date | None, by_year: bool = False) -> Column:
    """Match enriched lines in the month before `run_date`, ignoring the year unless `by_year`."""
    previous_month = month_before(lit(run_date or today()))
    same_month = col("order_month") == month(previous_month)
    return (
        same_month & (col("order_year") == year(previous_month))
        if by_year
        else same_month
    )


def load_report_lines(inputs: InputTables) -> DataFrame:
    """Return the order lines for the product reports, from the silver table if one exists.

    Otherwise, enrich the raw lines with only the columns those reports need. Orders are joined
    first so that a report's order filter reduces the row count before the product join.
    """
    if _has_silver(inputs):
        lines_df = inputs.lake(None).read(SILVER, SILVER_LINES)
        return lines_df.withColumn("written_date", written_date("order_utc_date"))
    return with_product_name(_join_lines_to_orders(inputs), inputs)


def _sum_sold_units(
    inputs: InputTables, condition: Column, *period_cols: str
) -> DataFrame:
    """Sum units of sold lines matching `condition`. Without silver, aggregate before joining names."""
    if _has_silver(inputs):
        return sum_units_by_product(
            load_report_lines(inputs).filter(is_sold() & condition), *period_cols
        )
    lines_df = _join_lines_to_orders(inputs).filter(is_sold() & condition)
    total_quantity = F.sum(number("quantity")).alias("total_quantity")
    totals_df = lines_df.groupBy("product_id", *period_cols).agg(total_quantity)
    return _sum_quantity(with_product_name(totals_df, inputs), *period_cols)


def aggregate_units_and_orders(
    inputs: InputTables, period_cols: Mapping[str, Column]
) -> DataFrame:
    """Return `total_quantity` and distinct `order_count` per product ID, product name and period.

    Without silver, product names are joined after aggregation to avoid skew from best sellers.
    """
    has_silver = _has_silver(inputs)
    lines_df = (
        load_report_lines(inputs) if has_silver else _join_lines_to_orders(inputs)
    )
    sold_df = lines_df.filter(is_sold()).withColumns(dict(period_cols))
    keys = ["product_id", "product_name"]
    measures = [
        F.sum(number("quantity")).alias("total_quantity"),
        count_distinct("order_id").alias("order_count"),
    ]
    if has_silver:
        return sold_df.groupBy(*keys, *period_cols).agg(*measures)
    totals_df = with_product_name(
        sold_df.groupBy("product_id", *period_cols).agg(*measures), inputs
    )
    # Duplicate product rows multiply the units, but not the distinct order count.
    return totals_df.groupBy(*keys, *period_cols).agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.max("order_count").alias("order_count"),
    )


def _has_silver(inputs: InputTables) -> bool:
    return inputs.is_lake and inputs.lake(None).table(SILVER, SILVER_LINES).exists()


def _join_lines_to_orders(inputs: InputTables) -> DataFrame:
    return with_order_details(
        inputs["order_item"].select("order_id", "product_id", "quantity"), inputs
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four reports into a long-format table, using each one's last column as `measure`."""
    combined_df = union_all(
        df.withColumns({"report": lit(name), "measure": df[-1].cast("double")})
        for name, df in reports.items()
    )
    return combined_df.select(
        "report", "order_date", "product_id", "product_name", "order_week", "measure"
    )


def open_lake_with_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None
) -> Lake:
    """Open the lake for `data_dir`, building silver unless the input lake already has it."""
    inputs = InputTables(spark, data_dir)
    lake = inputs.lake(lake_root, needs=SILVER_INPUTS)
    if lake.root != inputs.folder or not lake.table(SILVER, SILVER_LINES).exists():
        build_silver(spark, lake.root, sort=False)
    return lake


def gold_layer_build(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build all four gold reports and return their stored rows as one long-format table."""
    lake = open_lake_with_silver(spark, data_dir, lake_root)
    return union_reports(build_gold(spark, lake.root, run_date))


def gold_orders_by_date(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the number of live orders per day."""
    inputs = InputTables(spark, data_dir)
    report_df = build_daily_report(
        compute_daily_metrics(inputs["order"]), "order_count"
    )
    return inputs.lake(lake_root).store(GOLD, ORDERS_BY_DATE, report_df)


def gold_order_total_by_date(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the total amount of live orders per day."""
    inputs = InputTables(spark, data_dir)
    report_df = build_daily_report(
        compute_daily_metrics(inputs["order"]), "order_total"
    )
    return inputs.lake(lake_root).store(GOLD, TOTAL_BY_DATE, report_df)


def gold_product_weekly(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the units sold per product and week number."""
    inputs = InputTables(spark, data_dir)
    report_df = _sum_sold_units(inputs, lit(True), "order_week").orderBy(
        "product_id", "order_week"
    )
    return inputs.lake(lake_root).store(GOLD, PRODUCT_WEEKLY, report_df)


def gold_top_products_last_month(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write and return the ten best sellers of the month before `run_date`."""
    inputs = InputTables(spark, data_dir)
    report_df = _top_n_by_quantity(
        _sum_sold_units(inputs, is_in_previous_month(run_date)), TOP_PRODUCT_COUNT
    )
    return inputs.lake(lake_root).store(GOLD, TOP_PRODUCTS, report_df)
