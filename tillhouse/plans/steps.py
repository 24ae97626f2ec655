"""Intermediate steps of the silver and gold builds, for tracing the lineage of a row or metric.

Each function returns the result after a single join, filter, aggregation, sort or conversion of the
daily jobs, reusing the jobs' own code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_before
from tillhouse.functions.readings import code, instant, number, written_date
from tillhouse.orders import is_live, is_sold
from tillhouse.plans import gold, silver
from tillhouse.sources.lake import BRONZE, InputTables
from tillhouse.sources.warehouse import create_scratch_warehouse


def lake_scan(
    spark: SparkSession, data_dir: str, table: str = "order_item"
) -> DataFrame:
    """Read the current rows of a bronze table; an export is loaded into a scratch lake first."""
    return InputTables(spark, data_dir).lake(None, needs=[table]).read(BRONZE, table)


def warehouse_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a wider table in a scratch warehouse with the daily counts, and read it back."""
    warehouse = create_scratch_warehouse(spark)
    table_name = f"gold.{gold.ORDERS_BY_DATE}"
    warehouse.replace(
        table_name, gold.compute_daily_metrics(InputTables(spark, data_dir)["order"])
    )
    warehouse.replace(
        table_name, gold.build_daily_report(warehouse.read(table_name), "order_count")
    )
    return warehouse.read(table_name)


def project_order_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with all its columns and its status label."""
    inputs = InputTables(spark, data_dir)
    return silver.with_status_label(
        inputs["order"], inputs["order_status_lookup"], "order_status"
    )


def join_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status and its matching label, if any."""
    return project_order_with_label(spark, data_dir).select(
        "order_id", "status", "order_status"
    )


def join_item_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lines to orders; an orphan line yields one row with null order columns."""
    inputs = InputTables(spark, data_dir)
    joined = silver.with_order_details(inputs["order_item"], inputs)
    return joined.select(
        "order_item_id", "order_id", "order_amount", "currency", "order_utc_date"
    )


def join_item_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lines to their product names."""
    inputs = InputTables(spark, data_dir)
    joined = silver.with_product_name(inputs["order_item"], inputs)
    return joined.select("order_item_id", "product_id", "product_name")


def join_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's status and its matching label, if any."""
    inputs = InputTables(spark, data_dir)
    label_col = "order_item_status"
    joined = silver.with_status_label(
        inputs["order_item"], inputs["order_item_status_lookup"], label_col
    )
    return joined.select("order_item_id", "status", label_col)


def project_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows without sorting or writing them."""
    inputs = InputTables(spark, data_dir)
    return silver.silver_lines(inputs["order_item"], inputs)


def sort_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver rows, globally sorted by the keys used within each stored file."""
    inputs = InputTables(spark, data_dir)
    return silver.build_sorted_silver_lines(inputs["order_item"], inputs)


def filter_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in the daily reports."""
    return InputTables(spark, data_dir)["order"].filter(is_live())


def filter_status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows included in the product reports."""
    return project_order_line(spark, data_dir).filter(is_sold())


def filter_previous_month(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the silver rows used to compute the previous month's best sellers."""
    return filter_status_label(spark, data_dir).filter(
        gold.is_in_previous_month(run_date)
    )


def agg_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of live orders per day, without sorting or writing it."""
    return gold.compute_daily_metrics(InputTables(spark, data_dir)["order"]).select(
        "order_date", "order_count"
    )


def agg_sum_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount of live orders per day, without sorting or writing it."""
    return gold.compute_daily_metrics(InputTables(spark, data_dir)["order"]).select(
        "order_date", "order_total"
    )


def sort_day_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order counts and totals, sorted by date descending."""
    daily_metrics = gold.compute_daily_metrics(InputTables(spark, data_dir)["order"])
    return gold.build_daily_report(daily_metrics, "order_count", "order_total")


def agg_quantity_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per product and week number, without sorting or writing them."""
    return gold.sum_units_by_product(_load_sold_lines(spark, data_dir), "order_week")


def sort_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly product report in its stored sort order."""
    return gold.product_weekly(gold.load_report_lines(InputTables(spark, data_dir)))


def agg_quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time units sold per product."""
    return gold.sum_units_by_product(_load_sold_lines(spark, data_dir))


def top_k_products(
    spark: SparkSession, data_dir: str, count: int = gold.TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the all-time best sellers."""
    return gold.select_best_sellers(_load_sold_lines(spark, data_dir), count)


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's status, amount and date; unparseable values become null."""
    return InputTables(spark, data_dir)["order"].select(
        "order_id",
        code("status").alias("status_code"),
        number("order_amount").alias("amount"),
        written_date("order_date").alias("written_date"),
        instant("order_date").alias("ordered_at"),
    )


def date_format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date parsed from each order's raw date string."""
    return _select_calendar_column(spark, data_dir, "order_date")


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of each order's local date."""
    return _select_calendar_column(spark, data_dir, "order_year")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each order's local date."""
    return _select_calendar_column(spark, data_dir, "order_month")


def date_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week of each order's local date."""
    return _select_calendar_column(spark, data_dir, "order_week")


def date_add_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's local date and the date one month earlier."""
    dates = _select_calendar_column(spark, data_dir, "written_date")
    return dates.withColumn("month_before", month_before("written_date"))


def date_as_of(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Flag whether each order counts toward the previous month, as of the run date."""
    return date_month(spark, data_dir).withColumn(
        "is_last_month", gold.is_in_previous_month(run_date)
    )


def _load_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.load_report_lines(InputTables(spark, data_dir)).filter(is_sold())


def _select_calendar_column(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    columns = silver.calendar_columns("order_date")
    selected_cols = [
        columns[name].alias(name) for name in ("order_utc_date", column_name)
    ]
    return InputTables(spark, data_dir)["order"].select("order_id", *selected_cols)
