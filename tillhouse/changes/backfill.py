"""Backfill selected monthly order partitions from corrected data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.changes.merge import apply_changes
from tillhouse.functions.dates import format_month, today
from tillhouse.functions.readings import cents
from tillhouse.orders import order_day
from tillhouse.sources.lake import BRONZE, InputTables
from tillhouse.sources.table import NULL_PARTITION, Table, rebalance_for_write

ORDERS_BY_MONTH = "order_by_month"

_MONTH_PATTERN = re.compile(r"\+?\d{4,}-(0[1-9]|1[0-2])")


def order_month_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Backfill `months` with the change feed applied, and return totals for each stored month.

    Defaults to the last two full months, which can still receive late-arriving data.
    """
    inputs = InputTables(spark, data_dir)
    orders = inputs["order"]
    table = inputs.lake(lake_root).sliced_table(BRONZE, ORDERS_BY_MONTH)
    if not table.exists():
        table.replace(rebalance_for_write(orders, order_month()))
    corrected_orders = apply_changes(orders, inputs["order_change"], "order")
    backfill_months(table, corrected_orders, months or _get_last_two_months())
    return (
        table.read()
        .groupBy(order_month().alias("order_month"))
        .agg(
            count("*").alias("row_count"),
            F.sum(cents("order_amount")).alias("amount_cents"),
        )
    )


def backfill_months(
    table: Table, corrected_orders: DataFrame, months: Sequence[str]
) -> None:
    """Overwrite only the partitions for `months`, emptying any that have no corrected orders."""
    invalid_months = [month for month in months if not _MONTH_PATTERN.fullmatch(month)]
    if invalid_months:
        raise ValueError(f"expected months as yyyy-MM, got {invalid_months}")
    partitions = table.slices()
    if not partitions or not all(
        name == NULL_PARTITION or _MONTH_PATTERN.fullmatch(name) for name in partitions
    ):
        raise ValueError(f"{table.path} is not divided by month")
    backfill_df = corrected_orders.filter(order_month().isin(*months))
    table.replace_slices(months, rebalance_for_write(backfill_df, order_month()))


def order_month() -> Column:
    """Return the UTC month of a raw order as yyyy-MM."""
    return format_month(order_day())


def _get_last_two_months() -> list[str]:
    return [f"{today().replace(day=1) - timedelta(days):%Y-%m}" for days in (32, 1)]
