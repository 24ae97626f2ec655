"""Enforce data retention by erasing long-inactive customers from the bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import today
from tillhouse.functions.readings import written_date
from tillhouse.functions.text import named
from tillhouse.operators.joins import (
    union_all,
    semi_join,
    with_membership_flag,
    anti_join,
)
from tillhouse.orders import order_day
from tillhouse.sources.files import join_path
from tillhouse.sources.lake import AUDIT, BRONZE, InputTables, Lake
from tillhouse.sources.scratch import materialize

ERASED_CUSTOMERS = "erased_customer"
RETENTION = timedelta(days=730)

_TABLES = ("customer", "address", "payment_method", "order", "payment")
_CUSTOMER = "customer_id"
_METHOD = "payment_method_id"

log = logging.getLogger(__name__)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Erase customers last active before `cutoff`, and return control totals for the remaining data.

    The cutoff defaults to two years ago. When run against a lake, this modifies the stored tables.
    """
    lake = InputTables(spark, data_dir).lake(lake_root, needs=_TABLES)
    counts_before = {
        name: lake.sliced_table(BRONZE, name).read().count() for name in _TABLES
    }
    erase_customers(spark, lake.root, cutoff or today() - RETENTION)
    return union_all(
        _summarize_erasure(name, lake.read(BRONZE, name), counts_before[name])
        for name in _TABLES
    )


def erase_customers(spark: SparkSession, lake_root: str, cutoff: date) -> list[str]:
    """Erase customers whose sign-ups and orders all precede `cutoff`, and log their ids for audit.

    Their customer, address and payment method rows are deleted. Their orders and payments are
    retained to preserve aggregates, with the foreign keys set to null. Customers with no parseable
    date are retained. The five tables and the audit log are committed together, and the operation
    is idempotent.

    The library never deletes files written by an earlier application. Retired directories that
    still hold such copies are returned and logged as a warning. The erasure is complete only once
    they are purged.
    """
    lake = Lake(spark, lake_root)
    tables = {name: lake.sliced_table(BRONZE, name) for name in _TABLES}
    expired_ids = materialize(
        _find_expired_customers(
            tables["customer"].read(), tables["order"].read(), cutoff
        )
    )
    if not expired_ids.isEmpty():
        expired_methods = semi_join(
            tables["payment_method"].read(), expired_ids, _CUSTOMER
        )
        transforms = dict.fromkeys(
            _TABLES, lambda df: anti_join(df, expired_ids, _CUSTOMER)
        )
        transforms["order"] = _make_nullify_transform(
            expired_ids, [_CUSTOMER, "address_id"]
        )
        transforms["payment"] = _make_nullify_transform(expired_methods, [_METHOD])
        audit_df = expired_ids.withColumn("erased_at", current_timestamp())
        audit_write = lake.sliced_table(AUDIT, ERASED_CUSTOMERS).addition(audit_df)
        lake.apply(
            [
                audit_write,
                *(table.edit(transforms[name]) for name, table in tables.items()),
            ]
        )

    candidate_paths = (
        join_path(f, t.name) for f in lake.staging.leftovers() for t in tables.values()
    )
    paths_to_purge = [
        path for path in candidate_paths if lake.staging.files.exists(path)
    ]
    if paths_to_purge:
        log.warning(
            "purge these earlier copies to complete the erasure: %s",
            ", ".join(paths_to_purge),
        )
    return paths_to_purge


def _find_expired_customers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    signups = customers.select(_CUSTOMER, written_date("signup_date"), lit(True))
    purchases = orders.select(_CUSTOMER, order_day(), lit(False))
    return (
        signups.union(purchases)
        .toDF(_CUSTOMER, "day", "is_account")
        .dropna(subset=_CUSTOMER)
        .groupBy(_CUSTOMER)
        .agg((bool_or("is_account") & (F.max("day") < cutoff)).alias("expired"))
        .filter("expired")
        .select(_CUSTOMER)
    )


def _make_nullify_transform(
    erased_df: DataFrame, columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that nulls `columns` in rows matching `erased_df` on `columns[0]`."""

    def nullify(df: DataFrame) -> DataFrame:
        flagged_df = with_membership_flag(df, erased_df, columns[0], "_erased")
        masked_columns = {name: when(~col("_erased"), col(name)) for name in columns}
        return flagged_df.withColumns(masked_columns).drop("_erased")

    return nullify


def _summarize_erasure(table_name: str, df: DataFrame, count_before: int) -> DataFrame:
    totals = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count_before - count("*")).alias("deleted_rows"),
            count_if(named(name).isNull()).alias("null_count"),
            count_distinct(named(name)).alias("distinct_count"),
            zeroifnull(F.sum(length(named(name)))).alias("char_total"),
        )
        for name in df.columns
    ]
    return df.agg(array(*totals).alias("totals")).select(inline("totals"))
