"""Publish the tables of a lake layer to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators.joins import union_all
from tillhouse.plans.gold import build_gold, open_lake_with_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.files import require_non_blank
from tillhouse.sources.lake import GOLD, SILVER, InputTables, Lake, get_raw_layer
from tillhouse.sources.warehouse import (
    Warehouse,
    open_warehouse,
    create_scratch_warehouse,
)


def publish(
    spark: SparkSession, layer: str, lake_root: str, warehouse: str | Warehouse
) -> dict[str, DataFrame]:
    """Overwrite `<layer>.<table>` in the warehouse for each table, and return the copies."""
    require_non_blank(layer=layer, lake_root=lake_root)
    lake = Lake(spark, lake_root)
    target = open_warehouse(spark, warehouse)
    table_names = lake.table_names(layer)
    if not table_names:
        raise FileNotFoundError(f"layer {layer} of {lake_root} has no tables")

    def publish_table(name: str) -> DataFrame:
        target.replace(f"{layer}.{name}", lake.read(layer, name))
        return target.read(f"{layer}.{name}")

    return dict(zip(table_names, run_concurrently(spark, publish_table, table_names)))


def describe_tables(dataset: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the column names and row count of each table."""
    return union_all(
        df.select(
            lit(dataset).alias("dataset"),
            lit(name.lower()).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )


def publish_layer(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    warehouse: str | Warehouse | None = None,
    layers: Sequence[str] = (GOLD, SILVER),
    run_date: date | None = None,
) -> DataFrame:
    """Build gold, publish the given layers in order, and summarize the published tables."""
    lake = open_lake_with_silver(spark, data_dir, lake_root)
    build_gold(spark, lake.root, run_date)
    target = warehouse or create_scratch_warehouse(spark)
    return union_all(
        [
            describe_tables(layer, publish(spark, layer, lake.root, target))
            for layer in layers
        ]
    )


def warehouse_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | Warehouse | None = None,
    table: str = "payment",
) -> DataFrame:
    """Publish one raw table and read it back from the warehouse by name."""
    target = open_warehouse(spark, warehouse or create_scratch_warehouse(spark))
    qualified_name = f"{get_raw_layer(table)}.{table}"
    target.replace(qualified_name, InputTables(spark, data_dir)[table])
    return target.read(qualified_name)
