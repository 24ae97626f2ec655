"""Sales mart: a star schema of order lines with surrogate keys that are stable across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, month, weekofyear, year

from tillhouse.functions.readings import cents, number
from tillhouse.operators.joins import skew_join, union_all, anti_join
from tillhouse.operators.ordered import with_exclusive_cumsum
from tillhouse.orders import parse_orders
from tillhouse.schema import ORDER_CANCELED
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import STATE, InputTables, Lake
from tillhouse.sources.scratch import materialize

MART = "mart"
FACT_TABLE = "fact_order_line"
DIMENSIONS = ("product", "customer", "date")

# Surrogate key of the unknown member, used for null or unmatched ids. Its attributes are null.
UNKNOWN_KEY = 0


def sales_mart_build(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the star schema and return the fact table joined to its three dimensions."""
    inputs = InputTables(spark, data_dir)
    lake = inputs.lake(lake_root)
    build_mart(inputs, lake)
    facts = lake.read(MART, FACT_TABLE)
    # Join customers first: an order's lines are stored together and compress well that way.
    for name in ("customer", "product", "date"):
        facts = skew_join(facts, lake.read(MART, f"dim_{name}"), f"{name}_key")
    return facts.select(
        *("order_item_id", "order_id", "product_key", "customer_key", "date_key"),
        *("product_id", "product_name", "customer_id", "customer_name", "order_day"),
        *("currency", "canceled", "quantity", "unit_price_cents"),
    )


def build_mart(inputs: InputTables, lake: Lake) -> None:
    """Overwrite the fact table (one row per distinct order line) together with its dimensions."""
    orders = materialize(
        parse_orders(inputs["order"].dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("customer_id", "currency", "order_day")
            ],
            bool_or(col("status_code").eqNullSafe(ORDER_CANCELED)).alias("canceled"),
        )
    )
    products, customers = run_concurrently(
        lake.spark,
        lambda name: _build_dimension(lake, name, inputs[name]),
        ["product", "customer"],
    )
    keyed_orders = skew_join(
        orders, customers.drop("customer_name"), "customer_id", "left"
    )
    # Join orders last so that their columns are not shuffled by the product join.
    lines = inputs["order_item"].distinct()
    lines = skew_join(lines, products.drop("product_name"), "product_id", "left")
    facts = skew_join(lines, keyed_orders, "order_id", "left").select(
        "order_item_id",
        "order_id",
        "product_key",
        "customer_key",
        _date_key(),
        "currency",
        "canceled",
        number("quantity").alias("quantity"),
        cents("unit_price").alias("unit_price_cents"),
    )

    day = col("order_day")
    dates = orders.select(_date_key(), day).dropna().distinct()
    date_parts = {"year": year(day), "month": month(day), "iso_week": weekofyear(day)}
    tables = {
        FACT_TABLE: facts.fillna(UNKNOWN_KEY, [f"{name}_key" for name in DIMENSIONS])
    }
    for name, dim_df in zip(
        DIMENSIONS, (products, customers, dates.withColumns(date_parts))
    ):
        unknown_member = lake.spark.sql(f"SELECT {UNKNOWN_KEY} AS {name}_key")
        tables[f"dim_{name}"] = union_all([unknown_member, dim_df])
    lake.apply([lake.table(MART, name).replacement(df) for name, df in tables.items()])


def _build_dimension(lake: Lake, entity: str, df: DataFrame) -> DataFrame:
    """Return one row per id with its minimum name and surrogate key.

    Keys are persisted in an append-only mapping table, so they are never reused.
    """
    id_col = f"{entity}_id"
    name_col = f"{entity}_name"
    key_col = f"{entity}_key"
    dim_df = materialize(
        df.dropna(subset=id_col).groupBy(id_col).agg(F.min(name_col).alias(name_col))
    )
    key_map = lake.sliced_table(STATE, f"mart_{key_col}")
    new_ids = dim_df.select(id_col)
    max_key = UNKNOWN_KEY
    if key_map.exists():
        new_ids = anti_join(new_ids, key_map.read(), id_col)
        max_key = key_map.read().agg(F.max(key_col)).first()[0] or UNKNOWN_KEY
    indexed_ids = with_exclusive_cumsum(new_ids, [], [id_col], lit(1), key_col)
    key_map.append(indexed_ids.withColumn(key_col, col(key_col) + max_key + 1))
    return dim_df.join(key_map.read(), id_col)


def _date_key() -> Column:
    day = col("order_day")
    return (year(day) * 10_000 + month(day) * 100 + F.day(day)).alias("date_key")
