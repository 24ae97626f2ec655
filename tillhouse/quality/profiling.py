"""Data profiling of the raw tables: column statistics, duplicate keys and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.readings import number
from tillhouse.functions.text import named, concat_matching_names, has_multiple_values
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.screening import split_by_bloom_filter
from tillhouse.schema import ENTITIES, LOOKUPS
from tillhouse.sources.lake import InputTables, get_export_name
from tillhouse.sources.scratch import materialize

# (child table, child column, parent table). Each foreign key references the parent's first column.
FOREIGN_KEYS = (
    ("order", "customer_id", "customer"),
    ("order", "address_id", "address"),
    ("order", "status", "order_status_lookup"),
    ("order_item", "order_id", "order"),
    ("order_item", "product_id", "product"),
    ("order_item", "status", "order_item_status_lookup"),
    ("payment", "order_id", "order"),
    ("payment", "payment_method_id", "payment_method"),
    ("payment_method", "customer_id", "customer"),
    ("address", "customer_id", "customer"),
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, distinct and numeric counts, maximum length and mode.

    A single scan computes each column's value counts, from which all metrics are derived.
    """
    inputs = InputTables(spark, data_dir)
    unpivoted = union_all(
        _unpivot_columns(get_export_name(name), inputs[name]) for name in ENTITIES
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    value, row_count = col("value"), col("rows")
    mode = F.min(
        when(value.isNotNull(), struct((-row_count).alias("minus_rows"), value))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.sum(when(number(value).isNotNull(), row_count).otherwise(0)).alias(
            "number_count"
        ),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        zeroifnull(-mode["minus_rows"]).alias("top_count"),
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and unreferenced keys for every foreign key in the input tables.

    Child and parent keys are matched in one aggregation instead of one join per foreign key. Each
    table is scanned once, and hot keys are partially aggregated before the shuffle.
    """
    inputs = InputTables(spark, data_dir)
    all_keys = union_all(
        _extract_relationship_keys(name, inputs[name]) for name in (*ENTITIES, *LOOKUPS)
    )
    key_counts = all_keys.groupBy("link", "key").agg(
        count_if(~col("by_parent")).alias("rows"),
        bool_or("by_parent").alias("in_parent"),
    )
    child_count = col("rows")
    has_key = col("key").isNotNull()
    is_orphan = has_key & ~col("in_parent")
    child_table = lit([get_export_name(child) for child, _, _ in FOREIGN_KEYS])[
        col("link")
    ]
    child_column = lit([column for _, column, _ in FOREIGN_KEYS])[col("link")]
    return key_counts.groupBy(
        child_table.alias("child_table"), child_column.alias("child_column")
    ).agg(
        F.sum(child_count).alias("row_count"),
        F.sum(when(~has_key, child_count)).alias("null_rows"),
        F.sum(when(is_orphan, child_count).otherwise(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(has_key & (child_count == 0)).alias("unused_keys"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys and the columns in which their rows differ."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        profile_duplicate_keys(inputs[name]).select(
            lit(get_export_name(name)).alias("table_name"), "*"
        )
        for name in ENTITIES
    )


def profile_duplicate_keys(df: DataFrame) -> DataFrame:
    """Profile each duplicate value of a table's key, which is its first column.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """
    keyed_df = df.withColumnRenamed(df.columns[0], "key_value")
    duplicate_keys = (
        keyed_df.groupBy("key_value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.dropna())
    candidates = split_by_bloom_filter(
        keyed_df, duplicate_keys.select("key_value")
    ).possible
    versions = skew_join(candidates, duplicate_keys, "key_value").distinct()
    differing_cols = concat_matching_names(
        {name: has_multiple_values(named(name)) for name in keyed_df.columns[1:]}
    )
    return versions.groupBy("key_value", "row_count").agg(
        count("*").alias("version_count"), differing_cols.alias("differing_columns")
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count null per column so empty tables appear."""
    unpivoted = df.unpivot(
        [], [named(name) for name in df.columns], "column_name", "value"
    )
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    weighted = union_all([unpivoted.withColumn("rows", lit(1)), placeholders])
    return weighted.withColumn("table_name", lit(table_name))


def _extract_relationship_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Return a table's key values for each foreign key in which it is the child or the parent.

    A parent also emits a null key, so that a foreign key between two empty tables is reported.
    """
    child_keys = [
        (fk_id, df[c], False)
        for fk_id, (child, c, _) in enumerate(FOREIGN_KEYS)
        if child == table_name
    ]
    parent_fk_ids = [
        fk_id
        for fk_id, (_, _, parent) in enumerate(FOREIGN_KEYS)
        if parent == table_name
    ]
    key_structs = [
        struct(
            lit(fk_id).alias("link"),
            key.alias("key"),
            lit(is_parent).alias("by_parent"),
        )
        for fk_id, key, is_parent in [
            *child_keys,
            *[(fk_id, df[0], True) for fk_id in parent_fk_ids],
        ]
    ]
    null_keys = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(parent_fk_ids).cast("array<int>")).alias("link"),
        lit(True).alias("by_parent"),
    )
    return union_all([df.select(inline(array(*key_structs))), null_keys])
