"""Compaction of the small files produced by continuous ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from tillhouse.functions.text import named
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import PARTITION_COLUMN, Table, list_partition_values

TARGET_FILE_BYTES = 128 * 2**20

_LISTING_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {PARTITION_COLUMN} string"


def compact_table(
    spark: SparkSession,
    lake_root: str,
    layer: str,
    table: str,
    first_open_day: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions of a table that have more files than their size requires.

    If `first_open_day` is set, only earlier date partitions are closed and eligible for compaction.
    The data is unchanged, and a second run is a no-op. Returns one row per partition
    (`table_slice`) with its `closed` flag and its `files_before` and `files_after` counts.
    """
    target_table = Lake(spark, lake_root).sliced_table(layer, table)
    if not target_table.slices():
        raise ValueError(f"{target_table.path} is not a divided table")
    day = col(PARTITION_COLUMN).try_cast("date")
    is_closed = (
        coalesce(day < first_open_day, lit(False)) if first_open_day else lit(True)
    )
    before_df = _count_files_per_partition(target_table, "files_before").withColumn(
        "closed", is_closed
    )
    plan_df = before_df.withColumn("wanted", ceil(col("bytes") / target_bytes))
    fragmented_df = plan_df.filter("closed AND files_before > wanted").select(
        PARTITION_COLUMN, "wanted"
    )

    def compact_partitions(df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(*map(named, df.columns)), fragmented_df["wanted"])
        num_tasks = fragmented_df.agg(F.sum("wanted")).first()[0]
        shuffled_df = df.join(fragmented_df, PARTITION_COLUMN).repartition(
            num_tasks, PARTITION_COLUMN, bucket
        )
        return shuffled_df.drop(fragmented_df["wanted"])

    if partitions := list_partition_values(fragmented_df, col(PARTITION_COLUMN)):
        target_table.staging.apply([target_table.edit(compact_partitions, partitions)])
    after_df = _count_files_per_partition(target_table, "files_after")
    return before_df.join(after_df, PARTITION_COLUMN).drop("bytes")


def _count_files_per_partition(table: Table, count_column: str) -> DataFrame:
    """Return the file count and total bytes per partition without reading file contents."""
    reader = table.spark.read.format("binaryFile").schema(_LISTING_SCHEMA)
    aggregations = [count("*").alias(count_column), F.sum("length").alias("bytes")]
    return materialize(
        reader.load(table.path).groupBy(PARTITION_COLUMN).agg(*aggregations)
    )
