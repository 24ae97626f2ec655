"""Shared streaming utilities: file sources, checkpoints and exactly-once appends.

No job sets a watermark. Orders can arrive weeks late and some are dated decades ahead, so any
watermark would drop valid rows. Job state is stored in partitioned lake tables instead of the
executor state store, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.files import join_path
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import short_lived_scratch
from tillhouse.sources.table import TableMetadata, Table


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream incoming files from `folder` and its subdirectories, using an explicit schema.

    Spark ignores names starting with `_` or `.`, which is useful for in-progress uploads. It tracks
    the name of every processed file, so switch to a new directory after a few million files.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The default maxFileAge would skip files modified more than a week before the newest one.
    return reader.load(
        str(folder), recursiveFileLookup=True, header=True, maxFileAge="36500d"
    )


def start_job(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from the job's checkpoint in the lake.

    `every` is the trigger interval, such as `"1 minute"`. If set, the job runs until stopped;
    otherwise it processes the available data and exits. Spark replays uncommitted batches, so
    `process_batch` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(lake.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", join_path(lake.root, "_checkpoints", job_name))
        .trigger(**trigger)
        .start()
    )


def append_batch_once(
    table: Table, batch_id: int, append_fn: Callable[[TableMetadata], None]
) -> None:
    """Append a batch unless already committed. `append_fn` must commit the given metadata with its rows."""
    query_key = (
        f"stream {table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if table.notes().get(query_key, -1) < batch_id:
        append_fn({query_key: batch_id})
