"""SparkSession setup and the Spark configuration that the library reads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TABLE_FORMAT_CONF = "spark.tillhouse.tableFormat"
HOT_KEY_ROWS_CONF = "spark.tillhouse.crowdedKeyRows"
IDS_PER_PARTITION_CONF = "spark.tillhouse.idsPerSlice"
COMPRESSION_CONF = "spark.tillhouse.compression"

_RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def get_session(
    app_name: str = "tillhouse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings plus `conf`."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    settings = {**_RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which serves as a proxy for data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compression(spark: SparkSession) -> str:
    """Return the Parquet compression codec for lake and warehouse tables."""
    return spark.conf.get(COMPRESSION_CONF, "zstd")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't idle the cluster.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
