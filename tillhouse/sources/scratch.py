"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Files, join_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access until the application exits."""
    scratch_dir = _scoped_folder.get() or get_application_folder(spark)
    return join_path(scratch_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's scratch data when it exits. Required for long-running jobs."""
    root = _get_shared_root(spark)
    with Files(spark, root).temporary_folder(root, "tillhouse") as scratch_dir:
        token = _scoped_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it
    also gives downstream plans column pruning and accurate size statistics for join selection.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Files(spark, root).create_transient_folder(
            root, "tillhouse"
        )
    return _application_folders[cache_key]


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return tempfile.gettempdir()
