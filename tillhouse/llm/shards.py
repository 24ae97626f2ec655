"""Read and write custom-format shard files on shared storage from Spark tasks.

Files are written atomically under deterministic names, so a retried task writes to the same paths.
Spark then commits a manifest alongside the files, which marks the folder as complete. Tasks access
storage through pyarrow, so it can be a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Files, join_path

_MANIFEST_DIR = "manifest"


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, raising if it already exists."""
    if Files(spark, folder).exists(folder):
        raise FileExistsError(f"{folder} exists already")
    return get_qualified_uri(spark, folder)


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    return Files(spark, folder).qualified(folder)


def commit_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Write the folder's file manifest and return the stored copy."""
    manifest_df.write.parquet(join_path(folder, _MANIFEST_DIR))
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, _MANIFEST_DIR))


def task_file_names(suffix: str) -> Iterator[str]:
    partition_id = TaskContext.get().partitionId()
    return (f"part-{partition_id:06}-{file_index:04}{suffix}" for file_index in count())


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = posixpath.join(path, f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1) if not uri.startswith("/") else ("file", uri)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
