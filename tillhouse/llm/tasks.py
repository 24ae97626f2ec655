"""Helpers for running this package's functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import Files, join_path
from tillhouse.sources.scratch import get_application_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20

_applications_with_package: set[str] = set()
_ship_package_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: pa.Schema, **kwargs: object
) -> DataFrame:
    """Apply `func(batches, **kwargs)` to each partition's Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), to_spark_schema(schema))


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def slices(batches: Batches, column: str = "text", limit: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries into slices with about `limit` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
        for start, stop in zip(offsets, offsets[1:]):
            yield batch.slice(start, stop - start)


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*chunk), schema.types)
        ]
        yield pa.record_batch(columns, schema=schema)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors once per application, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _ship_package_lock:
        if app_id in _applications_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(path.relative_to(package_dir.parent)), path.read_bytes()
                )
        folder = get_application_folder(spark)
        zip_name = f"{package_dir.name}-sources.zip"
        files = Files(spark, folder)
        files.create_file(folder, zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualified(join_path(folder, zip_name)))
        _applications_with_package.add(app_id)
