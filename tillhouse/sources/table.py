"""Parquet tables with staged writes, so that a failed write cannot corrupt existing data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.text import named
from tillhouse.session import compression, get_shuffle_partitions
from tillhouse.sources.files import Files, join_path
from tillhouse.sources.staging import StagingArea, PendingWrite

# The partition column of a partitioned table, and the value used for null or empty partition values.
PARTITION_COLUMN = "table_slice"
NULL_PARTITION = "none"

# Extra shuffle partitions keep table partitions from hashing to the same task; Spark coalesces empty ones.
_SPREAD = 4
_METADATA_NAME = "_notes"
_SUCCESS_FILE_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

TableMetadata = Mapping[str, Any] | None


class SchemaMismatchError(ValueError):
    """An incoming column is missing from the table schema or has a different type."""


class Table:
    """A Parquet table at `<root>/<name>`, readable with plain `spark.read.parquet`.

    A table may be partitioned, for example by month, on the `table_slice` column; see
    `rebalance_for_write`. Writer metadata (`notes`) is stored in a hidden file next to the data.

    `replacement`, `slice_replacement` and `addition` return a pending write, so that several tables
    can be committed together. `replace`, `replace_slices` and `append` commit immediately.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = join_path(root, name)
        self.staging = StagingArea(spark, root)
        self._files = self.staging.files

    def exists(self) -> bool:
        partition_dirs = (
            name for name in self._files.folders_in(self.path) if "=" in name
        )
        return any(partition_dirs) or bool(self._files.files_in(self.path))

    def notes(self) -> dict[str, Any]:
        metadata_dir = join_path(self.path, _METADATA_NAME)
        file_names = self._files.files_in(metadata_dir)
        return (
            self._files.read_json(join_path(metadata_dir, file_names[0]))
            if file_names
            else {}
        )

    def slices(self) -> dict[str, str]:
        """Return a mapping from partition value to partition directory."""
        prefix = f"{PARTITION_COLUMN}="
        dir_names = [
            name
            for name in self._files.folders_in(self.path)
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): join_path(self.path, name)
            for name in dir_names
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        return self._read(partitions).drop(PARTITION_COLUMN)

    def scans(
        self, partitions: Collection[str], partitions_per_scan: int
    ) -> list[DataFrame]:
        """Read the partitions in scans of up to `partitions_per_scan`. Always returns at least one."""
        empty_df = self._read([])
        partition_paths = self.slices()
        paths = [
            partition_paths[name]
            for name in sorted(partition_paths.keys() & set(partitions))
        ]
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        dfs = [
            reader.parquet(*paths[i : i + partitions_per_scan])
            for i in range(0, len(paths), partitions_per_scan)
        ]
        return [df.drop(PARTITION_COLUMN) for df in dfs or [empty_df]]

    def replace(
        self, df: DataFrame, notes: TableMetadata = None, *, new_schema: bool = False
    ) -> None:
        self.staging.apply([self.replacement(df, notes, new_schema=new_schema)])

    def replace_slices(
        self, partitions: Collection[str], df: DataFrame, notes: TableMetadata = None
    ) -> None:
        self.staging.apply([self.slice_replacement(partitions, df, notes)])

    def append(self, df: DataFrame, notes: TableMetadata = None) -> None:
        self.staging.apply([self.addition(df, notes)])

    def replacement(
        self, df: DataFrame, notes: TableMetadata = None, *, new_schema: bool = False
    ) -> PendingWrite:
        """Prepare an overwrite of all data and metadata. Incompatible columns require `new_schema`."""
        self.staging.finish(self.name)
        output_df = df if new_schema else self._conformed(df)
        return self._write(output_df, notes, True, lambda staged_path: {"": True})

    def slice_replacement(
        self, partitions: Collection[str], df: DataFrame, notes: TableMetadata = None
    ) -> PendingWrite:
        """Prepare an overwrite of only the given partitions. All rows of `df` must belong to them."""
        df, notes = self._continuing(df, notes)
        partition_dirs = {
            name: path.rpartition("/")[2] for name, path in self.slices().items()
        }
        deletions = {
            partition_dirs[name]: False for name in partitions if name in partition_dirs
        }
        retained_dirs = set(partition_dirs.values()) - deletions.keys()

        def plan_renames(staged_path: str) -> dict[str, bool]:
            written_dirs = self._files.folders_in(staged_path)
            if conflicting_dirs := retained_dirs.intersection(written_dirs):
                raise ValueError(
                    f"rows for {self.path} fall in other slices: {sorted(conflicting_dirs)}"
                )
            return deletions | dict.fromkeys([*written_dirs, _METADATA_NAME], True)

        return self._write(df, notes, not retained_dirs, plan_renames)

    def addition(self, df: DataFrame, notes: TableMetadata = None) -> PendingWrite:
        """Prepare an append that adds new files and merges the metadata in the same commit."""

        def plan_renames(staged_path: str) -> dict[str, bool]:
            prefixes = [
                "",
                *(f"{name}/" for name in self._files.folders_in(staged_path)),
            ]
            new_files = [
                p + name
                for p in prefixes
                for name in self._files.files_in(f"{staged_path}/{p}")
            ]
            return dict.fromkeys([*new_files, _METADATA_NAME], True)

        return self._write(
            *self._continuing(df, notes), not self.exists(), plan_renames
        )

    def edit(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> PendingWrite:
        """Prepare a rewrite with `transform`, which must keep the columns. Partitioning and metadata are preserved."""
        df = transform(self._read(partitions))
        if partitions is None:
            return self.replacement(df, self.notes())
        return self.slice_replacement(partitions, df)

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        if self.staging.unfinished(self.name):
            raise OSError(
                f"{self.path} is being replaced; if that job has stopped, run it again"
            )
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        schema = self._schema()
        partition_paths = self.slices()
        if partition_paths:
            schema.add(PARTITION_COLUMN, StringType())
        paths = (
            [self.path]
            if partitions is None
            else [partition_paths[p] for p in partition_paths.keys() & set(partitions)]
        )
        if not paths:
            return _empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _schema(self) -> StructType:
        schema_json = self.notes().get("schema")
        if schema_json is None:
            return self.spark.read.parquet(self.path).drop(PARTITION_COLUMN).schema
        return StructType.fromJson(schema_json)

    def _continuing(
        self, df: DataFrame, notes: TableMetadata
    ) -> tuple[DataFrame, TableMetadata]:
        self.staging.finish(self.name)
        if self.exists() and bool(self.slices()) != (PARTITION_COLUMN in df.columns):
            raise ValueError(
                f"the rows and {self.path} must both be divided, or neither"
            )
        return self._conformed(df), {**self.notes(), **(notes or {})}

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table's column order, filling missing columns with nulls."""
        if not self.exists():
            return df
        table_schema = self._schema()
        if PARTITION_COLUMN in df.columns:
            table_schema.add(PARTITION_COLUMN, StringType())
        column_types = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in df.dtypes
            if column_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{self.path} has no column {', '.join(mismatches)}"
            )
        if df.columns == table_schema.names:
            return df
        missing_columns = {
            n: lit(None).cast(table_schema[n].dataType)
            for n in column_types
            if n not in df.columns
        }
        return df.withColumns(missing_columns).select(
            [named(name) for name in table_schema.names]
        )

    def _write(
        self,
        df: DataFrame,
        notes: TableMetadata,
        require_data_file: bool,
        plan_renames: Callable[[str], Mapping[str, bool]],
    ) -> PendingWrite:
        schema = df.drop(PARTITION_COLUMN).schema
        is_partitioned = PARTITION_COLUMN in df.columns
        notes = {**(notes or {}), "schema": schema.jsonValue()}

        def stage(staging_dir: str) -> dict[str, bool]:
            staged_path = join_path(staging_dir, self.name)
            _write_parquet(
                df, staged_path, [PARTITION_COLUMN] if is_partitioned else []
            )
            if (
                is_partitioned
                and require_data_file
                and not self._files.folders_in(staged_path)
            ):
                _write_parquet(
                    _empty_dataframe(self.spark, schema),
                    f"{staged_path}/{PARTITION_COLUMN}={NULL_PARTITION}",
                    [],
                )
            self._files.create_json(
                join_path(staged_path, _METADATA_NAME),
                f"{uuid.uuid4().hex}.json",
                notes,
            )
            return {
                f"{self.name}/{path}".rstrip("/"): is_staged
                for path, is_staged in plan_renames(staged_path).items()
            }

        return PendingWrite(stage, notes)


class FormatTable:
    """A table in a format that manages its own transactions and layout, such as Delta Lake.

    Supports only full reads and overwrites, which is all the daily jobs need. Stores no writer metadata.
    """

    def __init__(self, spark: SparkSession, path: str, table_format: str):
        self.spark = spark
        self.path = str(path)
        self._format = table_format

    def exists(self) -> bool:
        return Files(self.spark, self.path).exists(self.path)

    def notes(self) -> dict[str, Any]:
        return {}

    def read(self) -> DataFrame:
        return self.spark.read.format(self._format).load(self.path)

    def replacement(
        self, df: DataFrame, notes: TableMetadata = None, *, new_schema: bool = False
    ) -> PendingWrite:
        def save(_: str) -> dict[str, bool]:
            writer = (
                df.drop(PARTITION_COLUMN).write.format(self._format).mode("overwrite")
            )
            writer.option("overwriteSchema", new_schema).save(self.path)
            return {}

        return PendingWrite(save)


def rebalance_for_write(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add the partition column and rebalance on it, to avoid small files while splitting large partitions."""
    num_partitions = _SPREAD * get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn(PARTITION_COLUMN, partition_value(partition_expr))
    return partitioned_df.hint("rebalance", num_partitions, PARTITION_COLUMN)


def partition_value(partition_expr: Column) -> Column:
    """Return a row's partition value as a string, using `NULL_PARTITION` if it is null or empty."""
    return coalesce(nullif(partition_expr.cast("string"), lit("")), lit(NULL_PARTITION))


def list_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values in `df`. The result scales with partitions, not rows."""
    return [
        value
        for (value,) in df.select(partition_value(partition_expr)).distinct().collect()
    ]


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = df.write.option(_SUCCESS_FILE_CONF, False).partitionBy(*partition_by)
    writer.parquet(path, compression=compression(df.sparkSession))


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
