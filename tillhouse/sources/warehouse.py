"""Warehouse backends for tables addressed as `<dataset>.<table>`."""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import quoted
from tillhouse.sources.files import Files, join_path, require_non_blank
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.table import Table


class Warehouse(Protocol):
    def read(self, name: str) -> DataFrame:
        """Read a table by name, raising an error if it does not exist."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Create a table, or overwrite its schema and data."""


class CatalogWarehouse:
    """Parquet tables at persistent paths, registered in Spark's session catalog.

    Tables are stored at `<folder>/<prefix><dataset>/<table>`, where `folder` defaults to `published`
    under `spark.sql.warehouse.dir`. Later jobs can therefore find a table even with an in-memory
    catalog: reading it registers it in that job's catalog as `<prefix><dataset>.<table>`.
    """

    def __init__(
        self, spark: SparkSession, prefix: str = "", folder: str | None = None
    ):
        self._spark = spark
        self._prefix = prefix
        self._folder = folder or join_path(
            spark.conf.get("spark.sql.warehouse.dir"), "published"
        )
        self.target = f"catalog:{prefix}@{self._folder}"

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self._enter(self._table(*_split_table_name(name))))

    def replace(self, name: str, df: DataFrame) -> None:
        table = self._table(*_split_table_name(name))
        table.replace(df, new_schema=True)
        self._enter(table)

    def table_names(self, dataset: str) -> list[str]:
        dataset_dir = join_path(self._folder, (self._prefix + dataset).lower())
        names = Files(self._spark, dataset_dir).folders_in(dataset_dir)
        return [name for name in names if self._table(dataset, name).exists()]

    def _table(self, dataset: str, table: str) -> Table:
        return Table(
            self._spark, self._folder, f"{self._prefix}{dataset}/{table}".lower()
        )

    def _enter(self, table: Table) -> str:
        """Register or refresh the table in the catalog and return its identifier."""
        catalog = self._spark.catalog
        schema = table.read().schema
        database, name = map(quoted, table.name.split("/"))
        identifier = f"{database}.{name}"
        path = table.staging.files.qualified(table.path)
        if catalog.tableExists(identifier):
            if catalog.getTable(identifier).description != path:
                raise FileExistsError(f"the catalog has another table {identifier}")
            if self._spark.table(identifier).schema == schema:
                catalog.refreshTable(identifier)
                return identifier
            # The table is external, so dropping it does not delete the data files.
            self._spark.sql(f"DROP TABLE {identifier}")
        database_location = (
            path.rpartition("/")[0].replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'"
        )
        catalog.createTable(identifier, path, "parquet", schema, description=path)
        return identifier


class PluginWarehouse:
    """Tables in a catalog plugin such as Iceberg, which manages storage and overwrites itself."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._prefix = prefix

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self._identifier(*_split_table_name(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        dataset, table = _split_table_name(name)
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._identifier(dataset)}")
        df.writeTo(self._identifier(dataset, table)).createOrReplace()

    def _identifier(self, dataset: str, *table: str) -> str:
        return ".".join(map(quoted, [*(self._prefix + dataset).split("."), *table]))


class BigQueryWarehouse:
    """Tables in a BigQuery project, loaded through a staging bucket by the Spark connector."""

    def __init__(self, spark: SparkSession, project: str, staging_bucket: str):
        require_non_blank(project=project, staging_bucket=staging_bucket)
        self._spark = spark
        self._project = project
        self._staging_bucket = staging_bucket

    def read(self, name: str) -> DataFrame:
        return self._spark.read.format("bigquery").load(self._identifier(name))

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.write.format("bigquery").mode("overwrite")
        writer.option("temporaryGcsBucket", self._staging_bucket).save(
            self._identifier(name)
        )

    def _identifier(self, name: str) -> str:
        return ".".join([self._project, *_split_table_name(name)])


def open_warehouse(spark: SparkSession, target: str | Warehouse) -> Warehouse:
    """Open `catalog[:<prefix>[@<folder>]]` or `bigquery:<project>/<staging bucket>`.

    A prefix containing a dot, such as `main.`, selects a catalog plugin.
    """
    require_non_blank(warehouse=target)
    if not isinstance(target, str):
        return target
    backend, _, location = target.partition(":")
    if backend == "catalog":
        prefix, _, folder = location.partition("@")
        if "." in prefix:
            return PluginWarehouse(spark, prefix)
        return CatalogWarehouse(spark, prefix, folder)
    if backend == "bigquery":
        project, _, bucket = location.partition("/")
        return BigQueryWarehouse(spark, project, bucket)
    raise ValueError(f"unknown warehouse: {target}")


def create_scratch_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Return an empty warehouse for a dry run, isolated from all existing tables."""
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    return CatalogWarehouse(spark, prefix, scratch_path(spark, "warehouse"))


def _split_table_name(name: str) -> tuple[str, str]:
    dataset, _, table = name.partition(".")
    if not dataset or not table:
        raise ValueError(f"expected <dataset>.<table>, got {name!r}")
    return dataset, table
