"""Access to the layered tables of the data lake and to the raw inputs that reports read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.readings import instant
from tillhouse.functions.text import named
from tillhouse.schema import ENTITIES, LOOKUPS
from tillhouse.session import TABLE_FORMAT_CONF, run_concurrently
from tillhouse.sources.files import Files, join_path, require_non_blank
from tillhouse.sources.keyed import VERSION_KEY, KeyedTable, PartitionLayout
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.staging import StagingArea, PendingWrite
from tillhouse.sources.table import FormatTable, Table

SETUP = "setup"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
STATE, AUDIT = "state", "audit"

# Metadata keys for a bronze table's export time and a derived table's source table versions.
EXPORTED_AT, SOURCES = "exported_at", "sources"

# Partition key of each bronze table that is looked up when processing change batches.
_TABLE_KEYS = {
    "order": "order_id",
    "order_item": "order_item_id",
    "product": "product_id",
}

TableName = tuple[str, str]


class Lake:
    """A data lake with tables stored at `<root>/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, lake_root: str):
        require_non_blank(lake_root=lake_root)
        self.spark = spark
        self.root = str(lake_root)
        self.staging = StagingArea(spark, self.root)
        self._format = spark.conf.get(TABLE_FORMAT_CONF, "parquet")

    def table(self, layer: str, name: str) -> Table | FormatTable:
        if self._format == "parquet":
            return Table(self.spark, self.root, f"{layer}/{name}")
        return FormatTable(self.spark, join_path(self.root, layer, name), self._format)

    def sliced_table(self, layer: str, name: str) -> Table:
        """Open a table for the job that updates it, first completing any interrupted commit."""
        table = self.table(layer, name)
        if not isinstance(table, Table):
            raise ValueError(
                f"incremental jobs need a Parquet lake, not {self._format}"
            )
        self.staging.finish(table.name)
        return table

    def keyed_input(self, name: str) -> KeyedTable:
        """Open the bronze order, order item or product table for reads and updates by key."""
        return KeyedTable(self.sliced_table(BRONZE, name), _TABLE_KEYS[name])

    def change_log(self, name: str) -> Table:
        """Open the state table that tracks the latest merged change for each id of a table."""
        return self.sliced_table(STATE, f"{name}_merged_change")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def stamp(self, layer: str, name: str) -> str | None:
        return self.table(layer, name).notes().get(VERSION_KEY)

    def in_step(
        self, derived: Iterable[TableName], sources: Iterable[TableName]
    ) -> bool:
        """Return whether all `derived` tables are up to date with `sources`. For update jobs."""
        current_versions = [
            self.sliced_table(*source).notes().get(VERSION_KEY) for source in sources
        ]
        recorded_versions = [
            self.sliced_table(*table).notes().get(SOURCES) for table in derived
        ]
        return all(current_versions) and all(
            versions == current_versions for versions in recorded_versions
        )

    def apply(self, writes: Sequence[PendingWrite]) -> None:
        """Commit writes to several tables together."""
        self.staging.apply(writes)

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored data."""
        table = self.table(layer, name)
        self.apply([table.replacement(df)])
        return table.read()

    def load(
        self,
        name: str,
        df: DataFrame,
        row_count: int,
        exported_at: datetime | None = None,
    ) -> DataFrame:
        """Overwrite a setup or bronze table with an export of about `row_count` rows and return it.

        If `exported_at` is set (UTC if naive), merges ignore all earlier changes and accept all
        later ones again. Otherwise the export is assumed to include every change merged so far.
        """
        table = self.table(get_raw_layer(name), name)
        metadata = {}
        writes = []
        if isinstance(table, Table) and _TABLE_KEYS.get(name) in df.columns:
            layout = PartitionLayout.for_rows(self.spark, _TABLE_KEYS[name], row_count)
            df = layout.divide_export(df)
            metadata = layout.notes()
            if exported_at:
                metadata[EXPORTED_AT] = str(
                    exported_at.replace(tzinfo=exported_at.tzinfo or UTC)
                )
                if (change_log := self.change_log(name)).exists():
                    writes.append(change_log.replacement(change_log.read([])))
        self.apply([table.replacement(df, metadata, new_schema=True), *writes])
        return table.read()

    def inputs(self, **overrides: DataFrame) -> InputTables:
        """Open the stored setup and bronze tables."""
        input_tables = InputTables(self.spark, self.root, **overrides)
        if not input_tables.is_lake:
            raise FileNotFoundError(f"{self.root} has no bronze layer")
        return input_tables

    def table_names(self, layer: str) -> list[str]:
        """List a layer's tables, skipping plain files, hidden entries and incomplete tables."""
        names = Files(self.spark, self.root).folders_in(join_path(self.root, layer))
        return [name for name in names if self.table(layer, name).exists()]


class InputTables:
    """The raw tables in a directory, accessed by name: `inputs["order"]`.

    The directory is either a lake root or an export with one Parquet file or directory per table.
    In an export, entities are named `raw_<name>.parquet`, and lookups and feeds `<name>.parquet`.
    Tables passed as `overrides` take precedence over those in the directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        require_non_blank(data_dir=data_dir)
        self.spark = spark
        self.folder = str(data_dir)
        self._given = overrides
        self.is_lake = Files(spark, self.folder).exists(join_path(self.folder, BRONZE))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self.is_lake:
            return Lake(self.spark, self.folder).read(get_raw_layer(name), name)
        return read_parquet(self.spark, self._export_path(name))

    def lake(
        self,
        lake_root: str | None,
        needs: Iterable[str] = (),
        exported_at: datetime | None = None,
    ) -> Lake:
        """Open the output lake for a job that reads these inputs.

        Without `lake_root`, this is the input lake itself or, for an export, a scratch lake. Unless
        it is the input lake, the input tables listed in `needs` are loaded into it first.
        """
        if self.is_lake and lake_root in (None, self.folder):
            return Lake(self.spark, self.folder)
        lake = Lake(self.spark, lake_root or scratch_path(self.spark, "lake"))

        def load_table(name: str) -> None:
            df = self[name]
            lake.load(name, df, df.count() if name in _TABLE_KEYS else 0, exported_at)

        run_concurrently(self.spark, load_table, needs)
        return lake

    def _export_path(self, name: str) -> str:
        return join_path(self.folder, f"{get_export_name(name)}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read external Parquet files, interpreting timestamps without a time zone as UTC."""
    df = spark.read.parquet(path)
    for name, dtype in df.dtypes:
        if dtype == "timestamp_ntz":
            df = df.withColumn(name, instant(named(name).cast("string")))
    return df


def get_raw_layer(name: str) -> str:
    """Return the layer in which an input table is stored."""
    return SETUP if name in LOOKUPS else BRONZE


def get_export_name(name: str) -> str:
    """Return the name of an input table in an export."""
    return f"raw_{name}" if name in ENTITIES else name
