"""Tables partitioned by key, so update cost scales with the affected keys, not the table size."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    get,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.joins import union_all, semi_join, anti_join
from tillhouse.operators.screening import split_by_bloom_filter
from tillhouse.session import IDS_PER_PARTITION_CONF, get_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.staging import PendingWrite
from tillhouse.sources.table import (
    PARTITION_COLUMN,
    FormatTable,
    TableMetadata,
    Table,
    partition_value,
    rebalance_for_write,
    list_partition_values,
)

# The task id column added by `TaskPartitioning.number`, and the target row count per task.
TASK_COLUMN, _ROWS_PER_TASK = "_task", 500_000

# Metadata key of the version, which changes on every write. Derived tables record it to detect
# when they are stale.
VERSION_KEY = "stamp"

# Target number of ids per core for scans whose rows are sorted locally, without a shuffle.
_IDS_PER_CORE = 150_000

# A piece is the set of rows in one input file that belong to one table partition. A task writes a
# piece without a shuffle if it holds at least 1 / `_PIECES_PER_SLICE` of a full partition.
_PIECE, _PIECES_PER_SLICE = "_piece", 16
_SCAN_COLUMN = "_scan"


class TaskPartitioning(NamedTuple):
    """An assignment of rows to `size` tasks, each holding part of a single table partition.

    A row's table partition is spread over `width` consecutive tasks, starting at `first`.
    DataFrames that are co-partitioned this way can be joined or grouped on `TASK_COLUMN` plus any
    other columns, and the result written, without another shuffle.
    """

    key: str
    first: Column
    width: Column
    size: int

    def number(self, df: DataFrame) -> DataFrame:
        """Add a task id based on each row's key. Null keys spread over their partition's tasks."""
        row_hash = when(isnull(self.key), F.hash("*")).otherwise(F.hash(self.key))
        return df.withColumn(TASK_COLUMN, self.first + pmod(row_hash, self.width))

    def deal(self, assigned_df: DataFrame) -> DataFrame:
        # Use at least two partitions, since Spark may reshuffle a single partition before a join.
        return assigned_df.repartitionById(max(2, self.size), TASK_COLUMN)

    def align(self, df: DataFrame) -> DataFrame:
        return self.deal(self.number(df))


class PartitionLayout(NamedTuple):
    """Ranges of `ids_per_slice` consecutive ids, assigned round-robin to `slice_count` partitions.

    Ids are sequential and changes cluster on recent ones, so a change batch touches few partitions,
    whereas plain hash bucketing would touch them all. Non-integer ids are hashed.
    """

    key: str
    ids_per_slice: int
    slice_count: int

    @classmethod
    def for_rows(
        cls, spark: SparkSession, key: str, row_count: int | None
    ) -> PartitionLayout:
        """Create a layout with bounded partition size, so the partition count scales with rows."""
        shuffle_partitions = get_shuffle_partitions(spark)
        range_size = int(
            spark.conf.get(IDS_PER_PARTITION_CONF, str(2_500 * shuffle_partitions))
        )
        return cls(
            key,
            range_size,
            (
                shuffle_partitions
                if row_count is None
                else math.ceil(row_count / range_size) or 1
            ),
        )

    def slice_by(self) -> Column:
        range_index = floor(col(self.key).try_cast("bigint") / self.ids_per_slice)
        return pmod(coalesce(range_index, xxhash64(self.key)), lit(self.slice_count))

    def divide(self, df: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
        """Partition rows for writing, with each output file sorted by `order`."""
        if self.slice_count == 1 and not order:
            return df.withColumn(PARTITION_COLUMN, partition_value(lit(0)))
        return rebalance_for_write(df, self.slice_by()).sortWithinPartitions(
            PARTITION_COLUMN, *order
        )

    def divide_export(self, df: DataFrame) -> DataFrame:
        """Partition rows read directly from files for writing, shuffling only unclustered rows.

        If a file holds a large share of a partition, the task that reads those rows also writes
        them. The counts only decide which rows are shuffled, so the files may be in any order.
        """
        file_hash = _source_file_hash(df) if self.slice_count > 1 else None
        if file_hash is None:
            return self.divide(df)
        piece_id = xxhash64(file_hash, self.slice_by())
        pieces_df = df.select(
            piece_id.alias(_PIECE), spark_partition_id().alias("task")
        )
        sizes_df = (
            pieces_df.groupBy(_PIECE, "task").count().groupBy(_PIECE).agg(avg("count"))
        )
        large_pieces = sizes_df.filter(
            sizes_df[1] * _PIECES_PER_SLICE >= self.ids_per_slice
        ).collect()
        if not large_pieces:
            return self.divide(df)
        is_clustered = expr(
            f"{_PIECE} IN ({', '.join(f'{piece}L' for piece, _ in large_pieces)})"
        )
        # Each scan covers only a few files, to limit the data that each task sorts.
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_scans = math.ceil(
            self.slice_count * self.ids_per_slice / (2 * _ROWS_PER_TASK * num_cores)
        )
        tagged_df = df.withColumns(
            {_PIECE: piece_id, _SCAN_COLUMN: pmod(file_hash, lit(num_scans))}
        )
        clustered_df = union_all(
            tagged_df.filter(is_clustered & (col(_SCAN_COLUMN) == n))
            for n in range(num_scans)
        )
        return self.gather(
            clustered_df.drop(_PIECE, _SCAN_COLUMN),
            tagged_df.filter(~is_clustered).drop(_PIECE, _SCAN_COLUMN),
        )

    def gather(
        self, kept: DataFrame, df: DataFrame | None, order: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Like `divide`, but also include `kept`, which is already clustered and not shuffled."""
        partitioned_df = kept.withColumn(
            PARTITION_COLUMN, partition_value(self.slice_by())
        )
        if df is not None:
            partitioned_df = union_all(
                [partitioned_df, rebalance_for_write(df, self.slice_by())]
            )
        return partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *order)

    def tasks(self, keys: DataFrame) -> TaskPartitioning:
        """Allocate tasks to each table partition in proportion to its row count in `keys`."""
        row_counts = dict(keys.groupBy(self.slice_by()).count().collect())
        task_counts = [
            math.ceil(row_counts.get(n, 0) / _ROWS_PER_TASK)
            for n in range(self.slice_count)
        ]
        first_task, num_tasks = (
            get(
                expr(f"array({', '.join(map(str, values))})"),
                self.slice_by().cast("int"),
            )
            for values in (
                accumulate(task_counts, initial=0),
                (count or 1 for count in task_counts),
            )
        )
        return TaskPartitioning(self.key, first_task, num_tasks, sum(task_counts))

    def notes(self, extra_metadata: TableMetadata = None) -> TableMetadata:
        return {
            **(extra_metadata or {}),
            "layout": self._asdict(),
            VERSION_KEY: uuid.uuid4().hex,
        }


class KeyedTable:
    """A table partitioned by `key`. An unpartitioned table is partitioned on its first update.

    A new table uses `layout` if given, or else one table partition per shuffle partition.
    """

    def __init__(
        self,
        table: Table | FormatTable,
        key: str,
        layout: PartitionLayout | None = None,
        order: Sequence[Column | str] = (),
    ):
        self.table = table
        self.key = key
        self._default_layout = layout
        self._order = order

    @cached_property
    def layout(self) -> PartitionLayout:
        stored_layout = self.table.notes().get("layout")
        if stored_layout and stored_layout["key"] != self.key:
            raise ValueError(
                f"{self.table.path} is divided by {stored_layout['key']}, not {self.key}"
            )
        if stored_layout or self._default_layout:
            return (
                PartitionLayout(**stored_layout)
                if stored_layout
                else self._default_layout
            )
        row_count = self.table.read().count() if self.table.exists() else None
        return PartitionLayout.for_rows(self.table.spark, self.key, row_count)

    def slices_for(self, keys: DataFrame) -> list[str] | None:
        """List the partitions that may contain the ids in `keys`. None means the whole table."""
        if self.layout.slice_count == 1 or "layout" not in self.table.notes():
            return None
        return list_partition_values(keys, self.layout.slice_by())

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Read the rows whose id appears in `keys`."""
        return semi_join(self.table.read(self.slices_for(keys)), keys, self.key)

    def candidates_for(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, plus Bloom filter false positives, without a shuffle."""
        return split_by_bloom_filter(
            self.table.read(self.slices_for(keys)), keys.select(self.key)
        ).possible

    def read(self, partitions: list[str] | None) -> DataFrame:
        """Read the partitions from `slices_for`, a few per scan, to limit the data per task."""
        if not partitions:
            return self.table.read(partitions)
        ids_per_scan = _IDS_PER_CORE * self.table.spark.sparkContext.defaultParallelism
        return union_all(
            self.table.scans(
                partitions, max(1, ids_per_scan // self.layout.ids_per_slice)
            )
        )

    def rewriting(
        self,
        partitions: list[str] | None,
        df: DataFrame,
        notes: TableMetadata = None,
        kept: DataFrame | None = None,
    ) -> PendingWrite:
        """Prepare an overwrite of the partitions from `slices_for` with `df` and `kept`.

        `kept` comes from `read`, so it is already partitioned and is written without a shuffle.
        """
        notes = self.layout.notes(notes)
        if kept is None:
            partitioned_df = self.layout.divide(df, self._order)
        elif partitions is None:
            partitioned_df = self.layout.divide(union_all([kept, df]), self._order)
        else:
            partitioned_df = self.layout.gather(kept, df, self._order)
        if partitions is None:
            return self.table.replacement(
                partitioned_df, {**self.table.notes(), **notes}
            )
        return self.table.slice_replacement(partitions, partitioned_df, notes)

    def accepts_divided_rows(self) -> bool:
        return not self.table.exists() or "layout" in self.table.notes()

    def addition(self, df: DataFrame, notes: TableMetadata = None) -> PendingWrite:
        if not self.accepts_divided_rows():
            return self.rewriting(None, union_all([self.table.read(), df]), notes)
        return self.table.addition(
            self.layout.divide(df, self._order), self.layout.notes(notes)
        )

    def append(self, df: DataFrame) -> None:
        self.table.staging.apply([self.addition(df)])

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete all rows whose id is in `keys`, then insert `df`, whose ids must be in `keys`."""
        partitions = self.slices_for(keys)
        if self.table.exists():
            df = union_all([anti_join(self.table.read(partitions), keys, self.key), df])
        self.table.staging.apply([self.rewriting(partitions, df)])


def append_and_recompute(
    log: KeyedTable,
    view: KeyedTable,
    events: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
) -> None:
    """Append events to a log, then recompute the view for the affected ids only.

    `derive` receives the full event history of those ids, so arrival order does not matter. It must
    ignore duplicate events so that replaying a batch is idempotent, even after a crash.
    """
    events = materialize(events)
    log.append(events)
    view.replace_keys(events, derive(log.rows_for(events)))


def _source_file_hash(df: DataFrame) -> Column | None:
    """Return a hash identifying each row's source file, or None if `df` has no file metadata."""
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return xxhash64(file_metadata["file_name"], file_metadata["file_size"])
