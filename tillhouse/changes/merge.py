"""Merge CDC feeds, keeping the latest change per id by source time rather than arrival time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tillhouse.operators.joins import union_all, anti_join
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.screening import (
    split_by_bloom_filter,
    bloom_semi_join,
    bloom_anti_join,
)
from tillhouse.schema import CHANGE_SORT_COLUMNS, DELETE, LINE_COLUMNS, ORDER_COLUMNS
from tillhouse.sources.keyed import VERSION_KEY, KeyedTable
from tillhouse.sources.lake import BRONZE, EXPORTED_AT, InputTables, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.staging import PendingWrite

# Columns of each table that has a change feed. The first column is the merge key.
CDC_TABLE_COLUMNS = {"order": ORDER_COLUMNS, "order_item": LINE_COLUMNS}


@dataclass(frozen=True)
class Delta:
    """The rows a batch removes from and adds to a table, with the corresponding pending writes.

    No table changes until the writes are applied, so all layers can be computed from the same
    state and then committed together. The first write must be the one for the table itself.
    """

    removed: DataFrame
    added: DataFrame
    writes: list[PendingWrite]

    @property
    def stamp(self) -> str:
        """The table's version once the writes are committed."""
        return self.writes[0].notes[VERSION_KEY]


@dataclass(frozen=True)
class PreparedMerge(Delta):
    """The delta of a bronze table, with the `ids` whose rows are upserted or deleted."""

    ids: DataFrame


def get_latest_changes(changes: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Return the latest change for each key."""
    newest_first = [desc(name) for name in (*CHANGE_SORT_COLUMNS, *tiebreakers)]
    return top_n_per_group(changes, [key], newest_first, 1).drop("place")


def apply_changes(df: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Apply a change feed to `df`. Rows with unchanged or null ids are kept, including duplicates."""
    key = CDC_TABLE_COLUMNS[table][0]
    return anti_join(df, changes, key).unionByName(
        _get_upsert_rows(get_latest_changes(changes, key), table)
    )


def merge_changes(lake: Lake, table: str, changes: DataFrame) -> None:
    """Merge a batch of changes into a bronze table, rewriting only the affected partitions."""
    lake.apply(prepare_merge(lake, table, changes).writes)


def prepare_merge(lake: Lake, table: str, changes: DataFrame) -> PreparedMerge:
    """Compute the merge of a batch of changes into a bronze table, without committing it.

    The state layer tracks when each id last changed, and only newer changes are applied. As a
    result, a late-arriving change never overwrites a newer one, and redelivery is idempotent.
    Changes that predate the table's export are already reflected in it and are also ignored.
    """
    bronze_table = lake.keyed_input(table)
    key = bronze_table.key
    exported_at = bronze_table.table.notes().get(EXPORTED_AT)
    change_log = KeyedTable(lake.change_log(table), key, bronze_table.layout)
    if exported_at:
        changes = changes.filter(
            col("changed_at") >= lit(exported_at).cast("timestamp")
        )

    log_partitions = change_log.slices_for(changes)
    log_columns = [key, *CHANGE_SORT_COLUMNS]
    applied_changes = (
        change_log.table.read(log_partitions)
        if change_log.table.exists()
        else changes[log_columns].limit(0)
    )
    all_changes = union_all([changes, applied_changes.withColumn("applied", lit(True))])
    new_changes = materialize(
        get_latest_changes(all_changes, key, "applied").filter("applied IS NULL")
    )

    partitions = bronze_table.slices_for(new_changes)
    upserts_df = _get_upsert_rows(new_changes, table)
    existing_df = (
        bronze_table.read(partitions)
        if bronze_table.table.exists()
        else upserts_df.limit(0)
    )
    candidate_df, unaffected_df = split_by_bloom_filter(
        existing_df, new_changes.select(key)
    )
    merged_df = union_all([anti_join(candidate_df, new_changes, key), upserts_df])
    writes = [
        bronze_table.rewriting(partitions, merged_df, kept=unaffected_df),
        change_log.rewriting(
            log_partitions,
            bloom_anti_join(applied_changes, new_changes, key).union(
                new_changes[log_columns]
            ),
        ),
    ]
    return PreparedMerge(
        bloom_semi_join(existing_df, new_changes, key),
        upserts_df,
        writes,
        new_changes.select(key),
    )


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into `num_batches` consecutive, equal-length intervals of `received_at`."""
    arrival_micros = unix_micros("received_at")
    first, last = changes.agg(
        zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    ).first()
    boundaries = [
        timestamp_micros(lit(first + (last + 1 - first) * index // num_batches))
        for index in range(num_batches + 1)
    ]
    return [
        changes.filter((col("received_at") >= start) & (col("received_at") < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def order_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the order feed into the bronze orders in batches, and return the updated table."""
    inputs = InputTables(spark, data_dir)
    lake = inputs.lake(lake_root, needs=["order"])
    for batch in split_by_arrival_time(inputs["order_change"], batches):
        merge_changes(lake, "order", batch)
    return lake.read(BRONZE, "order")


def _get_upsert_rows(latest_changes: DataFrame, table: str) -> DataFrame:
    return latest_changes.filter(col("op") != DELETE).select(*CDC_TABLE_COLUMNS[table])
