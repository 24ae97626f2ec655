"""Tests for lake tables, keyed updates and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_df
from tillhouse.session import (
    IDS_PER_PARTITION_CONF,
    TABLE_FORMAT_CONF,
    run_concurrently,
)
from tillhouse.sources import staging
from tillhouse.sources.compaction import compact_table
from tillhouse.sources.files import Files
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.lake import InputTables, Lake
from tillhouse.sources.scratch import materialize, scratch_path, short_lived_scratch
from tillhouse.sources.table import (
    NULL_PARTITION,
    SchemaMismatchError,
    rebalance_for_write,
)

PAIRS = "id string, value string"


@pytest.fixture
def table(spark, lake):
    bronze_table = lake.table("bronze", "thing")
    bronze_table.replace(make_df(spark, [("1", "old")], PAIRS))
    return bronze_table


def simulate_new_application():
    """Reset staging ownership to simulate a new application that wrote none of the existing files."""
    staging._owned_staging_names.clear()


def test_replace_writes_plain_parquet_with_only_new_rows(spark, lake, table):
    rows = [("2", "new"), ("2", "new"), (None, "")]
    table.replace(make_df(spark, rows, PAIRS))
    assert_same_rows(table.read(), rows)
    assert_same_rows(spark.read.parquet(table.path), rows)
    assert_same_rows(spark.read.parquet(lake.root, recursiveFileLookup=True), rows)


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().withColumn("value", upper("value")))
    assert collect_rows(table.read()) == [("1", "OLD")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = when(col("id") == 7, raise_error(lit("boom"))).otherwise("new")
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(8).select(col("id").cast("string"), failing_col.alias("value"))
        )
    assert collect_rows(table.read()) == [("1", "old")]
    assert table.staging.leftovers() == []


@pytest.mark.parametrize("column, value", [("extra", "x"), ("value", 1)])
def test_schema_change_requires_new_schema_flag(table, column, value):
    changed_df = table.read().withColumn(column, lit(value))
    with pytest.raises(SchemaMismatchError, match=column):
        table.replace(changed_df)
    assert collect_rows(table.read()) == [("1", "old")]
    table.replace(changed_df, new_schema=True)
    assert table.read().dtypes == changed_df.dtypes


def test_write_matches_columns_by_name_and_fills_missing_with_null(spark, table):
    table.replace(make_df(spark, [("v",)], "value string"))
    table.append(make_df(spark, [("w", "2")], "value string, id string"))
    assert_same_rows(table.read(), [(None, "v"), ("2", "w")])


def test_replace_deletes_only_files_owned_by_current_application(spark, table):
    table.replace(table.read())
    assert table.staging.leftovers() == []
    simulate_new_application()
    table.append(make_df(spark, [("2", "added")], PAIRS))
    table.replace(make_df(spark, [], PAIRS))
    superseded_df = spark.read.parquet(
        *table.staging.leftovers(), recursiveFileLookup=True
    )
    assert_same_rows(superseded_df, [("1", "old"), ("2", "added")])


@pytest.mark.parametrize("renames_done", [0, 1])
def test_multi_table_commit_is_atomic_when_writer_crashes_during_renames(
    spark, lake, table, monkeypatch, renames_done
):
    new_df = make_df(spark, [("2", "new")], PAIRS)
    original_move = Files.move
    completed_moves = []

    def move_or_crash(*args):
        if len(completed_moves) == renames_done:
            raise KeyboardInterrupt
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "move", move_or_crash)
        lake.apply(
            [lake.table("gold", "other").replacement(new_df), table.replacement(new_df)]
        )
    simulate_new_application()
    with pytest.raises(OSError, match="being replaced"):
        table.read()
    assert collect_rows(lake.sliced_table("bronze", "thing").read()) == [("2", "new")]
    assert collect_rows(lake.read("gold", "other")) == [("2", "new")]


def test_partitions_are_overwritten_independently_and_can_be_emptied(spark, table):
    def make_partitioned_df(*rows):
        return rebalance_for_write(make_df(spark, list(rows), PAIRS), col("value"))

    table.replace(make_partitioned_df(("1", "a"), ("2", "b/c"), ("3", None)))
    assert list(table.slices()) == ["a", "b/c", NULL_PARTITION]
    untouched_files = table.read(["b/c", NULL_PARTITION]).inputFiles()
    table.replace_slices(["a"], make_partitioned_df())
    assert sorted(table.read().inputFiles()) == sorted(untouched_files)
    assert collect_rows(table.read(["a"])) == []
    with pytest.raises(ValueError, match="other slices"):
        table.replace_slices(["a"], make_partitioned_df(("4", "b/c")))
    table.replace_slices(["b/c", NULL_PARTITION], make_partitioned_df())
    assert spark.read.parquet(table.path).count() == 0


def test_compaction_rewrites_only_partitions_before_cutoff_date(spark, lake):
    table = lake.table("bronze", "log")
    days = ["2024-01-01", "2024-01-02", None]
    rows = [(str(row_id), day) for row_id in range(3) for day in days]
    for start in range(0, 9, 3):
        table.append(
            rebalance_for_write(
                make_df(spark, rows[start : start + 3], PAIRS), col("value")
            )
        )
    open_partition_files = sorted(
        table.read(["2024-01-02", NULL_PARTITION]).inputFiles()
    )

    report = compact_table(spark, lake.root, "bronze", "log", date(2024, 1, 2))
    assert_same_rows(
        report, [(days[0], 3, True, 1), (days[1], 3, False, 3), ("none", 3, False, 3)]
    )
    assert_same_rows(table.read(), rows)
    files = sorted(table.read().inputFiles())
    assert (
        files[1:] == open_partition_files
        and len(list(Path(lake.root).rglob("*.parquet"))) == 7
    )
    compact_table(spark, lake.root, "bronze", "log", date(2024, 1, 2))
    assert sorted(table.read().inputFiles()) == files


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    files.create_json(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_json(str(tmp_path), "1.json", "second")
    assert files.read_json(str(tmp_path / "1.json")) == "first"


def test_table_names_lists_only_committed_tables(lake, table):
    layer_dir = Path(lake.root, "bronze")
    (layer_dir / "notes.txt").write_text("not a table")
    for name in ("_hidden", ".hidden", "unfinished/_temporary"):
        (layer_dir / name).mkdir(parents=True)
    assert lake.table_names("bronze") == ["thing"]
    with pytest.raises(FileNotFoundError):
        lake.read("bronze", "unfinished")


def test_non_parquet_format_is_delegated_to_spark(spark, configure, tmp_path):
    configure({TABLE_FORMAT_CONF: "orc"})
    lake = Lake(spark, str(tmp_path))
    for value in ("old", "new"):
        lake.store("gold", "thing", make_df(spark, [("1", value)], PAIRS))
    assert collect_rows(spark.read.orc(str(tmp_path / "gold" / "thing"))) == [
        ("1", "new")
    ]
    with pytest.raises(ValueError, match="Parquet lake"):
        lake.sliced_table("gold", "thing")


def test_keyed_update_rewrites_only_affected_partitions(spark, lake, configure):
    configure({IDS_PER_PARTITION_CONF: 10})
    keyed_table = KeyedTable(lake.table("bronze", "thing"), "id")
    unchanged_rows = [
        ("2", "old"),
        ("01", "old"),
        ("15", "old"),
        (None, "old"),
        ("x", "old"),
    ]
    keyed_table.append(
        make_df(
            spark, [("1", "old"), ("1", "older"), ("3", "old"), *unchanged_rows], PAIRS
        )
    )
    untouched_files = keyed_table.table.read(["1"]).inputFiles()

    configure({IDS_PER_PARTITION_CONF: 2})
    keyed_table = KeyedTable(keyed_table.table, "id")
    keys_df = make_df(spark, [("1",), ("3",)], "id string")
    keyed_table.replace_keys(keys_df, make_df(spark, [("1", "new")], PAIRS))
    assert_same_rows(keyed_table.table.read(), [("1", "new"), *unchanged_rows])
    assert collect_rows(keyed_table.rows_for(keys_df)) == [("1", "new")]
    assert keyed_table.table.read(["1"]).inputFiles() == untouched_files
    with pytest.raises(ValueError, match="divided by id"):
        KeyedTable(keyed_table.table, "value").rows_for(keys_df)


def test_new_lake_copies_input_tables(spark, small_export, lake, tmp_path):
    input_tables = InputTables(spark, small_export)
    input_tables.lake(lake.root, needs=["order"])
    second_lake = InputTables(spark, lake.root).lake(
        str(tmp_path / "second"), needs=["order"]
    )
    assert all(
        second_lake.root in path
        for path in second_lake.read("bronze", "order").inputFiles()
    )
    assert_same_rows(second_lake.read("bronze", "order"), input_tables["order"])


def test_naive_timestamps_are_read_as_utc(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    pq.write_table(
        pa.table({"changed_at": [at(1.001)]}), tmp_path / "order_change.parquet"
    )
    changes_df = InputTables(spark, str(tmp_path))["order_change"]
    assert (changes_df.dtypes, collect_rows(changes_df)) == (
        [("changed_at", "timestamp")],
        [(at(1.001),)],
    )


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (inner_path,) = run_concurrently(
            spark, lambda label: Path(scratch_path(spark, label)), ["rows"]
        )
        outer_df.write.parquet(str(inner_path))
    assert not inner_path.exists()
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
