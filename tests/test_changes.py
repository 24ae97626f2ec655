"""Change feed (CDC) tests on synthetic orders: late-arriving changes, replays and crash recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    at,
    make_change,
    make_df,
    make_order_line,
    order,
    write_export,
    write_rows,
)
from tillhouse.changes.backfill import backfill_months, order_month
from tillhouse.changes.erasure import ERASED_CUSTOMERS, erase_customers
from tillhouse.changes.history import ORDER_HISTORY, update_history, initialize_history
from tillhouse.changes.incremental import (
    RESTATED_DAYS,
    RESTATED_PRODUCTS,
    apply_change_feeds,
)
from tillhouse.changes.merge import split_by_arrival_time, merge_changes
from tillhouse.changes.restatement import restate_daily_reports
from tillhouse.changes.snapshots import diff_snapshots
from tillhouse.plans import gold
from tillhouse.plans.silver import (
    SILVER_INPUTS,
    SILVER_LINES,
    build_silver,
    silver_lines,
)
from tillhouse.session import IDS_PER_PARTITION_CONF
from tillhouse.sources import staging
from tillhouse.sources.files import Files
from tillhouse.sources.lake import InputTables
from tillhouse.sources.table import Table, rebalance_for_write
from tillhouse.streaming.jobs import start_stream

RUN_DATE = date(2024, 1, 15)


@pytest.fixture(autouse=True)
def short_slices(configure):
    configure({IDS_PER_PARTITION_CONF: 10})


@pytest.fixture
def feed(spark):
    return lambda *changes: make_df(spark, list(changes), "order_change")


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(spark, lake, feed):
    unchanged_rows = [order(None), order("01"), order("01")]
    lake.store(
        "bronze",
        "order",
        make_df(spark, [order("1"), order("1"), order("2"), *unchanged_rows], "order"),
    )
    newer_batch = feed(
        make_change(5, "U", at(2), order("1", amount="new")),
        make_change(6, "D", at(2), order("2")),
    )
    older_batch = feed(
        make_change(4, "U", at(2), order("1", amount="old")),
        make_change(9, "I", at(1), order("2")),
    )
    for batch in (newer_batch, older_batch, newer_batch):
        merge_changes(lake, "order", batch)
        assert_same_rows(
            lake.read("bronze", "order"), [order("1", amount="new"), *unchanged_rows]
        )


def test_replay_completes_interrupted_merge(spark, lake, feed, monkeypatch):
    lake.store("bronze", "order", make_df(spark, [order("1")], "order"))
    batch = feed(make_change(1, "U", at(), order("1", status="2")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Files, "move", lambda *_: 1 / 0)
        merge_changes(lake, "order", batch)
    merge_changes(lake, "order", batch)
    assert collect_rows(lake.read("bronze", "order")) == [order("1", status="2")]


def test_split_by_arrival_time_returns_each_change_once_in_order(feed):
    changes = feed(
        *[
            make_change(n, "U", at(hours), order("1"))
            for n, hours in enumerate([0, 0, 5, 9])
        ]
    )
    batches = [
        sorted(row.change_id for row in batch.collect())
        for batch in split_by_arrival_time(changes, 3)
    ]
    assert batches == [[0, 1], [2], [3]]


def test_late_change_corrects_stored_history(spark, lake, feed):
    initialize_history(
        lake, make_df(spark, [order("1", "1"), order("1", None)], "order")
    )
    first_batch = feed(
        make_change(2, "U", at(2), order("1", "1")),
        make_change(3, "D", at(3), order("1")),
    )
    update_history(lake, first_batch)
    assert collect_rows(lake.read("silver", ORDER_HISTORY)) == [
        ("1", 1, "1", "10", None, at(3))
    ]
    update_history(
        lake, feed(make_change(1, "U", at(1), order("1", "2"))).union(first_batch)
    )
    assert_same_rows(
        lake.read("silver", ORDER_HISTORY),
        [
            ("1", 1, "1", "10", None, at(1)),
            ("1", 2, "2", "10", at(1), at(2)),
            ("1", 3, "1", "10", at(2), at(3)),
        ],
    )


def test_change_feeds_update_all_layers_and_replay_is_idempotent(spark, tmp_path, feed):
    export_dir = write_export(
        tmp_path,
        order=[
            order("1", when="2023-12-01"),
            order("2", when="2023-12-02"),
            order("50"),
        ],
        order_item=[
            make_order_line("1"),
            make_order_line(None),
            make_order_line("2", "2"),
            make_order_line("3", "30"),
            make_order_line("4"),
            make_order_line("55", "50"),
        ],
    )
    lake = gold.open_lake_with_silver(spark, export_dir, None)
    order_changes = feed(
        make_change(1, "U", at(), order("1", amount="7", when="2023-12-05")),
        make_change(2, "D", at(), order("2")),
        make_change(3, "I", at(), order("30", when="junk")),
    )
    line_change_rows = [
        make_change(1, "D", at(), make_order_line("4")),
        make_change(2, "U", at(), make_order_line("1", "50", quantity="9")),
    ]
    line_changes = make_df(spark, line_change_rows, "order_item_change")

    restatements = apply_change_feeds(lake, order_changes, line_changes, RUN_DATE)
    assert_same_rows(
        restatements[RESTATED_PRODUCTS],
        [
            (gold.PRODUCT_WEEKLY, "p", None, 48, "removed", 4.0, None),
            (gold.PRODUCT_WEEKLY, "p", None, 49, "changed", 1.0, 11.0),
            (gold.PRODUCT_WEEKLY, "p", None, None, "added", None, 1.0),
            (gold.TOP_PRODUCTS, "p", None, None, "changed", 5.0, 11.0),
        ],
    )
    assert_same_rows(
        restatements[RESTATED_DAYS],
        [
            ("2023-12-01", 1, 0, 1000, 0),
            ("2023-12-02", 1, 0, 1000, 0),
            ("2023-12-05", 1, 2, 1000, 1700),
            (None, 0, 1, 0, 1000),
        ],
    )
    replay_restatements = apply_change_feeds(
        lake, order_changes, line_changes, RUN_DATE
    )
    assert [collect_rows(df) for df in replay_restatements.values()] == [[], []]
    assert lake.read("audit", RESTATED_DAYS).count() == 4

    bronze = InputTables(spark, lake.root)
    assert bronze["order_item"].count() == 5
    assert_same_rows(
        lake.read("silver", SILVER_LINES), silver_lines(bronze["order_item"], bronze)
    )
    assert_same_rows(
        lake.read("gold", gold.ORDERS_BY_DATE), [("2023-12-05", 2), (None, 1)]
    )
    assert_same_rows(
        lake.read("gold", gold.TOTAL_BY_DATE), [("2023-12-05", 17.0), (None, 10.0)]
    )
    assert_gold_matches_full_rebuild(lake)


def assert_gold_matches_full_rebuild(lake):
    restated_rows = {
        name: collect_rows(lake.read("gold", name)) for name in gold.REPORTS
    }
    for name, rebuilt_df in gold.build_gold(lake.spark, lake.root, RUN_DATE).items():
        assert_same_rows(restated_rows[name], rebuilt_df)


def build_lake_with_daily_run(spark, folder, **tables):
    input_tables = InputTables(spark, write_export(folder / "export", **tables))
    lake = input_tables.lake(str(folder / "lake"), SILVER_INPUTS)
    build_silver(spark, lake.root)
    gold.build_gold(spark, lake.root, RUN_DATE)
    return lake


def test_order_update_preserves_streamed_lines(spark, tmp_path, feed):
    lake = build_lake_with_daily_run(
        spark, tmp_path, order=[order("1")], order_item=[make_order_line("1")]
    )
    write_rows(
        tmp_path / "new" / "1.parquet",
        [make_order_line("2", product="q")],
        "order_item",
    )
    start_stream(
        spark, "silver-lines", [str(tmp_path / "new")], lake.root
    ).awaitTermination()
    assert gold.are_product_reports_current(lake)

    empty_line_changes = make_df(spark, [], "order_item_change")
    apply_change_feeds(
        lake,
        feed(make_change(1, "U", at(), order("1", "3"))),
        empty_line_changes,
        RUN_DATE,
    )
    lines_df = lake.read("silver", SILVER_LINES).select("order_item_id", "order_status")
    assert_same_rows(lines_df, [("1", "Done"), ("2", "Done")])
    assert_gold_matches_full_rebuild(lake)


@pytest.mark.parametrize("exported_at", [None, at(5)])
def test_redelivered_batch_does_not_overwrite_newer_export(
    spark, lake, feed, exported_at
):
    lake.load("order", make_df(spark, [order("1")], "order"), 1)
    batch = feed(make_change(1, "U", at(1), order("1", amount="merged")))
    merge_changes(lake, "order", batch)
    lake.load(
        "order",
        make_df(spark, [order("1", amount="exported")], "order"),
        1,
        exported_at,
    )
    merge_changes(lake, "order", batch)
    assert collect_rows(lake.read("bronze", "order")) == [order("1", amount="exported")]


def test_changes_at_or_after_export_time_are_reapplied(spark, lake, feed):
    before_export = make_change(1, "I", at(4), order("1"))
    at_export = make_change(2, "I", at(5), order("2"))
    for _ in range(2):
        lake.load("order", make_df(spark, [], "order"), 0, exported_at=at(5))
        merge_changes(lake, "order", feed(before_export, at_export))
        assert collect_rows(lake.read("bronze", "order")) == [order("2")]


def test_incremental_update_io_is_independent_of_lake_size(
    spark, tmp_path, feed, monkeypatch
):
    def count_rows(paths):
        return sum(
            pq.read_metadata(str(path).removeprefix("file:")).num_rows for path in paths
        )

    def measure_io(num_orders):
        ids = [str(i) for i in range(num_orders)]
        tables = {
            "order": [order(n) for n in ids],
            "order_item": [make_order_line(n, n, "7") for n in ids],
        }
        products = [(n, "Thing", None, None) for n in ids]
        lake = build_lake_with_daily_run(
            spark, tmp_path / str(num_orders), product=products, **tables
        )
        files_before = set(Path(lake.root).rglob("*.parquet"))
        original_read = Table.read
        rows_read = []

        def spy_read(*args):
            df = original_read(*args)
            rows_read.append(count_rows(df.inputFiles()))
            return df

        line_changes = make_df(
            spark,
            [make_change(1, "D", at(), make_order_line("3"))],
            "order_item_change",
        )
        with monkeypatch.context() as patch:
            patch.setattr(Table, "read", spy_read)
            apply_change_feeds(
                lake,
                feed(make_change(1, "U", at(), order("7", "2"))),
                line_changes,
                RUN_DATE,
            )
        assert collect_rows(lake.read("gold", gold.TOP_PRODUCTS)) == [
            ("7", "Thing", num_orders - 2)
        ]
        return sum(rows_read), count_rows(
            set(Path(lake.root).rglob("*.parquet")) - files_before
        )

    assert measure_io(30) == measure_io(300)


def test_erasure_deletes_inactive_customers_and_anonymises_their_orders(
    spark, lake, tmp_path
):
    def make_customer(customer_id, signup_date):
        return (customer_id, "A Name", None, None, signup_date)

    retained_customers = [
        make_customer("back", "2020-01-01"),
        make_customer("undated", "?"),
        make_customer(None, "2020-01-01"),
    ]
    recent_order = order("2", when="2022-01-14T23:00:00-05:00", customer="back")
    tables = {
        "customer": [make_customer("gone", "2020-01-01"), *retained_customers],
        "address": [("a", "gone", "1 Way", None, None, None)],
        "payment_method": [("m", "gone", "card", None, None)],
        "order": [order("1", when="2022-01-14", customer="gone"), recent_order],
        "payment": [("p", "m", "1", "10", "true")],
    }
    InputTables(spark, write_export(tmp_path / "export", **tables)).lake(
        lake.root, needs=tables
    )
    assert erase_customers(spark, lake.root, date(2022, 1, 15)) == []
    files = set(Path(lake.root).rglob("*.parquet"))
    tables_with_erased_id = [
        path.parent.name for path in files if b"gone" in path.read_bytes()
    ]
    assert tables_with_erased_id == [ERASED_CUSTOMERS]
    assert_same_rows(lake.read("bronze", "customer"), retained_customers)
    anonymised_order = ("1", None, None, "1", "10", "USD", "2022-01-14")
    assert_same_rows(lake.read("bronze", "order"), [anonymised_order, recent_order])
    assert collect_rows(lake.read("bronze", "payment")) == [
        ("p", None, "1", "10", "true")
    ]

    erase_customers(spark, lake.root, date(2022, 1, 15))
    assert set(Path(lake.root).rglob("*.parquet")) == files
    staging._owned_staging_names.clear()
    assert len(erase_customers(spark, lake.root, date(2023, 1, 1))) == len(tables)


def test_restatement_picks_up_reloaded_data_and_sub_cent_changes(spark, lake, feed):
    lake.store("bronze", "order", make_df(spark, [order("1")], "order"))
    restate_daily_reports(lake, feed())
    lake.store(
        "bronze",
        "order",
        make_df(spark, [order("1"), order("70", when="2020-01-01")], "order"),
    )
    restated_df = restate_daily_reports(
        lake, feed(make_change(1, "U", at(), order("1", amount="10.001")))
    )
    assert collect_rows(restated_df) == []
    totals_df = lake.read("gold", gold.TOTAL_BY_DATE)
    assert_same_rows(totals_df, [("2023-12-05", 10.001), ("2020-01-01", 10.0)])


def test_backfill_overwrites_only_target_month_partitions(spark, lake):
    table = lake.table("bronze", "by_month")
    other_rows = [order("1", when="2023-10-31"), order("2", when="junk")]
    target_rows = [order("3", when="2023-11-01"), order("4", when="2023-12-01")]
    table.replace(
        rebalance_for_write(
            make_df(spark, other_rows + target_rows, "order"), order_month()
        )
    )
    files_before = table.read(["2023-10", "none"]).inputFiles()
    november_utc_order = order("1", when="2023-10-31T23:00:00-05:00")
    corrected_df = make_df(
        spark, [november_utc_order, order("4", when="2024-01-01")], "order"
    )
    for _ in range(2):
        backfill_months(table, corrected_df, ["2023-11", "2023-12"])
        assert_same_rows(table.read(), [*other_rows, november_utc_order])
    assert table.read(["2023-10", "none"]).inputFiles() == files_before


def test_backfill_rejects_invalid_months_and_tables_not_partitioned_by_month(
    spark, lake
):
    orders_df = lake.store("bronze", "order", make_df(spark, [order("1")], "order"))
    with pytest.raises(ValueError, match="yyyy-MM"):
        backfill_months(lake.table("bronze", "order"), orders_df, ["2023-13"])
    with pytest.raises(ValueError, match="not divided by month"):
        backfill_months(lake.table("bronze", "order"), orders_df, ["2023-12"])


def test_diff_snapshots_compares_distinct_rows_per_key(spark):
    schema = "id string, a string, b string"
    old = [
        ("same", "x", None),
        ("gone", "x", "y"),
        ("edit", "x", None),
        (None, "x", "y"),
    ]
    new = [("same", "x", None)] * 2 + [("new", None, None), ("edit", "x", "")]
    old += [("fewer", "x", "y"), ("fewer", "X", "z")]
    new += [("fewer", "x", "y")]
    assert_same_rows(
        diff_snapshots(make_df(spark, old, schema), make_df(spark, new, schema), "id"),
        [
            ("gone", "removed", None),
            ("new", "added", None),
            ("edit", "changed", "b"),
            ("fewer", "changed", "a,b"),
        ],
    )
