"""Test the streaming jobs, stopping and restarting them after each batch of synthetic input."""

import itertools
import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    at,
    make_change,
    make_order_line,
    order,
    write_export,
    write_rows,
)
from tillhouse.plans.silver import SILVER_INPUTS, SILVER_LINES
from tillhouse.session import HOT_KEY_ROWS_CONF
from tillhouse.sources.lake import InputTables, Lake
from tillhouse.streaming import bursts, layers, matching, stalls, trending
from tillhouse.streaming.jobs import start_stream


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes one input file per table and runs a job until it catches up."""
    file_counter = itertools.count()

    def write_and_run(job, **tables):
        for table, rows in tables.items():
            write_rows(tmp_path / table / f"{next(file_counter)}.parquet", rows, table)
        source_dirs = [str(tmp_path / table) for table in tables]
        start_stream(spark, job, source_dirs, lake.root).awaitTermination()

    return write_and_run


def test_each_file_is_loaded_once_with_its_own_header_regardless_of_splits(
    spark, lake, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    source_dir = tmp_path / "watched é+"
    source_dir.mkdir()

    def ingest_and_summarize():
        start_stream(
            spark, "order-files", [str(source_dir)], lake.root
        ).awaitTermination()
        return layers.summarize_loaded_files(lake)

    assert collect_rows(ingest_and_summarize()) == []
    body = "1,1,2.50\r\n" * 200 + "\r\norder_id,status,order_amount\r\n"
    (source_dir / "a b+.csv").write_bytes(
        f"\ufefforder_id,status,order_amount\r\n{body}".encode()
    )
    first_summary = ("a b+.csv", 201, 200, 50_000, None)
    assert collect_rows(ingest_and_summarize()) == [first_summary]
    (source_dir / "old.csv").write_text(
        "order_date,status\n2023-01-01,2,cut\n2023-01-02"
    )
    os.utime(source_dir / "old.csv", (86_400, 86_400))
    (source_dir / "header.csv").write_text("order_id\n")
    for subdir in ("shop1", "shop 2%"):
        (source_dir / subdir).mkdir()
        (source_dir / subdir / "o.csv").write_text("status\n1")
    nested_summaries = [
        ("shop1/o.csv", 1, 1, None, None),
        ("shop 2%/o.csv", 1, 1, None, None),
    ]
    assert_same_rows(
        ingest_and_summarize(),
        [
            first_summary,
            ("old.csv", 2, 0, None, datetime(2023, 1, 2)),
            *nested_summaries,
        ],
    )


def test_daily_orders_keep_late_rows_after_far_future_event(deliver, lake):
    deliver(
        "daily-orders",
        order=[order("1"), order("2", when="2099-01-01"), order("3", "2")],
    )
    deliver("daily-orders", order=[order("1"), order("4", amount="junk", when=None)])
    assert_same_rows(
        lake.read("gold", layers.LIVE_DAILY_ORDERS),
        [("2023-12-05", 2, 20.0), ("2099-01-01", 1, 10.0), (None, 1, None)],
    )


def test_batch_retry_is_idempotent_after_failure_following_append(
    spark, deliver, lake, tmp_path, monkeypatch
):
    export = write_export(tmp_path / "export", order=[order("1"), order("1", "2")])
    InputTables(spark, export).lake(lake.root, needs=SILVER_INPUTS)
    original_apply = Lake.apply

    def apply_then_fail(*args, **kwargs):
        original_apply(*args, **kwargs)
        raise RuntimeError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Lake, "apply", apply_then_fail)
        deliver("silver-lines", order_item=[make_order_line("1")])
    deliver("silver-lines", order_item=[make_order_line("2", "orphan")] * 2)
    assert_same_rows(
        lake.read("silver", SILVER_LINES).select("order_item_id", "order_status"),
        [("1", "Open"), ("1", "Canceled"), ("2", None), ("2", None)],
    )
    assert lake.read("bronze", "order_item").count() == 3


def test_mirror_ignores_late_insert_for_deleted_line(deliver, lake):
    first_batch = [
        make_change(2, "D", at(2), make_order_line("1")),
        make_change(3, "I", at(2), make_order_line("2")),
    ]
    deliver("mirror-lines", order_item_change=first_batch)
    deliver(
        "mirror-lines",
        order_item_change=[
            make_change(1, "I", at(1), make_order_line("1")),
            first_batch[1],
        ],
    )
    assert collect_rows(lake.read("bronze", "order_item")) == [make_order_line("2")]


def test_lines_join_to_orders_regardless_of_arrival_order(deliver, lake):
    event_times = [
        at(minutes=-1, microseconds=-1),
        at(minutes=-1),
        at(1),
        at(1, microseconds=1),
    ]
    lines = [
        make_change(n, "I", event_time, make_order_line(str(n)))
        for n, event_time in enumerate(event_times, start=2)
    ]
    lines.append(make_change(1, "I", at(), make_order_line("no order id", None)))

    def read_matches():
        return matching.line_matches(lake).select("line_change_id", "order_change_id")

    deliver("line-matches", order_change=[], order_item_change=lines[:2])
    assert_same_rows(read_matches(), [(2, None), (3, None)])
    orders = [make_change(7, "I", at(), order("1"))] * 2 + [
        make_change(8, "U", at(), order("1"))
    ]
    deliver("line-matches", order_change=orders, order_item_change=lines[1:])
    assert_same_rows(read_matches(), [(1, None), (2, None), (3, 7), (4, 7), (5, None)])


def test_stall_alerts_fire_on_event_time_and_are_retracted_by_late_events(
    deliver, lake
):
    def process_and_read_alerts(*changes):
        deliver("stalled-lines", order_item_change=list(changes))
        return lake.read("gold", stalls.STALLED_LINES)

    inserts = [
        make_change(1, "I", at(), make_order_line("a")),
        make_change(2, "I", at(), make_order_line("b")),
    ]
    assert (
        collect_rows(
            process_and_read_alerts(
                *inserts, make_change(3, "D", at(48), make_order_line("clock"))
            )
        )
        == []
    )
    assert_same_rows(
        process_and_read_alerts(make_change(4, "D", at(60), make_order_line("clock"))),
        [("a", 1, 1, at(), None), ("b", 2, 1, at(), None)],
    )
    late_changes = [
        make_change(5, "U", at(48), make_order_line("a", status="6")),
        make_change(6, "D", at(50), make_order_line("b")),
    ]
    assert collect_rows(process_and_read_alerts(*late_changes, *inserts)) == [
        ("b", 2, 1, at(), at(50))
    ]


def test_trending_counts_late_lines_and_drops_duplicates(deliver, lake):
    first_change = make_change(
        1, "I", at(6), make_order_line("1", product="a", quantity="2")
    )
    future_change = make_change(2, "I", at(600), make_order_line("2", product="z"))
    deliver("trending-products", order_item_change=[first_change, future_change])
    late_change = make_change(
        3, "I", at(5), make_order_line("3", product="b", quantity="3")
    )
    deliver("trending-products", order_item_change=[first_change, late_change])
    assert_same_rows(
        lake.read("gold", trending.TRENDING_PRODUCTS),
        [
            *[(at(start), 1, "b", 3.0) for start in (-18, -12, -6, 0)],
            *[(at(start), 2, "a", 2.0) for start in (-12, -6, 0)],
            (at(6), 1, "a", 2.0),
            *[(at(start), 1, "z", 1.0) for start in (582, 588, 594, 600)],
        ],
    )


def test_late_order_merges_adjacent_bursts(deliver, lake):
    def make_order(order_id, minute, customer="c"):
        return order(order_id, when=str(at(minutes=minute)), customer=customer)

    initial_orders = [
        make_order("1", 0),
        make_order("2", 10),
        make_order("3", 40),
        make_order("3", 50),
        make_order("4", 80),
    ]
    deliver(
        "order-bursts",
        order=[*initial_orders, make_order("9", 5, "other"), make_order(None, 25)],
    )
    assert collect_rows(bursts.order_bursts(lake)) == [("c", at(), at(minutes=10), 2)]
    deliver("order-bursts", order=[make_order("5", 25), initial_orders[0]])
    assert collect_rows(bursts.order_bursts(lake)) == [("c", at(), at(minutes=50), 4)]


def test_new_order_extends_multi_month_burst(deliver, lake, configure):
    configure({HOT_KEY_ROWS_CONF: 100})
    event_times = [at() + timedelta(minutes=29 * step) for step in range(5_000)]
    orders = [
        order(str(n), when=str(event_time)) for n, event_time in enumerate(event_times)
    ]
    deliver("order-bursts", order=orders[:-1])
    deliver("order-bursts", order=orders[-1:])
    assert collect_rows(bursts.order_bursts(lake)) == [
        ("c", event_times[0], event_times[-1], 5_000)
    ]
