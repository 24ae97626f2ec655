"""Tests for data quality check outputs and empty-table handling. Invalid rows are synthetic."""

from datetime import date, datetime, timedelta

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_order_line, order, write_export
from tests.sample_dates import bind_date_params
from tillhouse.quality.profiling import bronze_column_profile, reference_integrity
from tillhouse.quality.reconciliation import daily_volume_alerts
from tillhouse.quality.validation import order_item_validation, order_validation


def test_valid_orders_are_cast_and_rejected_orders_keep_raw_values(
    spark, tmp_path, lake
):
    invalid_order = order(None, status="02", amount="$4", when="2024-01-15")
    export = write_export(
        tmp_path / "export", order=[order("1"), invalid_order, order("2"), order("2")]
    )
    assert bind_date_params(order_validation)(spark, export, lake.root).count() == 4
    typed_row = ("1", "c", "a", 1, 1000, "USD", datetime(2023, 12, 5, 10))
    assert collect_rows(lake.read("silver", "order_valid")) == [typed_row]
    assert_same_rows(
        lake.read("quarantine", "order_rejected").select("original.*", "problems"),
        [
            (*invalid_order, "no_id,bad_status,bad_amount,future_date"),
            *[(*order("2"), "repeated_id")] * 2,
        ],
    )


def test_duplicate_orders_and_products_do_not_fan_out_validated_lines(
    spark, tmp_path, lake
):
    invalid_line = make_order_line(
        "2", order_id="01", product=None, quantity="0", status="1.0"
    )
    export = write_export(
        tmp_path / "export",
        order=[order("1")] * 2,
        product=[("p", "Cup", None, None)] * 2,
        order_item=[make_order_line("1"), invalid_line],
    )
    rejected_df = order_item_validation(spark, export, lake.root)
    assert collect_rows(rejected_df) == [
        (*invalid_line, "unknown_order,unknown_product,bad_status,bad_quantity")
    ]
    assert collect_rows(lake.read("silver", "order_item_valid")) == [
        make_order_line("1")
    ]


def test_empty_tables_are_profiled(spark, empty_export):
    profile = collect_rows(bronze_column_profile(spark, empty_export))
    assert [row[2:] for row in profile] == [(0, 0, 0, 0, None, None, 0)] * 38
    foreign_key_stats = sorted(
        row[2:] for row in collect_rows(reference_integrity(spark, empty_export))
    )
    assert foreign_key_stats == [
        (0, 0, 0, 0, unused_keys) for unused_keys in [0] * 8 + [3, 6]
    ]


def test_day_without_orders_triggers_low_volume_alert(spark, tmp_path):
    outage_date = date(2024, 1, 8)
    orders = [
        order(None, when=str(outage_date - timedelta(weeks=n))) for n in range(1, 9)
    ] * 3
    alerts = collect_rows(
        bind_date_params(daily_volume_alerts)(
            spark, write_export(tmp_path, order=orders)
        )
    )
    assert max(alerts) == (outage_date, 0, 3.0, "low")
