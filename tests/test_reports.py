"""Test reports and data quality checks on small synthetic datasets with hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_change, make_order_line, order, write_export
from tests.sample_dates import bind_date_params
from tillhouse.changes import timelines
from tillhouse.functions.dates import today
from tillhouse.plans.mart import sales_mart_build
from tillhouse.quality import distortions, profiling, reconciliation
from tillhouse.reports import (
    allocation,
    backlog,
    customers,
    payments,
    products,
    revenue,
)

DAY = date(2023, 12, 5)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: bind_date_params(query)(
        spark, write_export(tmp_path, **tables)
    )


def payment(payment_id, order_id, amount="10", success="true", method="m"):
    return (payment_id, method, order_id, amount, success)


def method(method_id, customer="c", brand="Card", default=None, active=None):
    return (method_id, customer, brand, default, active)


def product(product_id, name=None, category=None):
    return (product_id, name, category, None)


def make_priced_line(line_id, order_id, price, quantity="1"):
    return (line_id, order_id, "p", quantity, price, "1")


def test_silver_payments(run):
    result_df = run(
        payments.silver_payments,
        payment=[payment("1", "1")] * 2 + [payment("2", "01", "junk", "maybe", None)],
        payment_method=[method("m", "friend", " CARD ")],
        order=[order("1")] * 2,
    )
    matched_row = (
        "1",
        "1",
        "m",
        1000,
        True,
        "card",
        "friend",
        "c",
        "Open",
        "USD",
        DAY,
        True,
    )
    assert_same_rows(result_df, [matched_row, ("2", "01", *[None] * 10)])


def test_order_payment_balance(run):
    orders = [order(n) for n in "abc"] + [order("d", "2"), order("e", amount="?")]
    payment_rows = [
        payment("1", "a", "4"),
        payment("2", "a", "6"),
        payment("2", "a", "6"),
    ]
    payment_rows += [payment("3", "b", "9.99"), payment("4", "c", success="false")]
    payment_rows += [payment("5", "d"), payment("6", "f")]
    assert_same_rows(
        run(payments.order_payment_balance, order=orders, payment=payment_rows),
        [
            ("a", 1000, 2, 1000, "settled"),
            ("b", 1000, 1, 999, "underpaid"),
            ("c", 1000, 0, 0, "unpaid"),
            ("d", 0, 1, 1000, "overpaid"),
            ("e", None, 0, 0, "unreadable"),
            ("f", None, 1, 1000, "no_order"),
        ],
    )


def test_duplicate_charges(run):
    payment_rows = [
        payment("9", "a"),
        payment("10", "a"),
        payment("3", "b", "5"),
        payment("4", "b", "5.0"),
    ]
    payment_rows += [payment("5", "c")] * 2 + [payment("6", "c", success="false")]
    result_df = run(
        payments.duplicate_charges,
        order=[order(n) for n in "abc"],
        payment=payment_rows,
    )
    assert_same_rows(
        result_df, [("a", "m", 1000, 2, "10", True), ("b", "m", 500, 2, "3", False)]
    )


def test_payment_brand_monthly(run):
    outcomes = ["true", "TRUE", "true", "false", "?"]
    payment_rows = [
        payment(str(n), "1", "2", outcome) for n, outcome in enumerate(outcomes)
    ]
    result_df = run(
        payments.payment_brand_monthly,
        payment=[*payment_rows, payment("9", "lost", success=None, method="unknown")],
        payment_method=[method("m", brand="Zed"), method("m", brand=" Alpha")],
        order=[order("1"), order("1", when="2023-11-30")],
    )
    matched_row = ("alpha", "2023-11", "USD", 5, 3, 1, 0.75, 600)
    assert_same_rows(result_df, [matched_row, (None, None, None, 1, 0, 0, None, 0)])


def test_partially_paid_order_is_not_recovered_and_canceled_order_owes_nothing(run):
    order_ids = ("paid", "part", "never", "canceled")
    orders = [
        order(order_id, "2" if order_id == "canceled" else "1")
        for order_id in (*order_ids, "smooth")
    ]
    payment_rows = [
        payment(order_id, order_id, success="false") for order_id in order_ids
    ]
    payment_rows += [
        payment("1", "paid"),
        payment("2", "part", "4"),
        payment("3", "smooth"),
    ]
    result_df = run(
        payments.failed_payment_recovery, order=orders, payment=payment_rows
    )
    assert_same_rows(result_df, [("2023-12", "USD", 3, 1, 1 / 3, 600 + 1000)])


def test_revenue_rollup_by_currency(run):
    orders = [
        order("1"),
        order("2", customer="d"),
        order("3", when="2023-12-31T23:00:00-05:00"),
    ]
    orders += [order("4", "2"), order("5", when="junk")]
    assert_same_rows(
        run(revenue.revenue_rollup_by_currency, order=orders),
        [
            ("USD", "day", "2023-12-05", 2, 2, 2000),
            ("USD", "day", "2024-01-01", 1, 1, 1000),
            ("USD", "month", "2023-12", 2, 2, 2000),
            ("USD", "month", "2024-01", 1, 1, 1000),
            ("USD", "year", "2023", 2, 2, 2000),
            ("USD", "year", "2024", 1, 1, 1000),
            ("USD", "all", "all", 3, 2, 3000),
        ],
    )


def test_daily_order_trend(run):
    amounts = {
        "2023-01-03": "1",
        "2023-12-26": "2",
        "2023-12-27": "4",
        "2024-01-02": "8",
    }
    orders = [order(day, amount=amount, when=day) for day, amount in amounts.items()]
    assert_same_rows(
        run(revenue.daily_order_trend, order=orders),
        [
            ("USD", date(2023, 1, 3), 1, 100, 100, 100, 100, 0),
            ("USD", date(2023, 12, 26), 1, 200, 200, 200, 300, 0),
            ("USD", date(2023, 12, 27), 1, 400, 600, 600, 700, 0),
            ("USD", date(2024, 1, 2), 1, 800, 1200, 1400, 800, 100),
        ],
    )


def test_revenue_by_destination(run):
    addresses = [
        ("a", "c", None, " ulm", None, "de"),
        ("a", "c", None, "Aach", None, None),
    ]
    unmatched_order = ("3", "c", "unknown", "1", "junk", " usd", None)
    orders = [order("1"), order("1"), order("2", "2"), unmatched_order]
    result_df = run(revenue.revenue_by_destination, order=orders, address=addresses)
    assert_same_rows(
        result_df, [("DE", "ULM", "USD", 2, 1, 2000), (None, None, "USD", 1, 1, None)]
    )


def test_category_revenue_share(run):
    lines = [make_order_line("1", quantity="3")] * 2 + [
        make_order_line("2", product="new"),
        make_order_line("3", quantity="few"),
    ]
    product_rows = [product("p", category="Toys"), product("p", category="Garden")]
    result_df = run(
        revenue.category_revenue_share,
        order=[order("1")],
        order_item=lines,
        product=product_rows,
    )
    group_key = ("2023-12", "USD")
    assert_same_rows(
        result_df,
        [(*group_key, "Garden", 1, 750, 0.75), (*group_key, None, 1, 250, 0.25)],
    )


def test_open_line_backlog(run):
    orders = [order("1", when="2024-01-12"), order("2", when="2024-01-09")]
    orders += [order("3", when="2024-01-08"), order("4", when="junk"), order("5", "2")]
    lines = [make_order_line(n, n, quantity="2") for n in "12345"] + [
        make_order_line("delivered", status="6")
    ]
    assert_same_rows(
        run(backlog.open_line_backlog, order=orders, order_item=lines * 2),
        [
            (1, 3, 2, 2, 4.0, date(2024, 1, 9)),
            (1, 7, 1, 1, 2.0, date(2024, 1, 8)),
            (1, None, 1, 1, 2.0, None),
        ],
    )


def test_duplicate_inflation(run):
    result_df = run(
        distortions.duplicate_inflation,
        order=[order("1")] * 3 + [order("2")],
        order_item=[make_order_line("1", quantity="5")] * 2
        + [make_order_line("2", "2", "clean")],
        product=[product("p")] * 2,
    )
    assert_same_rows(result_df, [("p", 60.0, 5.0, 5.0, 20.0, 30.0)])


def test_line_price_outliers(run):
    prices = ["7.99", "8", "10", "10", "10", "12.50", "12.51"]
    lines = [make_priced_line(price, "1", price) for price in prices]
    result_df = run(
        distortions.line_price_outliers, order=[order("1")], order_item=lines
    )
    prices_df = result_df.select("order_item_id", "price_cents", "usual_cents")
    assert_same_rows(prices_df, [("7.99", 799, 1000.0), ("12.51", 1251, 1000.0)])


def test_item_status_durations(run):
    events = [
        ("a", "1", 0),
        ("a", "1", 5),
        ("a", "2", 10),
        ("b", "1", 0),
        ("b", "01", 9),
    ]
    events.append(("b", "2", 30))
    feed = [
        make_change(n, "U", at(seconds=t), make_order_line(i, status=s))
        for n, (i, s, t) in enumerate(events)
    ]
    result_df = run(timelines.item_status_durations, order_item_change=feed * 2)
    assert_same_rows(result_df, [("1", "2", "New", "Picked", 2, 20.0, 20.0, 28.0)])


def test_shipped_after_cancel(run):
    orders = [
        order("all along", "2"),
        order("revived", "2"),
        order("just then"),
        order("later"),
    ]
    status_changes = [("revived", "1", 1), ("just then", "2", 2), ("later", "2", 3)]
    result_df = run(
        timelines.shipped_after_cancel,
        order=orders,
        order_change=[
            make_change(hour, "U", at(hour), order(i, status))
            for i, status, hour in status_changes
        ],
        order_item_change=[
            make_change(n, "U", at(2), make_order_line(str(n), row[0], status="4"))
            for n, row in enumerate(orders)
        ],
    )
    expected = [
        ("0", "all along", "p", at(2), None),
        ("2", "just then", "p", at(2), at(2)),
    ]
    assert_same_rows(result_df, expected)


def test_feed_lateness(run):
    def make_received_change(change_id, changed_hour, received_hour):
        row = make_change(change_id, "U", at(changed_hour), order("1"))
        return (*row[:3], at(received_hour), *row[4:])

    feed = [
        make_received_change(1, 0, 5),
        make_received_change(1, 0, 5),
        make_received_change(2, 1, 2),
        make_received_change(3, 6, 6),
    ]
    result_df = run(timelines.feed_lateness, order_change=feed)
    assert_same_rows(
        result_df, [("order_change", date(2024, 1, 15), 3, 1, 1, 1, 18_000.0)]
    )


def test_customer_overview(run):
    order_dates = {"1": "2023-01-01", "2": "2023-01-03", "3": "2023-01-10"}
    result_df = run(
        customers.customer_overview,
        customer=[(i, name, None, None, None) for i, name in ("cB", "cA", "dD")],
        address=[("a", "c", None, None, None, None)] * 2,
        payment_method=[method("m"), method("n")],
        payment=[payment("1", "1", success="false"), payment("2", "1")],
        order=[order(n, when=day) for n, day in order_dates.items()]
        + [order("4", "2")],
        order_item=[
            make_order_line("1"),
            make_order_line("2", "2"),
            make_order_line("3", "4", "never bought"),
        ],
    )
    repeat_customer = (
        "c",
        "A",
        1,
        2,
        3,
        1,
        1,
        date(2023, 1, 1),
        date(2023, 1, 10),
        4.5,
    )
    assert_same_rows(
        result_df, [repeat_customer, ("d", "D", 0, 0, 0, 0, 0, None, None, None)]
    )


def test_customer_preferred_method(run):
    methods = [method("1", "c", default="true"), method("2", "c"), method("9", "d")]
    methods += [method("10", "d"), method("3", "d", default="true", active="false")]
    methods += [method("4", "e"), method("5", "e")]
    payment_rows = [payment("a", "1", method="2"), payment("b", "1", method="5")]
    assert_same_rows(
        run(
            customers.customer_preferred_method,
            payment_method=methods,
            payment=payment_rows,
        ),
        [
            ("c", "1", "card", True, 0),
            ("d", "10", "card", False, 0),
            ("e", "5", "card", False, 1),
        ],
    )


def test_customer_rfm(run):
    orders = [order("1", when="2024-01-14"), order("2", when="2024-01-01")]
    orders += [order("3", amount="50", when="2024-01-05", customer="d")]
    orders += [
        order("4", when="2024-01-05", customer="e"),
        order("5", when="2024-01-15"),
    ]
    assert_same_rows(
        run(customers.customer_rfm, order=orders),
        [
            ("c", "USD", 1, 2, 2000, 4, 4, 2),
            ("d", "USD", 10, 1, 5000, 1, 1, 4),
            ("e", "USD", 10, 1, 1000, 1, 1, 1),
        ],
    )


def test_report_date_defaults_to_today(spark, tmp_path):
    export = write_export(
        tmp_path, order=[order("1", when=str(today() - timedelta(3)))]
    )
    assert collect_rows(customers.customer_rfm(spark, export)) == [
        ("c", "USD", 3, 1, 1000, 1, 1, 1)
    ]


def test_cohort_retention(run):
    purchases = [
        ("c", "2022-12-31"),
        ("c", "2023-02-01"),
        ("c", "2023-02-09"),
        ("d", "2022-12-01"),
    ]
    orders = [order(None, when=day, customer=customer) for customer, day in purchases]
    result_df = run(
        customers.cohort_retention, order=[*orders, order(None, "2", customer="d")]
    )
    assert_same_rows(result_df, [("2022-12", 0, 2, 2, 1.0), ("2022-12", 2, 1, 2, 0.5)])


def test_monthly_top_products(run):
    orders = [
        order("dec"),
        order("jan", when="2024-01-02"),
        order("mar", when="2024-03-02"),
    ]
    sales = [("dec", "p", "2"), ("dec", "q", "1"), ("jan", "q", "5"), ("mar", "q", "1")]
    lines = [make_order_line(None, *sale) for sale in sales]
    assert_same_rows(
        run(products.monthly_top_products, order=orders, order_item=lines),
        [
            (2023, 12, 1, "p", None, 2.0, None),
            (2023, 12, 2, "q", None, 1.0, None),
            (2024, 1, 1, "q", None, 5.0, 2),
            (2024, 3, 1, "q", None, 1.0, None),
        ],
    )


def test_product_net_units(run):
    lines = [
        make_order_line("a", "lost", status="5"),
        make_order_line("b", "2", quantity="2", status="5"),
    ]
    lines += [
        make_order_line("c", quantity="4", status="5"),
        make_order_line("d", quantity="8", status="?"),
    ]
    orders = [order("1"), order("1"), order("2"), order("2", "02")]
    result_df = run(products.product_net_units, order=orders, order_item=lines)
    assert_same_rows(result_df, [("p", 15.0, 1.0, 2.0, 4.0, 8.0)])


def test_product_abc_classes(run):
    units = {"a": "50", "b": "30", "c": "15", "d": "5", "returned": "-1"}
    lines = [make_order_line(None, "1", *sale) for sale in units.items()]
    assert_same_rows(
        run(products.product_abc_classes, order=[order("1")] * 2, order_item=lines),
        [
            ("a", 50.0, 1, 0.5, "A"),
            ("b", 30.0, 2, 0.8, "A"),
            ("c", 15.0, 3, 0.95, "B"),
            ("d", 5.0, 4, 1.0, "C"),
        ],
    )


def test_dormant_products(run):
    sale_dates = {"idle": "2023-10-16", "active": "2023-10-17", "too new": "2024-01-15"}
    result_df = run(
        products.dormant_products,
        product=[product(name, "Thing") for name in sale_dates],
        order=[order(name, when=day) for name, day in sale_dates.items()],
        order_item=[make_order_line(name, name, name) for name in sale_dates],
    )
    expected = [
        ("idle", "Thing", date(2023, 10, 16), 91),
        ("too new", "Thing", None, None),
    ]
    assert_same_rows(result_df, expected)


def test_duplicate_key_audit(run):
    orders = [
        order("1"),
        order("1"),
        order("1", None, "11"),
        order("01"),
        order(None),
        order(None),
    ]
    assert_same_rows(
        run(profiling.duplicate_key_audit, order=orders, product=[product("p")] * 2),
        [
            ("raw_order", "1", 3, 2, "status,order_amount"),
            ("raw_product", "p", 2, 1, None),
        ],
    )


def test_layer_reconciliation(run):
    orders = [
        order("1"),
        order("2", amount="2"),
        order("3", "03", "4"),
        order("4", "2"),
    ]
    lines = [make_order_line("a"), make_order_line("b"), make_order_line("c", "3")]
    result_df = run(reconciliation.layer_reconciliation, order=orders, order_item=lines)
    assert_same_rows(result_df, [(DAY, 3, 1, 1, 1, 600)])


def test_order_amount_check(run):
    lines = [make_order_line("1", "a", quantity="4")] * 2 + [
        make_order_line("2", "b"),
        make_order_line("3", "c"),
    ]
    lines.append(make_order_line("4", "c", quantity="two"))
    assert_same_rows(
        run(
            reconciliation.order_amount_check,
            order=[order(n) for n in "abcd"],
            order_item=lines,
        ),
        [
            ("a", 1000, 1, 1000, "match"),
            ("b", 1000, 1, 250, "mismatch"),
            ("c", 1000, 2, None, "unreadable"),
            ("d", 1000, 0, None, "no_lines"),
        ],
    )


def test_order_fulfilment(run):
    lines = [
        make_order_line(None, i, status=status)
        for i, status in ("a4", "a6", "b5", "b6", "c5", "d7")
    ]
    assert_same_rows(
        run(
            reconciliation.order_fulfilment,
            order=[order(n) for n in "abcd"],
            order_item=lines,
        ),
        [
            ("a", 1, 1, 0, 1, 0, 1, True),
            ("b", 1, 0, 1, 1, 0, 3, False),
            ("c", 1, 0, 1, 0, 0, 2, False),
            ("d", 1, 0, 0, 0, 1, None, None),
        ],
    )


def test_order_amount_allocation(run):
    orders = [
        order("thirds", amount="1"),
        order("refund", amount="-0.10"),
        order("free"),
    ]
    lines = [make_priced_line(line_id, "thirds", "5") for line_id in ("9", "10", "11")]
    lines += [
        make_priced_line("a", "refund", "1"),
        make_priced_line("b", "refund", "1", "2"),
    ]
    lines += [
        make_priced_line("c", "free", "junk"),
        make_priced_line("d", "free", "-1"),
        make_priced_line("e", "lost", "1"),
    ]
    result_df = run(
        allocation.order_amount_allocation, order=orders, order_item=lines * 2
    )
    expected_cents = {
        "10": 34,
        "11": 33,
        "9": 33,
        "a": -3,
        "b": -7,
        "c": 500,
        "d": 500,
        "e": None,
    }
    assert_same_rows(
        result_df.select("order_item_id", "allocated_cents"),
        list(expected_cents.items()),
    )


def test_mart_surrogate_keys_are_stable_and_never_reused(spark, tmp_path, lake):
    def build_facts(folder, product_ids):
        export = write_export(
            tmp_path / folder,
            product=[product(i, name) for i in product_ids for name in ("Thing", None)],
            customer=[("c", "Ann", None, None, None)],
            order=[order("1", "2", when="2024-02-02", customer="z"), order("1")],
            order_item=[make_order_line(i, product=i) for i in "abc"] * 2
            + [make_order_line("d", "lost", None, "?")],
        )
        return {
            row[0]: row[1:]
            for row in collect_rows(sales_mart_build(spark, export, lake.root))
        }

    first = build_facts("first", "bc")
    second = build_facts("second", "ab")
    assert first["b"] == (
        "1",
        1,
        1,
        20231205,
        "b",
        "Thing",
        "c",
        "Ann",
        DAY,
        "USD",
        True,
        1.0,
        250,
    )
    assert first["d"] == ("lost", 0, 0, 0, *[None] * 8, 250)
    assert [[facts[i][1] for i in "abc"] for facts in (first, second)] == [
        [0, 1, 2],
        [3, 1, 0],
    ]
