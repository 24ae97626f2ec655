"""Tests for model accuracy on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql, collect_rows
from tests.made_up import generate_edge_case_tables, make_df, order, write_export
from tests.sample_dates import bind_date_params
from tillhouse.models.anomalies import payment_anomaly_scores
from tillhouse.models.cancellation import cancellation_risk
from tillhouse.models.categories import product_category_fill
from tillhouse.models.forecasts import daily_order_forecast, product_demand_forecast
from tillhouse.models.loyalty import customer_repurchase, customer_segments
from tillhouse.models.recommendations import product_recommendations, recommend


def area_under_curve(table, label_col, score_col):
    assert table[score_col].between(0, 1).all()
    n_pos = table[label_col].sum()
    n_neg = (~table[label_col]).sum()
    return (
        table[score_col].rank()[table[label_col]].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case export with 2023-12-24 orders canceled and line statuses changed."""
    tables = generate_edge_case_tables(seed=1)
    early_order_ids = {
        row[0] for row in tables["order"] if (row[6] or "").strip() < "2023-07"
    }
    tables["order"] = [
        (
            (*row[:3], "2", *row[4:])
            if row[3] in ("1", "3")
            and "2023-12-24" in (row[6] or "")
            and row[0] not in early_order_ids
            else row
        )
        for row in tables["order"]
    ]
    tables["order_item"] = [(*row[:5], "5") for row in tables["order_item"]]
    return write_export(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (daily_order_forecast, "actual"),
        (product_demand_forecast, "actual_units"),
        (cancellation_risk, "canceled"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_export, other_future, model, outcome
):
    base_df, altered_df = [
        bind_date_params(model)(spark, export)
        for export in (awkward_export, other_future)
    ]
    base_df = base_df.dropna(subset=outcome)
    altered_df = altered_df.dropna(subset=outcome)
    assert Counter(collect_rows(base_df.select(outcome))) != Counter(
        collect_rows(altered_df.select(outcome))
    )
    assert_same_rows(base_df.drop(outcome), altered_df.drop(outcome))


def test_repurchase_predictions_ignore_orders_on_or_after_cutoff(spark, tmp_path):
    past = [
        order(None, when=f"2023-{1 + n % 9:02}-10", customer=str(n % 14))
        for n in range(30)
    ]
    order_dates = {
        "1": "2023-10-17",
        "2": "2024-01-14",
        "3": "2024-01-15",
        "new": "2023-11-01",
    }
    future = [
        order(None, when=day, customer=customer)
        for customer, day in order_dates.items()
    ]
    past_only_df = bind_date_params(customer_repurchase)(
        spark, write_export(tmp_path / "past", order=past)
    )
    with_future_df = bind_date_params(customer_repurchase)(
        spark, write_export(tmp_path / "all", order=past + future)
    )
    assert_same_rows(
        with_future_df.where("ordered_again").select("customer_id"), [("1",), ("2",)]
    )
    assert_same_rows(
        past_only_df.drop("ordered_again"), with_future_df.drop("ordered_again")
    )


def test_order_forecast_beats_trailing_mean_baseline(spark, medium_export):
    sql = "SELECT order_day, count(*) FROM {{ plans/live_orders }} GROUP BY ALL"
    counts = dict(run_sql(medium_export, sql))
    rows = collect_rows(bind_date_params(daily_order_forecast)(spark, medium_export))
    assert len({row[:2] for row in rows}) == 56 and all(
        0 <= row[2] < math.inf for row in rows
    )
    backtest = [row for row in rows if row[3] is not None]
    assert [row[3] for row in backtest] == [counts.get(row[1], 0) for row in backtest]
    origin = backtest[0][0]
    mean = (
        sum(n for day, n in counts.items() if day and 0 < (origin - day).days <= 28)
        / 28
    )
    assert sum(abs(row[2] - row[3]) for row in backtest) < sum(
        abs(mean - r[3]) for r in backtest
    )


def test_demand_forecast_beats_previous_four_weeks_baseline(spark, medium_export):
    pdf = bind_date_params(product_demand_forecast)(spark, medium_export).toPandas()
    error = (pdf.forecast_units - pdf.actual_units).abs().sum()
    assert error < 0.9 * (pdf.previous_units - pdf.actual_units).abs().sum()
    assert pdf.forecast_units.sum() == pytest.approx(pdf.actual_units.sum(), rel=0.25)


def test_cancellation_risk_meets_auc_threshold_and_saves_model(
    spark, medium_export, tmp_path
):
    pdf = bind_date_params(cancellation_risk)(
        spark, medium_export, str(tmp_path)
    ).toPandas()
    assert area_under_curve(pdf, "canceled", "risk") >= 0.66
    assert (tmp_path / "_models" / "cancellation" / "1" / "regression.json").is_file()


def test_repurchase_meets_auc_threshold(spark, medium_export):
    pdf = bind_date_params(customer_repurchase)(spark, medium_export).toPandas()
    assert area_under_curve(pdf, "ordered_again", "probability") >= 0.74


def test_segments_have_low_within_cluster_variance(spark, medium_export):
    pdf = bind_date_params(customer_segments)(spark, medium_export).toPandas()
    features = np.log1p(pdf[["recency_days", "tenure_days", "order_count"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.33 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "days", [[], ["2023-01-01"] * 3, ["2023-01-01", "2023-01-01", "2022-01-01"]]
)
def test_identical_customers_share_segment_on_small_inputs(spark, tmp_path, days):
    orders = [order(None, when=day, customer=str(n)) for n, day in enumerate(days)]
    rows = collect_rows(
        bind_date_params(customer_segments)(spark, write_export(tmp_path, order=orders))
    )
    assert len(rows) == len(days)
    assert (
        len({row[1:] for row in rows})
        == len({row[4] for row in rows})
        == len(set(days))
    )


def assert_valid_recommendations(rows, purchases, top_k):
    products = set().union(*purchases.values())
    by_customer = defaultdict(list)
    for customer, *entry in sorted(rows):
        by_customer[customer].append(entry)
    assert by_customer.keys() <= purchases.keys()
    for customer, bought in purchases.items():
        ranks, recommended, scores = (
            zip(*by_customer[customer]) if by_customer[customer] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(top_k, len(products - bought)) + 1))
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= products - bought
        )
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, medium_export):
    sql = """
        SELECT DISTINCT customer_id, product_id, order_day < DATE '2023-10-01'
        FROM raw_order_item JOIN {{ plans/live_orders }} USING (order_id)
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND order_day IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_past in run_sql(medium_export, sql):
        (train if is_past else holdout)[customer].add(product)
    rows = collect_rows(bind_date_params(product_recommendations)(spark, medium_export))
    assert_valid_recommendations(rows, train, 10)
    buyer_counts = Counter(product for bought in train.values() for product in bought)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: [p for p in ranking[: len(bought) + 10] if p not in bought][:10]
        for c, bought in train.items()
    }
    baseline_hits = sum(
        len(holdout[customer].intersection(top)) for customer, top in baseline.items()
    )
    assert sum(row[2] in holdout[row[0]] for row in rows) > 2 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    products = [str(n) for n in range(2_500)]
    purchases = {"all": set(products), "most": set(products[3:]), "one": {"7"}}
    rows = [
        (customer, product)
        for customer, bought in purchases.items()
        for product in bought
    ]
    result_df = recommend(
        make_df(spark, rows, "customer_id string, product_id string"), 10
    )
    assert_valid_recommendations(collect_rows(result_df), purchases, 10)


def test_category_prediction_beats_majority_class_baseline(spark, medium_export):
    pdf = product_category_fill(spark, medium_export).toPandas()
    labeled = pdf.dropna(subset="known_category")
    assert pdf.predicted_category.isin(labeled.known_category).all()
    baseline_accuracy = labeled.known_category.value_counts(normalize=True).max()
    assert (
        labeled.known_category == labeled.predicted_category
    ).mean() >= baseline_accuracy + 0.3


def test_category_prediction_excludes_own_label(spark, tmp_path):
    products = [(f"k{n}", "soup pot", "Kitchen", None) for n in range(3)]
    products += [(f"g{n}", "rake", "Garden", None) for n in range(2)]
    products += [("odd", "Rake", "Unique", "one of a kind")] * 5 + [
        ("blank", None, None, None)
    ]
    rows = collect_rows(
        product_category_fill(spark, write_export(tmp_path, product=products))
    )
    assert {("odd", "Unique", "Garden"), ("blank", None, "Kitchen")} < set(rows)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    orders = [order(str(n), customer=str(n % 5)) for n in range(200)]
    methods = [(f"m{n}", str(n), "card", None, None) for n in range(5)]
    methods.append(("spare", "3", "card", None, None))
    payments = [
        (str(n), f"m{n % 5}", str(n), str(20 + n % 7), "true") for n in range(5, 200)
    ]
    payments += [
        ("amount", "m0", "0", "9000", "true"),
        ("payer", "m0", "1", "22", "true"),
        ("retry", "m2", "2", "22", "false"),
        ("method", "spare", "3", "22", "true"),
        (None, None, None, "junk", None),
    ]
    export = write_export(
        tmp_path, order=orders, payment_method=methods, payment=payments * 2
    )
    pdf = payment_anomaly_scores(spark, export).toPandas().sort_values("place")
    assert list(pdf.place) == list(range(1, 201)) and np.isfinite(pdf.score).all()
    assert list(pdf.payment_id[:4]) == list(pdf.main_reason[:4])
