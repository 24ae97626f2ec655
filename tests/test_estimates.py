"""Tests that compare the approximate reports with exact results from DuckDB."""

import math

import pytest

from tests.compare import run_sql, collect_rows
from tillhouse.reports import baskets, estimates

PURCHASES_SQL = """(
    SELECT * FROM raw_order_item JOIN {{ plans/live_orders }} USING (order_id)
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
)"""


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(approx, exact):
    assert approx.keys() == exact.keys()
    errors = [(abs(approx[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(5, 0.15 * count) for error, count in errors)
    outlier_count = sum(error > max(2, 0.06 * count) for error, count in errors)
    assert outlier_count <= math.ceil(0.01 * len(errors))


def test_product_buyers(spark, export):
    sql = f"""
        SELECT product_id, period, count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_day, '%Y'), 'all']) AS period FROM {PURCHASES_SQL})
        WHERE order_day IS NOT NULL GROUP BY ALL
    """
    approx = collect_rows(estimates.approx_product_buyers(spark, export))
    assert min(row[2] for row in approx) >= 1
    assert_close_counts(
        *[{row[:2]: row[2] for row in rows} for rows in (approx, run_sql(export, sql))]
    )


def test_rolling_buyers(spark, export):
    sql = """
        WITH visit AS (
            SELECT DISTINCT order_day AS seen, customer_id FROM {{ plans/live_orders }}
            WHERE customer_id IS NOT NULL
        )
        SELECT last_day, count(DISTINCT customer_id) FILTER (seen = last_day),
               count(DISTINCT customer_id) FILTER (seen > last_day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT seen AS last_day FROM visit)
        JOIN visit ON seen BETWEEN last_day - 27 AND last_day GROUP BY last_day
    """
    results = collect_rows(estimates.approx_rolling_buyers(spark, export)), run_sql(
        export, sql
    )
    assert_close_counts(
        *[{(r[0], i): r[i] for r in rows for i in (1, 2, 3)} for rows in results]
    )


def test_amount_percentiles(spark, export):
    sql = """
        SELECT currency_code, strftime(order_day, '%Y-%m'), list(amount ORDER BY amount)
        FROM {{ plans/live_orders }} WHERE amount IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in run_sql(export, sql)}
    approx = collect_rows(estimates.approx_amount_percentiles(spark, export))
    assert {row[:2]: row[2] for row in approx} == {
        key: len(group) for key, group in exact.items()
    }
    for currency, month, size, *values in approx:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                n
                for n, amount in enumerate(exact[currency, month], 1)
                if amount == value
            ]
            assert any(
                abs(rank - quantile * size) <= 0.002 * size + 1 for rank in ranks
            )


def test_heavy_products(spark, export):
    sql = "SELECT product_id, count(*) FROM raw_order_item WHERE product_id IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_products(spark, export)),
        dict(run_sql(export, sql)),
    )


def test_heavy_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    lines_df = spark.range(600_000).selectExpr(
        "string(if(id % 9 = 0, id % 100, id)) AS product_id"
    )
    lines_df.write.parquet(str(tmp_path / "raw_order_item.parquet"))
    exact = dict(collect_rows(lines_df.groupBy("product_id").count()))
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_products(spark, str(tmp_path))), exact
    )


def assert_heavy_hitters(approx, exact):
    total = sum(exact.values())
    assert {row[0] for row in approx} >= {
        key for key, n in exact.items() if n > 0.001 * total
    }
    for product, estimate, line_count in approx:
        assert line_count == total
        assert abs(estimate - exact[product]) <= 0.0005 * total <= exact[product]


def test_similar_products(spark, export):
    sql = f"""
        WITH buyer AS (
            SELECT *, count(*) OVER (PARTITION BY product_id) AS size
            FROM (SELECT DISTINCT product_id, customer_id FROM {PURCHASES_SQL}) QUALIFY size >= 5
        )
        SELECT a.product_id, b.product_id, count(*),
               count(*) / (a.size + b.size - count(*)) AS overlap
        FROM buyer AS a JOIN buyer AS b USING (customer_id) WHERE a.product_id < b.product_id
        GROUP BY a.product_id, b.product_id, a.size, b.size HAVING overlap >= 0.3
    """
    expected = set(run_sql(export, sql))
    actual = collect_rows(baskets.similar_products(spark, export))
    assert sorted(actual) == sorted(expected) != []


def test_communities_have_high_modularity(spark, medium_export):
    edges = run_sql(medium_export, "SELECT #1, #2, #3 FROM {{ reports/product_pairs }}")
    rows = collect_rows(baskets.product_communities(spark, medium_export))
    assert sorted(row[0] for row in rows) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    total_weight = sum(edge[2] for edge in edges)
    modularity = 0
    for community_id, size in {row[1:] for row in rows}:
        members = {row[0] for row in rows if row[1] == community_id}
        assert (community_id, size) == (min(members), len(members))
        endpoint_counts = [
            ((a in members) + (b in members), weight) for a, b, weight in edges
        ]
        internal_weight = sum(w for n, w in endpoint_counts if n == 2)
        degree = sum(n * w for n, w in endpoint_counts)
        modularity += (
            internal_weight / total_weight - (degree / (2 * total_weight)) ** 2
        )
    assert modularity >= 0.53
