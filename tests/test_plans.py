"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tests.compare import assert_same_rows
from tillhouse.operators.joins import skew_join, skew_left_join, semi_join
from tillhouse.plans import gold
from tillhouse.plans.silver import SILVER_LINES, silver_lines
from tillhouse.reports.products import monthly_top_products, product_weekly_by_year
from tillhouse.session import HOT_KEY_ROWS_CONF
from tillhouse.sources.lake import InputTables


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows share a key, and lower the skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
            HOT_KEY_ROWS_CONF: 1_000,
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(skewed, final_plan):
    counts_df = skewed.groupBy("key").count()
    aggs = [F.max("payload"), F.max("count")]
    assert "skew=true" not in final_plan(skewed.join(counts_df, "key").agg(*aggs))
    assert "skew=true" in final_plan(skew_join(skewed, counts_df, "key").agg(*aggs))


def test_semi_join_splits_hot_key_when_followed_by_aggregation(skewed, final_plan):
    distinct_df = semi_join(skewed, skewed, "key").distinct()
    assert "skew=true" in final_plan(distinct_df.agg(count("*")))


def get_max_task_share(df):
    partition_sizes = df.groupBy(spark_partition_id()).count().toPandas()["count"]
    return partition_sizes.max() / partition_sizes.sum()


def test_skew_left_join_balances_hot_key_with_duplicates_on_both_sides(spark):
    key = when(col("id") < 3_000, 0).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(0, 60_000, 1, 1).select(key, lit(1).alias(n)) for n in "lr"
    )
    joined_df = skew_left_join(left, right, "key")
    assert (
        joined_df.count() == 3_000**2 + 57_000 and get_max_task_share(joined_df) < 0.25
    )


def test_skew_left_join_salts_hot_key_on_right_side(spark, skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    left = spark.range(1_000).toDF("key")
    assert get_max_task_share(left.join(skewed, "key", "left")) > 0.9
    assert get_max_task_share(skew_left_join(left, skewed, "key")) < 0.25


def test_silver_respects_broadcast_threshold_and_avoids_python_udfs(
    spark, small_export, configure, final_plan
):
    inputs = InputTables(spark, small_export)
    assert (
        final_plan(silver_lines(inputs["order_item"], inputs)).count(
            "BroadcastHashJoin"
        )
        == 4
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = final_plan(silver_lines(inputs["order_item"], inputs))
    assert not re.search("Broadcast|Python|Cartesian|SinglePartition", plan)


def test_top_products_prunes_scan_and_avoids_global_sort(
    spark, small_export, configure, final_plan
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    lines_df = gold.open_lake_with_silver(spark, small_export, None).read(
        "silver", SILVER_LINES
    )
    plan = final_plan(gold.top_products_last_month(lines_df))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert (
        "EqualTo(order_month," in plan and "Not(EqualTo(order_status,Canceled))" in plan
    )
    assert "order_amount" not in plan


def test_product_reports_on_lake_read_silver_instead_of_joining(
    spark, small_export, final_plan
):
    lake = gold.open_lake_with_silver(spark, small_export, None)
    from_silver_df = product_weekly_by_year(spark, lake.root)
    assert "Join" not in final_plan(from_silver_df)
    assert_same_rows(from_silver_df, product_weekly_by_year(spark, small_export))


def test_monthly_top_products_applies_group_limit_before_shuffle(
    spark, small_export, final_plan
):
    plan = final_plan(monthly_top_products(spark, small_export))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
