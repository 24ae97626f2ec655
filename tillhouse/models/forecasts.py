"""Order volume and product demand forecasts. Each uses only data from before its origin date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.dates import today
from tillhouse.functions.readings import number
from tillhouse.operators.joins import skew_join
from tillhouse.orders import daily_order_counts, live_orders
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28

_YEAR_DAYS = 364
_WEEKDAY_HISTORY_WEEKS = 52
# Smoothing: last year's seasonal change gets half weight when based on this many orders.
_SEASON_PRIOR_ORDERS = 50
_DEMAND_HALF_LIFE_DAYS = 180


def daily_order_forecast(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Forecast daily live orders for 28 days from the run date, and backtest the previous 28.

    Each forecast is the mean of the last four weeks, multiplied by a day-of-week factor from the
    last year and a seasonal factor from the same period a year earlier.
    """
    run_date = run_date or today()
    origins = [run_date - timedelta(HORIZON_DAYS), run_date]
    history_start = origins[0] - timedelta(_YEAR_DAYS + HORIZON_DAYS)
    day = col("order_day")
    origin = col("origin_day")
    # The map holds at most 420 daily counts, regardless of order volume.
    history = (
        daily_order_counts(InputTables(spark, data_dir)["order"])
        .filter((day >= history_start) & (day < run_date))
        .agg(map_from_entries(collect_list(struct(day, "order_count"))).alias("counts"))
    )

    def count_on(date_col: Column) -> Column:
        return coalesce(try_element_at("counts", date_col), lit(0))

    def mean(start: Column, num_days: int, step: int = 1) -> Column:
        offsets = sequence(lit(0), lit((num_days - 1) * step), lit(step))
        total = aggregate(
            offsets, lit(0.0), lambda acc, offset: acc + count_on(start + offset)
        )
        return total / num_days

    level = mean(origin - HORIZON_DAYS, HORIZON_DAYS)
    year_start = origin - 7 * _WEEKDAY_HISTORY_WEEKS
    weekday_mean = mean(
        year_start + datediff(day, origin) % 7, _WEEKDAY_HISTORY_WEEKS, step=7
    )
    weekday_factor = try_divide(
        weekday_mean, mean(year_start, 7 * _WEEKDAY_HISTORY_WEEKS)
    )
    prior = _SEASON_PRIOR_ORDERS / HORIZON_DAYS
    last_year_level = mean(origin - _YEAR_DAYS - HORIZON_DAYS, HORIZON_DAYS)
    last_year_centered_mean = mean(day - _YEAR_DAYS - 10, 21)
    has_history = mean(origin - _YEAR_DAYS - HORIZON_DAYS, 7) > 0
    seasonal_factor = when(
        has_history, (last_year_centered_mean + prior) / (last_year_level + prior)
    ).otherwise(1.0)
    return (
        history.withColumn("origin_day", explode(lit(origins)))
        .withColumn("ahead", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .withColumn("order_day", date_add(origin, "ahead"))
        .select(
            origin,
            day,
            (level * coalesce(weekday_factor, lit(1.0)) * seasonal_factor).alias(
                "forecast"
            ),
            when(day < run_date, count_on(day)).alias("actual"),
        )
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, origin: date | None = None
) -> DataFrame:
    """Return forecast and actual units per product for the 28 days from `origin`.

    Four weeks of data is too sparse for a slow-moving product, but enough for the whole shop. The
    forecast is therefore top-down: total units from the last four weeks are allocated in proportion
    to each product's exponentially decayed sales history.
    The origin defaults to today; pass an earlier date to run a backtest.
    """
    inputs = InputTables(spark, data_dir)
    order_ages = (
        live_orders(inputs["order"])
        .groupBy("order_id")
        .agg(datediff(lit(origin or today()), F.min("order_day")).alias("age"))
    )
    order_items = (
        inputs["order_item"]
        .dropna(subset="product_id")
        .select("order_id", "product_id", number("quantity").alias("units"))
        .filter(col("units") > 0)
    )
    age, units = col("age"), col("units")

    def sum_units_between(min_age: int, max_age: int) -> Column:
        return F.sum(when(age.between(min_age, max_age), units).otherwise(0))

    product_sales = materialize(
        skew_join(order_items, order_ages, "order_id")
        .groupBy("product_id")
        .agg(
            sum_units_between(1, HORIZON_DAYS).alias("previous_units"),
            sum_units_between(1 - HORIZON_DAYS, 0).alias("actual_units"),
            F.sum(
                when(age > 0, units * F.pow(0.5, age / _DEMAND_HALF_LIFE_DAYS))
            ).alias("faded"),
        )
        .dropna(subset="faded")
    )
    scale = product_sales.select(
        try_divide(F.sum("previous_units"), F.sum("faded"))
    ).scalar()
    forecast = coalesce(col("faded") * scale, lit(0.0))
    return product_sales.withColumn("forecast_units", forecast).drop("faded")
