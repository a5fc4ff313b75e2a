"""Forecast daily gross merchandise value (GMV) by category, a few weeks ahead.

A single category's daily series is too noisy to estimate seasonality, but all categories share the same pattern.
The forecast is therefore the recent overall order level, times day-of-week and day-of-month factors, times the
ratio of category GMV to total orders. The full history is used, with exponential decay favouring recent days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.analytics.measures import gmv, total_orders
from duebook.analytics.star import StarSchema
from duebook.functions.money import round_total
from duebook.sources.scratch import checkpointed
from duebook.sources.store import Store
from duebook.sources.tables import Source
from duebook.warehouse.model import dim_date

FORECAST = "gmv_forecast"
QUALITY = "gmv_forecast_quality"

# Decay half-lives in days for the seasonal factors, the category share and the order level.
RHYTHM_HALF_LIFE = 365
SHARE_HALF_LIFE = 90
LEVEL_HALF_LIFE = 21

FLAT_DAYS = 28

# Pseudo-count of orders that shrinks each seasonal factor towards 1.
PRIOR_ORDERS = 50


def gmv_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date = date(2026, 6, 3),
    days: int = 28,
) -> DataFrame:
    """Write forecast and actual GMV per category and day for `days` days from `start`.

    Only facts before `start` are used for training. `gmv_forecast_quality` reports the absolute error of
    the forecast and of a flat baseline, the mean of the preceding four weeks.
    """
    facts = (
        StarSchema(spark, source)
        .facts("category")
        .dropna(subset=["category", "order_date_key"])
    )
    daily = checkpointed(
        facts.groupBy("category", F.col("order_date_key").alias("day")).agg(
            total_orders(), gmv()
        )
    )
    history = daily.filter(F.col("day") < start)
    end = start + timedelta(days=days - 1)

    gmv_col = F.col("gmv").cast("double")
    category_stats = history.groupBy("category").agg(
        _decayed_sum(gmv_col, start, SHARE_HALF_LIFE).alias("recent_gmv"),
        (
            F.sum(F.when(_age_in_days(start) <= FLAT_DAYS, gmv_col).otherwise(0))
            / FLAT_DAYS
        ).alias("flat_gmv"),
    )
    forecast = (
        category_stats.withColumn(
            "day", F.explode(F.sequence(F.lit(start), F.lit(end)))
        )
        .join(_compute_day_weights(spark, history, start, end), "day")
        .join(daily, ["category", "day"], "left")
        .select(
            "category",
            "day",
            round_total("gmv").alias("actual_gmv"),
            F.greatest(F.col("recent_gmv") * F.col("weight"), F.lit(0.0)).alias(
                "forecast_gmv"
            ),
            "flat_gmv",
        )
    )
    with Store(spark, target).update() as txn:
        saved_forecast = txn.replace(FORECAST, forecast)
        txn.replace(
            QUALITY,
            saved_forecast.agg(_absolute_error("forecast"), _absolute_error("flat")),
        )
    return saved_forecast.drop("flat_gmv")


def _compute_day_weights(
    spark: SparkSession, history: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each day's `weight`: its expected orders divided by past orders, decayed like category GMV.

    The window functions run over the date dimension, which has only one row per day.
    """
    orders = F.col("orders")
    global_window = Window.partitionBy()

    def seasonal_factor(expected: Column, partition_col: str) -> Column:
        window = Window.partitionBy(partition_col)
        expected_orders = _decayed_sum(expected, start, RHYTHM_HALF_LIFE).over(window)
        actual_orders = _decayed_sum(orders, start, RHYTHM_HALF_LIFE).over(window)
        return (actual_orders + PRIOR_ORDERS) / (expected_orders + PRIOR_ORDERS)

    def decayed_total(value: Column, half_life: int) -> Column:
        return _decayed_sum(value, start, half_life).over(global_window)

    level = F.try_divide(
        decayed_total(orders, LEVEL_HALF_LIFE),
        decayed_total(F.col("rhythm"), LEVEL_HALF_LIFE),
    )
    return (
        dim_date(spark, history.agg(F.min("day")).first()[0] or start, end)
        .withColumnsRenamed({"day": "day_of_month", "date_key": "day"})
        .join(history.groupBy("day").agg(F.sum(orders).alias("orders")), "day", "left")
        .repartition(1)
        .withColumn("orders", F.when(F.col("day") < start, F.zeroifnull(orders)))
        .withColumn(
            "month_mean", F.avg(orders).over(Window.partitionBy("year", "month"))
        )
        .withColumn("rhythm", seasonal_factor(F.col("month_mean"), "day_of_week"))
        .withColumn(
            "rhythm",
            F.col("rhythm")
            * seasonal_factor(F.col("month_mean") * F.col("rhythm"), "day_of_month"),
        )
        .select(
            "day",
            F.try_divide(
                level * F.col("rhythm"), decayed_total(orders, SHARE_HALF_LIFE)
            ).alias("weight"),
        )
    )


def _age_in_days(start: date) -> Column:
    return F.datediff(F.lit(start), "day")


def _decayed_sum(value: Column, start: date, half_life: int) -> Column:
    """Return an aggregate that sums `value` over all days before `start`, with exponential decay by age."""
    return F.sum(
        F.when(
            _age_in_days(start) > 0, value * F.pow(0.5, _age_in_days(start) / half_life)
        ).otherwise(0)
    )


def _absolute_error(method: str) -> Column:
    return F.sum(F.abs(F.col("actual_gmv") - F.col(f"{method}_gmv"))).alias(
        f"{method}_error"
    )
