"""Merchant reports. Facts are aggregated before the merchant join to avoid skew from high-volume merchants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.analytics.measures import gmv, interest_revenue, total_orders
from duebook.analytics.star import StarSchema
from duebook.functions.money import round_total, percent_of
from duebook.functions.times import is_weekend, timestamp_literal, month_start
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.operators.running import rank_descending
from duebook.schemas import MONEY_TOTAL
from duebook.sources.feeds import read_feed, latest_changes
from duebook.sources.store import publish_table
from duebook.sources.tables import Source, Tables, open_tables


def merchant_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and GMV per merchant, including unknown and null merchant IDs."""
    star = StarSchema(spark, source)
    sales = star.facts().groupBy("merchant_id").agg(total_orders(), gmv())
    enriched_sales = sales.join(star.merchants(), "merchant_id", "left")
    return enriched_sales.select(
        "merchant_id", "merchant_name", "category", "orders", "gmv"
    )


def merchant_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's peak hour on weekdays and on weekends, breaking ties by earliest hour."""
    return (
        StarSchema(spark, source)
        .facts()
        .dropna(subset=["merchant_id", "order_time"])
        .groupBy(
            "merchant_id",
            is_weekend("order_time").alias("is_weekend"),
            F.hour("order_time").alias("hour"),
        )
        .agg(total_orders())
        .groupBy("merchant_id", "is_weekend")
        .agg(
            F.max_by("hour", F.struct("orders", -F.col("hour"))).alias("peak_hour"),
            F.max("orders").alias("peak_orders"),
            F.sum("orders").alias("orders"),
        )
    )


def merchant_rank_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Rank known merchants within each year by GMV, interest and commission.

    Ties share a rank. `rank_shift` is the number of places gained since the previous calendar year.
    """
    star = StarSchema(spark, source)
    revenues = (
        star.facts()
        .dropna(subset="order_time")
        .groupBy(F.year("order_time").alias("year"), "merchant_id")
        .agg(gmv(), interest_revenue().alias("interest"))
        .join(star.merchants(), "merchant_id")
        .withColumn(
            "commission",
            round_total(percent_of(F.col("gmv"), F.col("commission_rate"))),
        )
        .unpivot(
            ["year", "merchant_id"],
            ["gmv", "interest", "commission"],
            "measure",
            "revenue",
        )
    )
    ranked_df = rank_descending(
        revenues,
        "revenue",
        "revenue_rank",
        ["measure", "year"],
        star.merchants().count(),
    )
    previous_year_window = (
        Window.partitionBy("measure", "merchant_id")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        ranked_df.select("measure", "year", "merchant_id", "revenue", "revenue_rank")
        .withColumn("previous_rank", F.max("revenue_rank").over(previous_year_window))
        .withColumn("rank_shift", F.col("previous_rank") - F.col("revenue_rank"))
    )


def merchant_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each known merchant's monthly sales, lender commission and payout, partitioned by month.

    Commission and payout are null when a merchant has no commission rate, so nothing is paid out by default.
    """
    star = StarSchema(spark, source)
    commission = percent_of(F.col("gmv"), F.col("commission_rate")).cast(MONEY_TOTAL)
    statements = (
        star.facts()
        .dropna(subset="order_time")
        .groupBy("merchant_id", month_start("order_time").alias("month"))
        .agg(total_orders(), gmv())
        .join(star.merchants().select("merchant_id", "commission_rate"), "merchant_id")
        .withColumns(
            {
                "commission": commission,
                "payout": (F.col("gmv") - commission).cast(MONEY_TOTAL),
            }
        )
        .drop("commission_rate")
    )
    return publish_table(
        statements, target, "merchant_statements", partition_by="month"
    )


def commission_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the point-in-time and current commission rates for each order in the change feed.

    The merchant dimension stores only the latest rate; `commission_gap` is the resulting error in the
    order's commission. An order with a null date is treated as predating all rate changes.
    """
    tables = open_tables(spark, source)
    placed_at = F.coalesce("order_date", timestamp_literal(datetime.min))
    rates_as_of_order = F.filter("rates", lambda rate: rate["since"] <= placed_at)
    gap = percent_of(F.col("total_amount"), F.col("rate_now") - F.col("rate_then"))
    return (
        null_safe_join(
            latest_changes(tables, "loan_orders"),
            _build_rate_histories(tables),
            ["merchant_id"],
            "left",
        )
        .withColumn(
            "rate_then",
            F.try_element_at(rates_as_of_order, F.lit(-1))["commission_rate"],
        )
        .withColumn("rate_now", F.try_element_at("rates", F.lit(-1))["commission_rate"])
        .select(
            "order_id",
            "merchant_id",
            "rate_then",
            "rate_now",
            gap.cast(MONEY_TOTAL).alias("commission_gap"),
        )
    )


def _build_rate_histories(tables: Tables) -> DataFrame:
    """Build a chronological `rates` array per merchant: the snapshot rate, then at most one rate per extract."""
    return (
        union_all([tables["merchants"], read_feed(tables, "merchants")])
        .withColumn(
            "since", F.coalesce("extracted_at", timestamp_literal(datetime.min))
        )
        .groupBy("merchant_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("since", "commission_rate"))).alias(
                "rates"
            )
        )
    )
