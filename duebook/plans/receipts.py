"""Cash collections by payment method, and payment delay statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.cleaning.rules import repair_payment_dates
from duebook.functions.money import total
from duebook.functions.times import month_start
from duebook.sources.tables import Source, Tables, open_tables

PERCENTILES = (50, 90, 99)


def payment_method() -> Column:
    """Return the payment method, trimmed and lowercased, as `method`."""
    return F.lower(F.trim("payment_method")).alias("method")


def monthly_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate collections by month and payment method, including the amount paid late and the distinct plan count."""
    return (
        _payments_with_delay(open_tables(spark, source))
        .groupBy(month_start("payment_date").alias("month"), payment_method())
        .agg(
            F.count("*").alias("payments"),
            total("amount_paid").alias("amount"),
            total(F.when(F.col("delay") > 0, F.col("amount_paid"))).alias(
                "late_amount"
            ),
            F.count_distinct("plan_id").alias("plans"),
        )
    )


def payment_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute payment delay percentiles in days (negative if early) by due month and loan duration.

    Delays are whole days, so a histogram is compact and, unlike a quantile sketch, exact. Each
    percentile is the smallest delay whose cumulative share of payments reaches that percentage.
    """
    tables = open_tables(spark, source)
    group_keys = ["due_month", "duration_months"]
    histogram = (
        _payments_with_delay(tables)
        .filter((F.col("amount_paid") > 0) & F.col("delay").isNotNull())
        .join(tables["payment_plans"], "plan_id", "left")
        .withColumn("due_month", month_start("due_date"))
        .groupBy(*group_keys, "delay")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("delay")),
            "payments": F.sum("count").over(group_window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("payments") * percent, F.col("delay"))
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return cumulative.groupBy(*group_keys, "payments").agg(*percentiles)


def _payments_with_delay(tables: Tables) -> DataFrame:
    """Return cleaned repayments with their plan ID, due date and `delay` in calendar days."""
    payments = repair_payment_dates(
        tables["repayments_log"], tables["installments"], keep=["plan_id", "due_date"]
    )
    return payments.withColumn("delay", F.datediff("payment_date", "due_date"))
