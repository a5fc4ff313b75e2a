"""Vintage analysis of missed payment deadlines by loan origination month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import AS_OF, GRACE_PERIOD
from duebook.functions.times import (
    timestamp_literal,
    month_start,
    calendar_months_between,
)
from duebook.plans.balances import join_plans_to_orders
from duebook.plans.ledger import dated_payments
from duebook.sources.tables import Source, open_tables


def vintage_curves(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Compute the cumulative share of plans that have missed a deadline, by order month and age in months.

    An installment's deadline is its due date plus `grace`. A plan that misses a deadline still counts
    as bad even if it is paid later.
    """
    tables = open_tables(spark, source)
    missed_installments = _installments_past_deadline(
        spark, tables, as_of, grace
    ).filter("is_missed")
    first_misses = missed_installments.groupBy("plan_id").agg(
        F.min("deadline").alias("first_miss")
    )
    max_age = calendar_months_between("vintage", F.lit(as_of - timedelta(days=1)))
    return (
        join_plans_to_orders(tables)
        .filter(F.col("order_date") < timestamp_literal(as_of))
        .join(first_misses, "plan_id", "left")
        .groupBy(
            month_start("order_date").alias("vintage"),
            calendar_months_between("order_date", "first_miss").alias("bad_from"),
        )
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
        .groupBy("vintage", "age")
        .agg(
            F.sum("count").alias("plans"),
            F.sum(
                F.when(F.col("bad_from") <= F.col("age"), F.col("count")).otherwise(0)
            ).alias("bad_plans"),
        )
        .withColumn("bad_share", F.col("bad_plans") / F.col("plans"))
    )


def first_payment_defaults(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Compute the share of plans that missed their first deadline, by merchant and order month.

    Borrowers who miss the first installment often never intended to pay, so this can signal fraud at
    a merchant months before its balances do. Only plans whose first deadline has passed are counted.
    """
    tables = open_tables(spark, source)
    first_missed_deadline = F.min(F.when(F.col("is_missed"), F.col("deadline")))
    return (
        _installments_past_deadline(spark, tables, as_of, grace)
        .groupBy("plan_id")
        .agg((first_missed_deadline == F.min("deadline")).alias("is_default"))
        .join(join_plans_to_orders(tables), "plan_id")
        .groupBy("merchant_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("plans"), F.count_if("is_default").alias("defaults"))
        .withColumn("default_share", F.col("defaults") / F.col("plans"))
    )


def _installments_past_deadline(
    spark: SparkSession, source: Source, as_of: date, grace: timedelta
) -> DataFrame:
    """Return one row per installment whose `deadline` has passed, flagged `is_missed` if not fully paid by then."""
    deadline = F.col("due_date") + F.lit(grace)
    is_on_time = F.col("payment_date") <= deadline
    return (
        dated_payments(spark, source, period=is_on_time)
        .filter(F.col("due_date") < timestamp_literal(as_of) - F.lit(grace))
        .groupBy("installment_id", "plan_id", "cents_due", deadline.alias("deadline"))
        .agg(
            (
                F.sum(F.when(is_on_time, F.col("cents_paid")).otherwise(0))
                < F.col("cents_due")
            ).alias("is_missed")
        )
    )
