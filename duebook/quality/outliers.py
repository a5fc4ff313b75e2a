"""Per-merchant outlier limits derived from installment amounts, as an alternative to one fixed limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import divide_amount
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.schemas import MONEY_TOTAL
from duebook.sources.scratch import checkpointed, materialized
from duebook.sources.tables import Source, open_tables

# An amount is an outlier only if it exceeds the limit by more than this, to allow for floating-point error.
TOLERANCE = 0.001


def outlier_limits(
    spark: SparkSession, source: Source, deviations: float = 3.0
) -> DataFrame:
    """Compute an upper limit for each merchant's positive installment amounts by iterative sigma clipping.

    The limit is `deviations` standard deviations above the mean, on a log scale. Amounts above it
    are removed and the limit is recomputed until no outliers remain. Each iteration reads a table
    of distinct amounts, and only for the merchants that haven't converged.
    """
    tables = open_tables(spark, source)
    plan_merchants = (
        tables["payment_plans"]
        .join(tables["loan_orders"], "order_id")
        .dropna(subset="merchant_id")
    )
    amount_counts = checkpointed(
        tables["installments"]
        .select("plan_id", F.col("monthly_payment_amount").alias("amount"))
        .filter(F.col("amount") > 0)
        .join(plan_merchants, "plan_id")
        .groupBy("merchant_id", "amount")
        .agg(F.count("*").alias("times"))
    )
    unconverged = amount_counts.groupBy("merchant_id").agg(
        F.sum("times").alias("installments"),
        F.log(F.min("amount")).alias("centre"),
        F.lit(float("inf")).alias("upper_limit"),
    )
    has_converged = F.col("largest") <= F.col("upper_limit") + TOLERANCE
    converged = []
    while True:
        limits = materialized(_recompute_limits(amount_counts, unconverged, deviations))
        converged.append(limits.filter(has_converged))
        unconverged = limits.filter(~has_converged)
        if unconverged.isEmpty():
            break
    outlier_count = (F.col("installments") - F.col("kept")).alias("outliers")
    return union_all(converged).select(
        "merchant_id", "installments", outlier_count, "upper_limit", "mean_kept"
    )


def _recompute_limits(
    amount_counts: DataFrame, limits: DataFrame, deviations: float
) -> DataFrame:
    """Recompute each merchant's statistics and limit from the amounts within its current limit."""
    # Shifting by a value near the mean keeps the variance numerically stable for nearly equal amounts.
    offset = F.log("amount") - F.col("centre")
    weight = F.col("times")
    mean_offset = F.sum(offset * weight) / F.sum(weight)
    variance = F.greatest(
        F.sum(offset * offset * weight) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    log_mean = F.first("centre") + mean_offset
    return (
        null_safe_join(amount_counts, limits, ["merchant_id"])
        .filter(F.col("amount") <= F.col("upper_limit") + TOLERANCE)
        .groupBy("merchant_id", "installments")
        .agg(
            F.sum(weight).alias("kept"),
            F.max("amount").alias("largest"),
            log_mean.alias("centre"),
            F.exp(log_mean + deviations * F.sqrt(variance)).alias("upper_limit"),
            divide_amount(
                F.sum(F.col("amount") * weight).cast(MONEY_TOTAL), F.sum(weight)
            ).alias("mean_kept"),
        )
    )
