"""Detect duplicate records with different ids: double charges and double submissions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.times import time_bucket
from duebook.operators.chains import sessionize_buckets
from duebook.operators.joins import null_safe_join
from duebook.operators.keys import find_invalid_keys
from duebook.sources.scratch import checkpointed, materialized
from duebook.sources.tables import Source, scan_table

DUPLICATE_WINDOW = timedelta(minutes=5)


def duplicate_repayments(
    spark: SparkSession, source: Source, gap: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return likely double charges, each with the id of the original repayment.

    Positive repayments with the same installment, amount and method form a session as long as each is
    within `gap` of the previous one. The first in a session is the original and the rest are duplicates.
    """
    repayments = scan_table(spark, source, "repayments_log").dropna(
        subset="installment_id"
    )
    match_cols = ["installment_id", "amount_paid", "payment_method"]
    charges = repayments.filter(F.col("amount_paid") > 0)
    return find_duplicates(
        charges, "repayment_id", match_cols, "payment_date", gap
    ).drop("payment_method")


def duplicate_orders(
    spark: SparkSession, source: Source, gap: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return likely duplicate order submissions, each with the id of the original order.

    Cleaning keeps them, so they inflate sales until they are cancelled. Positive orders with the same
    customer, merchant and amount form a session as long as each is within `gap` of the previous one.
    """
    orders = scan_table(spark, source, "loan_orders").dropna(subset="customer_id")
    match_cols = ["customer_id", "merchant_id", "total_amount"]
    return find_duplicates(
        orders.filter(F.col("total_amount") > 0),
        "order_id",
        match_cols,
        "order_date",
        gap,
    )


def find_duplicates(
    df: DataFrame, key: str, match_cols: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return rows that match an earlier row on `match_cols` within `gap`, with their session's `original_id`.

    Matching is null-safe, the lower id wins timestamp ties, and rows with a null timestamp are ignored.
    """
    candidates = _filter_duplicate_candidates(
        df.dropna(subset=time_col), match_cols
    ).withColumn("cell", time_bucket(F.col(time_col), gap))
    buckets = candidates.groupBy(*match_cols, "cell").agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.min(F.struct(time_col, key))[key].alias("first_id"),
        F.count("*").alias("rows"),
    )
    buckets_with_duplicates = (
        sessionize_buckets(buckets, match_cols, gap, label=F.col("first_id"))
        .filter((F.col("rows") > 1) | (F.col("chain") != F.col("first_id")))
        .select(*match_cols, "cell", F.col("chain").alias("original_id"))
    )
    return (
        null_safe_join(candidates, buckets_with_duplicates, [*match_cols, "cell"])
        .filter(F.col(key) != F.col("original_id"))
        .select(key, "original_id", *match_cols, time_col)
    )


def _filter_duplicate_candidates(df: DataFrame, match_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose `match_cols` hash is unique. This removes most rows while shuffling only hashes."""
    hashed = df.withColumn("look", F.xxhash64(*match_cols))
    duplicate_hashes = materialized(
        find_invalid_keys(hashed, "look").select(F.col("key_value").alias("look"))
    )
    return checkpointed(hashed.join(duplicate_hashes, "look", "left_semi").drop("look"))
