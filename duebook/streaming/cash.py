"""Streaming aggregation of repayments into daily cash collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.plans.receipts import payment_method
from duebook.sources.store import Draft, Store
from duebook.sources.tables import read_stream
from duebook.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from duebook.streaming.state import merge_aggregates, register_new_ids


def stream_daily_collections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return `daily_collections`: the amounts received and reversed per day and payment method.

    These totals are for reconciliation against payment provider statements, so repayments are counted as
    logged, with or without a matching installment. Redelivered repayments are deduplicated. Daily totals
    are never finalized, so a repayment may arrive arbitrarily late.
    """
    name = "daily_collections"
    amount = F.col("amount_paid")
    aggregations = {
        "payments": F.sum("payments"),
        "received": total("received"),
        "reversed": total("reversed"),
    }

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        entries = register_new_ids(
            draft, "collected_repayments", batch, "repayment_id"
        ).select(
            F.col("payment_date").cast("date").alias("day"),
            payment_method(),
            F.lit(1).alias("payments"),
            F.when(amount > 0, amount).alias("received"),
            F.when(amount < 0, -amount).alias("reversed"),
        )
        merge_aggregates(draft, name, entries, ["day", "method"], aggregations)

    store = Store(spark, target)
    run_stream(
        name,
        read_stream(spark, source, "repayments_log", pace.files_per_batch),
        store,
        apply_batch,
        pace,
    )
    return store[name]
