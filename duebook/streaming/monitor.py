"""Streaming data quality monitoring for hourly extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.joins import prune_and_prefilter
from duebook.quality.defects import customer_defects, order_defects
from duebook.sources.store import Draft, Store
from duebook.sources.tables import open_tables
from duebook.streaming.runner import AVAILABLE_NOW, Pace, read_feeds, run_stream
from duebook.streaming.state import merge_aggregates, deduplicate_against_table


def stream_defect_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return `extract_defects`: counts of rows and known defects per customer and order extract.

    Rows duplicated by a retry are counted once, even if the duplicate arrives in a later batch.
    """
    name = "extract_defects"
    state_table = "checked_rows"
    signups = open_tables(spark, source)["customers"].select(
        "customer_id", "signup_date"
    )
    dedup_keys = ["row_id", "feed", "extracted_at"]
    checks = _checks()
    flags = [
        F.when(condition, 1).otherwise(0).alias(column)
        for column, condition in checks.items()
    ]

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        keyed_batch = batch.drop("signup_date").withColumn(
            "row_id", F.coalesce("order_id", "customer_id")
        )
        prefiltered_signups = prune_and_prefilter(signups, batch, "customer_id")
        new_rows = deduplicate_against_table(
            draft, state_table, keyed_batch, dedup_keys
        ).join(prefiltered_signups, "customer_id", "left")
        check_results = draft.append(state_table, new_rows.select(*dedup_keys, *flags))
        merge_aggregates(
            draft,
            name,
            check_results,
            ["extracted_at"],
            {column: F.sum(column) for column in checks},
        )

    store = Store(spark, target)
    run_stream(
        name,
        read_feeds(spark, source, ["customer_feed", "order_feed"], pace),
        store,
        apply_batch,
        pace,
    )
    return store[name]


def _checks() -> dict[str, Column]:
    """Map each metric name to the predicate it counts over the combined customer and order feeds."""
    is_customer = F.col("feed") == "customer_feed"
    is_order = F.col("feed") == "order_feed"
    customer_checks = customer_defects()
    order_checks = order_defects()
    return {
        "customer_rows": is_customer,
        "padded_names": is_customer & customer_checks["padded_name"],
        "missing_cities": is_customer & customer_checks["missing_city"],
        "untidy_cities": is_customer
        & (customer_checks["lower_case_city"] | customer_checks["mixed_case_city"]),
        "phone_texts": is_customer & customer_checks["phone_text"],
        "negative_limits": is_customer & customer_checks["negative_limit"],
        "order_rows": is_order,
        "missing_amounts": is_order & order_checks["missing_amount"],
        "early_orders": is_order & order_checks["order_before_signup"],
    }
