"""Streaming sales metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import LOOKBACK
from duebook.functions.money import coalesce_zero, total
from duebook.functions.times import hour_start, time_bucket
from duebook.operators.chains import sessionize_buckets
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.operators.running import rank_descending
from duebook.sources.store import Draft, Store
from duebook.sources.tables import open_tables, read_stream
from duebook.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from duebook.streaming.state import merge_aggregates, upsert_versions, register_new_ids


def stream_hourly_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return `hourly_sales`: order counts and amounts per merchant and clock hour.

    Each order is deduplicated to its earliest version and counted in the hour of its `order_date`, however
    late it arrives. `late_orders` counts orders extracted outside the hourly load's lookback window.
    """

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        changes = upsert_versions(
            draft, "first_order_versions", batch, "order_id", "earliest"
        )
        is_late = F.col("extracted_at") > F.col("order_date") + F.lit(LOOKBACK)
        deltas = changes.dropna(subset="order_date").select(
            hour_start(F.col("order_date")).alias("hour_start"),
            "merchant_id",
            *_signed_sales(),
            F.when(is_late, F.col("sign")).otherwise(0).alias("late_orders"),
        )
        aggregations = _sales_totals() | {"late_orders": F.sum("late_orders")}
        merge_aggregates(
            draft,
            "hourly_sales",
            deltas,
            ["hour_start", "merchant_id"],
            aggregations,
            F.col("orders") == 0,
        )

    store = Store(spark, target)
    run_stream(
        "hourly_sales",
        read_stream(spark, source, "order_feed", pace.files_per_batch),
        store,
        apply_batch,
        pace,
    )
    return store["hourly_sales"]


def stream_merchant_leaderboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return `merchant_leaderboard`: merchants ranked by the total amount of incoming orders.

    Each order is deduplicated to its latest version. An update retracts the previous amount, even if
    it belonged to a different merchant. Ties share a rank.
    """
    merchants = open_tables(spark, source)["merchants"]

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        changes = upsert_versions(
            draft, "last_order_versions", batch, "order_id", "latest"
        )
        deltas = changes.dropna(subset="merchant_id").select(
            "merchant_id", *_signed_sales()
        )
        merge_aggregates(
            draft,
            "merchant_sales",
            deltas,
            ["merchant_id"],
            _sales_totals(),
            F.col("orders") == 0,
        )
        sales = draft["merchant_sales"]
        ranked = rank_descending(
            sales, "amount", "amount_rank", largest_group=sales.count()
        )
        columns = ["merchant_id", "merchant_name", "orders", "amount", "amount_rank"]
        draft.replace(
            "merchant_leaderboard",
            ranked.join(merchants, "merchant_id", "left").select(*columns),
        )

    store = Store(spark, target)
    feed = read_stream(spark, source, "order_feed", pace.files_per_batch)
    run_stream("merchant_leaderboard", feed, store, apply_batch, pace)
    return store["merchant_leaderboard"]


def stream_order_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Update and return `order_sessions`: each customer's sessions of consecutive orders at most `gap` apart.

    A late order can extend an adjacent stored session or merge two of them. Sessions outside the batch's
    time range for that customer aren't recomputed. Redelivered orders are deduplicated.
    """
    name = "order_sessions"
    merge_keys = ["customer_id", "session_start"]

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        orders = register_new_ids(draft, "session_orders", batch, "order_id")
        single_order_sessions = orders.dropna(
            subset=["customer_id", "order_date"]
        ).select(
            "customer_id",
            F.col("order_date").alias("session_start"),
            F.col("order_date").alias("session_end"),
            F.lit(1).alias("orders"),
            F.col("total_amount").alias("amount"),
        )
        if name not in draft:
            draft.merge(name, _merge_sessions(single_order_sessions, gap), merge_keys)
            return
        time_bounds = single_order_sessions.groupBy("customer_id").agg(
            (F.min("session_start") - F.lit(gap)).alias("earliest"),
            (F.max("session_end") + F.lit(gap)).alias("latest"),
        )
        affected_sessions = (
            null_safe_join(
                draft.near(name, single_order_sessions, "customer_id"),
                time_bounds,
                ["customer_id"],
            )
            .filter(
                (F.col("session_end") >= F.col("earliest"))
                & (F.col("session_start") <= F.col("latest"))
            )
            .select(*single_order_sessions.columns)
        )
        sessions = _merge_sessions(
            single_order_sessions.unionByName(affected_sessions), gap
        )
        tombstones = affected_sessions.join(sessions, merge_keys, "left_anti").select(
            *merge_keys, F.lit(0).alias("orders")
        )
        draft.merge(
            name,
            union_all([sessions, tombstones]),
            merge_keys,
            remove_if=F.col("orders") == 0,
        )

    store = Store(spark, target)
    run_stream(
        name,
        read_stream(spark, source, "loan_orders", pace.files_per_batch),
        store,
        apply_batch,
        pace,
    )
    return store[name]


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap` apart."""
    aggregations = [expr.alias(name) for name, expr in _sales_totals().items()]
    buckets = sessions.groupBy(
        "customer_id", time_bucket(F.col("session_start"), gap)
    ).agg(
        F.min("session_start").alias("first_time"),
        F.max("session_end").alias("last_time"),
        *aggregations,
    )
    return (
        sessionize_buckets(buckets, ["customer_id"], gap, label=F.col("first_time"))
        .groupBy("customer_id", F.col("chain").alias("session_start"))
        .agg(F.max("last_time").alias("session_end"), *aggregations)
    )


def _signed_sales() -> list[Column]:
    return [
        F.col("sign").alias("orders"),
        (coalesce_zero("total_amount") * F.col("sign")).alias("amount"),
    ]


def _sales_totals() -> dict[str, Column]:
    return {"orders": F.sum("orders"), "amount": total("amount")}
