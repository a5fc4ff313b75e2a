"""Streaming credit control: plan balances, credit limit alerts, and orders without a payment plan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.rules import repair_payment_dates
from duebook.cleaning.tables import clean_installments
from duebook.functions.money import round_total, to_cents, from_cents, coalesce_zero
from duebook.operators.frames import compact_partitions, union_all
from duebook.operators.joins import (
    key_range_condition,
    null_safe_join,
    prune_and_prefilter,
    bloom_prefilter,
)
from duebook.operators.keys import first_per_key
from duebook.operators.running import add_running_totals_by_key
from duebook.sources.scratch import checkpointed, materialized
from duebook.sources.store import Draft, Store
from duebook.sources.tables import open_tables, read_stream
from duebook.streaming.runner import AVAILABLE_NOW, Pace, read_feeds, run_stream
from duebook.streaming.state import (
    merge_aggregates,
    upsert_versions,
    deduplicate_against_table,
)


def stream_plan_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Repair the dates of incoming repayments, post them to `plan_balances`, and return the balances.

    Redelivered repayments are deduplicated. Repayments without a matching installment
    are quarantined in `unmatched_repayments`.
    """
    name = "plan_balances"
    state_table = "received_repayments"
    installments = clean_installments(spark, source)
    billed, paid = (
        from_cents(F.sum(to_cents(column))) for column in ("billed", "paid")
    )
    aggregations = {
        "billed": billed,
        "payments": F.sum("payments"),
        "paid": paid,
        "balance": round_total(billed - paid),
        "last_payment": F.max("last_payment"),
    }

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        new_repayments = deduplicate_against_table(
            draft, state_table, batch, ["repayment_id"]
        )
        # The first batch holds the full backlog. Later batches reference few installments, so prefilter for them.
        candidates = (
            prune_and_prefilter(installments, batch, "installment_id")
            if name in draft
            else installments
        )
        posted = draft.append(
            state_table,
            repair_payment_dates(
                new_repayments, candidates, keep=["plan_id"], mark_orphans=True
            ),
        )
        draft.append(
            "unmatched_repayments",
            compact_partitions(posted.filter("is_orphan").select(*batch.columns)),
        )
        entries = posted.select(
            "plan_id",
            F.lit(1).alias("payments"),
            F.col("amount_paid").alias("paid"),
            F.col("payment_date").alias("last_payment"),
        )
        if name not in draft:
            # The first batch also initializes every plan's balance with its billed amount.
            billed_amount = F.col("monthly_payment_amount").alias("billed")
            entries = union_all(
                [
                    entries,
                    installments.select(
                        "plan_id", F.lit(0).alias("payments"), billed_amount
                    ),
                ]
            )
        merge_aggregates(
            draft, name, entries.dropna(subset="plan_id"), ["plan_id"], aggregations
        )

    store = Store(spark, target)
    run_stream(
        name,
        read_stream(spark, source, "repayments_log", pace.files_per_batch),
        store,
        apply_batch,
        pace,
    )
    return store[name]


def stream_limit_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return `limit_alerts`: the first new order that put each customer over their credit limit.

    New orders are deduplicated to their earliest version and accumulated in extraction order. If an
    earlier extract arrives late, alerts are recomputed for the affected customers.
    """
    name, state_table = "limit_alerts", "new_orders"
    tables = open_tables(spark, source)
    limits = tables["customers"].select(
        "customer_id", F.abs("credit_limit").alias("credit_limit")
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        existing_orders = prune_and_prefilter(tables["loan_orders"], batch, "order_id")
        new_orders = first_per_key(batch, ["order_id"], "extracted_at").join(
            existing_orders, "order_id", "left_anti"
        )
        changes = upsert_versions(
            draft, state_table, new_orders, "order_id", "earliest"
        )
        affected_ids = materialized(changes.select("customer_id").dropna().distinct())
        affected_limits = prune_and_prefilter(limits, affected_ids, "customer_id").join(
            affected_ids, "customer_id", "left_semi"
        )
        orders = null_safe_join(
            draft.near(state_table, affected_ids, "customer_id"),
            affected_limits,
            ["customer_id"],
        )
        alerts = affected_ids.join(_first_over_limit(orders), "customer_id", "left")
        draft.merge(name, alerts, ["customer_id"], remove_if=F.col("order_id").isNull())

    store = Store(spark, target)
    run_stream(
        name,
        read_stream(spark, source, "order_feed", pace.files_per_batch),
        store,
        apply_batch,
        pace,
    )
    return store[name]


def _first_over_limit(orders: DataFrame) -> DataFrame:
    increments = {"turn": F.lit(1), "spent": coalesce_zero("total_amount")}
    running_totals = add_running_totals_by_key(
        checkpointed(orders), "customer_id", ["extracted_at", "order_id"], increments
    )
    first_breaches = first_per_key(
        running_totals.filter(F.col("spent") > F.col("credit_limit")),
        ["customer_id"],
        "turn",
    )
    return first_breaches.select(
        "customer_id",
        "order_id",
        F.col("extracted_at").alias("alerted_at"),
        round_total("spent").alias("spent"),
        "credit_limit",
    )


def stream_order_plan_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    patience: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Update and return `order_plan_matches`: each new order with the first plan extracted within `patience` of it.

    Unmatched orders are flagged `timed_out`, even if their match window is still open. The row is
    updated if a plan later arrives within the window.
    """
    name = "order_plan_matches"
    state_table = "order_plan_sightings"
    existing_orders = open_tables(spark, source)["loan_orders"]

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        # Only an order's lowest plan_id in an extract can match, so keep at most two events per order and extract.
        by_extract = batch.dropna(subset="order_id").groupBy(
            "order_id", "feed", "extracted_at"
        )
        events = by_extract.agg(F.min("plan_id").alias("plan_id"))
        in_range = key_range_condition(batch, "order_id")
        prefiltered_orders = bloom_prefilter(
            existing_orders.filter(in_range), batch, "order_id"
        )
        new_events = draft.append(
            state_table, events.join(prefiltered_orders, "order_id", "left_anti")
        )
        affected_events = (
            draft.near(state_table, new_events, "order_id")
            .filter(in_range)
            .join(new_events, "order_id", "left_semi")
        )
        draft.merge(
            name, _match_orders_to_plans(affected_events, patience), ["order_id"]
        )

    store = Store(spark, target)
    run_stream(
        name,
        read_feeds(spark, source, ["order_feed", "plan_feed"], pace),
        store,
        apply_batch,
        pace,
    )
    return store[name]


def _match_orders_to_plans(events: DataFrame, match_window: timedelta) -> DataFrame:
    is_order = F.col("feed") == "order_feed"
    orders = events.groupBy("order_id").agg(
        F.min(F.when(is_order, F.col("extracted_at"))).alias("seen_at"),
        F.collect_set(F.when(~is_order, F.struct("extracted_at", "plan_id"))).alias(
            "plans"
        ),
    )
    plans_in_window = F.filter(
        "plans",
        lambda plan: F.abs(plan["extracted_at"] - F.col("seen_at"))
        <= F.lit(match_window),
    )
    match = F.col("match")
    return (
        orders.dropna(subset="seen_at")
        .withColumn("match", F.array_min(plans_in_window))
        .select(
            "order_id",
            "seen_at",
            match["plan_id"].alias("plan_id"),
            match["extracted_at"].alias("plan_seen_at"),
            match.isNull().alias("timed_out"),
        )
    )
