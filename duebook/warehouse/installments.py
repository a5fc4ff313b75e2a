"""The installment fact table: one row per installment, with its amount paid and settlement date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.cleaning.rules import repaired_payment_date
from duebook.cleaning.tables import clean_installments
from duebook.functions.money import to_cents, from_cents
from duebook.operators.running import add_blockwise_totals, add_windowed_totals
from duebook.operators.skew import detect_hot_keys
from duebook.sources.store import publish_table
from duebook.sources.tables import Source, open_tables
from duebook.warehouse.storage import order_month

INSTALLMENT_COLUMNS = [
    "installment_id",
    "plan_id",
    "due_date",
    "monthly_payment_amount",
    "installment_status",
]


def build_installment_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild `fact_installments`, which supports repayment analysis by customer, merchant and due date.

    Installments and repayments are cleaned first. The settlement date is the last date on which the running
    total of dated payments rises to at least the amount due, so a reversal can reopen an installment. The table
    is partitioned by `due_month`. Other warehouse tables are not modified.
    """
    tables = open_tables(spark, source)
    installments = clean_installments(spark, tables)
    repayments = tables["repayments_log"].dropna(subset="installment_id")
    totals = {"turn": F.lit(1), "so_far": F.col("cents_paid")}
    # Sort reversals after payments on the same date, so the running total can't dip and recover within a date.
    running_total_args = (
        INSTALLMENT_COLUMNS,
        [F.asc_nulls_last("payment_date"), F.desc("cents_paid")],
        totals,
    )
    if (is_hot_key := detect_hot_keys(repayments, "installment_id")) is None:
        settlements = _settle_with_window(
            add_windowed_totals(
                _join_repayments(installments, repayments), *running_total_args
            )
        )
    else:
        non_skewed_df = _join_repayments(
            installments.filter(~is_hot_key), repayments.filter(~is_hot_key)
        )
        # The broadcast side has one row per hot key. Every hot key has repayments, so an inner join is safe.
        skewed_df = _sum_payments_by_date(
            _join_repayments(
                F.broadcast(installments.filter(is_hot_key)),
                repayments.filter(is_hot_key),
                "inner",
            )
        )
        settlements = _settle_with_window(
            add_windowed_totals(non_skewed_df, *running_total_args)
        )
        settlements = settlements.unionByName(
            _settle_with_group_by(add_blockwise_totals(skewed_df, *running_total_args))
        )

    plans_with_orders = tables["payment_plans"].join(
        tables["loan_orders"], "order_id", "left"
    )
    # Build the hash table from plans and stream the installments, so a skewed catch-all plan can't exhaust task memory.
    facts = settlements.join(
        plans_with_orders.hint("shuffle_hash"), "plan_id", "left"
    ).select(
        "installment_id",
        "plan_id",
        "order_id",
        "customer_id",
        "merchant_id",
        F.col("due_date").cast("date").alias("due_date_key"),
        F.col("monthly_payment_amount").alias("amount"),
        F.col("installment_status").alias("status"),
        "payments",
        "paid",
        "settled_at",
        F.datediff(
            F.col("settled_at").cast("date"), F.col("due_date").cast("date")
        ).alias("days_late"),
        order_month("due_date").alias("due_month"),
    )
    return publish_table(
        facts, target, "fact_installments", partition_by="due_month"
    ).drop("due_month")


def _join_repayments(
    installments: DataFrame, repayments: DataFrame, how: str = "left"
) -> DataFrame:
    return installments.join(repayments, "installment_id", how).select(
        *INSTALLMENT_COLUMNS,
        repaired_payment_date().alias("payment_date"),
        F.col("repayment_id").isNotNull().cast("long").alias("payments"),
        to_cents("amount_paid").alias("cents_paid"),
    )


def _sum_payments_by_date(payments: DataFrame) -> DataFrame:
    by_date = payments.groupBy(*INSTALLMENT_COLUMNS, "payment_date")
    return by_date.agg(
        F.sum("payments").alias("payments"), F.sum("cents_paid").alias("cents_paid")
    )


def _settle_with_window(running_totals: DataFrame) -> DataFrame:
    """Compute settlements from sorted rows. A window buffers one installment; `groupBy` would hold all of a task's."""
    installment_window = Window.partitionBy(*INSTALLMENT_COLUMNS)
    settlements = running_totals.select(
        *INSTALLMENT_COLUMNS,
        "turn",
        *_settlement_columns(lambda agg_expr: agg_expr.over(installment_window)),
    )
    return settlements.filter(F.col("turn") == 1).drop("turn")


def _settle_with_group_by(running_totals: DataFrame) -> DataFrame:
    """Compute settlements for the few skewed installments whose rows span many tasks."""
    return running_totals.groupBy(*INSTALLMENT_COLUMNS).agg(
        *_settlement_columns(lambda agg_expr: agg_expr)
    )


def _settlement_columns(per_installment: Callable[[Column], Column]) -> list[Column]:
    """Build `payments`, `paid` and `settled_at`, using `per_installment` to scope each aggregate to an installment."""
    cents_due = F.col("monthly_payment_amount") * 100
    running_total = F.col("so_far")
    cents_paid = F.col("cents_paid")
    payment_date = F.col("payment_date")
    reaches_amount_due = (running_total >= cents_due) & (
        (F.col("turn") == 1) | (running_total - cents_paid < cents_due)
    )
    is_settled = (
        per_installment(F.sum(F.when(payment_date.isNotNull(), cents_paid)))
        >= cents_due
    )
    return [
        per_installment(F.sum("payments")).alias("payments"),
        from_cents(per_installment(F.sum(cents_paid))).alias("paid"),
        F.when(
            is_settled, per_installment(F.max(F.when(reaches_amount_due, payment_date)))
        ).alias("settled_at"),
    ]
