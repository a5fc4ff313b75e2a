"""Generate, book and reconcile installment schedules from each plan's order and terms.

Installments repay principal only, in equal amounts that are rounded individually, so their sum may
differ from the order amount by a few cents.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.rules import DEFAULT_STATUS
from duebook.functions.bits import bit_mask, word_index
from duebook.functions.money import divide_amount
from duebook.operators.running import next_id, add_running_totals
from duebook.session import run_in_parallel
from duebook.sources.store import Store
from duebook.sources.tables import Source, Tables, open_tables

DAYS_BETWEEN_INSTALLMENTS = 30

# The principal assumed for an order whose amount is null or zero.
FALLBACK_PRINCIPAL = Decimal(12000)


def installment_schedule(
    spark: SparkSession,
    source: Source,
    step_days: int = DAYS_BETWEEN_INSTALLMENTS,
    fallback: Decimal = FALLBACK_PRINCIPAL,
) -> DataFrame:
    """Explode each plan that has an order into one row per installment, with its due date and amount.

    Due dates are `step_days` apart. `fallback` is used as the principal when the order amount is null or zero.
    """
    schedule = _explode_installments(
        _plan_terms(open_tables(spark, source), fallback), step_days
    )
    return schedule.select(
        "plan_id", "installment_number", "order_id", "due_date", "amount"
    )


def book_installments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append installments to the stored table for plans that have none yet, and return the appended rows.

    The stored table is initialized from the source table. New IDs continue its sequence without gaps,
    ordered by plan and installment number.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    with store.update() as draft:
        booked = draft.get("installments", tables["installments"])
        unbooked_plans = _plan_terms(tables).join(
            booked.select("plan_id").distinct(), "plan_id", "left_anti"
        )
        # Allocate an ID range per plan before the explode multiplies the row count.
        plans, first_id, _ = run_in_parallel(
            spark,
            lambda: add_running_totals(
                unbooked_plans, ["plan_id"], {"ids_used": F.col("duration_months")}
            ),
            lambda: next_id(booked, "installment_id"),
            lambda: draft.start_from("installments", booked),
        )
        row_number = (
            F.col("ids_used") - F.col("duration_months") + F.col("installment_number")
        )
        new_installments = _explode_installments(plans).select(
            (row_number + (first_id - 1)).alias("installment_id"),
            "plan_id",
            "due_date",
            F.col("amount").alias("monthly_payment_amount"),
            F.lit(DEFAULT_STATUS).alias("installment_status"),
        )
        return draft.append("installments", new_installments)


def schedule_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return plans whose booked installments differ from their schedule.

    `missing_dates` counts scheduled dates with no installment, `extra_rows` counts installments with a
    duplicate, null or unscheduled due date, and `wrong_amounts` counts amount mismatches. Plans with a
    null order date are skipped.
    """
    tables = open_tables(spark, source)
    plans = (
        _plan_terms(tables)
        .dropna(subset="order_date")
        .withColumnRenamed("amount", "expected_amount")
    )
    # Group by a struct: grouping by plan_id would reuse the join's partitioning and prevent splitting skewed partitions.
    terms = F.struct("plan_id", "duration_months", "expected_amount").alias("terms")

    step = F.lit(timedelta(days=DAYS_BETWEEN_INSTALLMENTS))
    elapsed = F.col("due_date") - F.col("order_date")
    num_steps = F.call_function("div", elapsed, step)
    installment_number = F.when(
        (step * num_steps == elapsed) & num_steps.between(1, F.col("duration_months")),
        num_steps,
    )
    # Build the hash table from plans and stream installments, so task memory does not grow with a skewed plan.
    with_terms = tables["installments"].join(plans.hint("shuffle_hash"), "plan_id")
    # Encode each scheduled date as one bit of a 64-bit word to count distinct dates without a row per date.
    booked = with_terms.select(
        terms,
        word_index(installment_number).alias("word"),
        bit_mask(installment_number).alias("date_bit"),
        (~F.col("monthly_payment_amount").eqNullSafe(F.col("expected_amount"))).alias(
            "is_wrong"
        ),
    )
    counts_by_plan = (
        booked.groupBy("terms", "word")
        .agg(
            F.count("*").alias("rows"),
            F.zeroifnull(F.bit_count(F.bit_or("date_bit"))).alias("dates"),
            F.count_if("is_wrong").alias("wrong"),
        )
        .groupBy("terms")
        .agg(*[F.sum(name).alias(name) for name in ("rows", "dates", "wrong")])
    )
    row_count = F.zeroifnull("rows")
    matched_date_count = F.zeroifnull("dates")
    reconciliation = (
        plans.select(terms)
        .join(counts_by_plan, "terms", "left")
        .select(
            "terms.*",
            row_count.alias("booked"),
            (F.col("terms.duration_months") - matched_date_count).alias(
                "missing_dates"
            ),
            (row_count - matched_date_count).alias("extra_rows"),
            F.zeroifnull("wrong").alias("wrong_amounts"),
        )
    )
    # Deduplicate plans that appear more than once in the source.
    return reconciliation.filter(
        F.greatest("missing_dates", "extra_rows", "wrong_amounts") > 0
    ).distinct()


def _plan_terms(tables: Tables, fallback: Decimal = FALLBACK_PRINCIPAL) -> DataFrame:
    """Return plans that have an order and a positive duration, with the `amount` per installment."""
    principal = F.when(F.col("total_amount") != 0, F.col("total_amount")).otherwise(
        fallback
    )
    amount = divide_amount(principal, F.col("duration_months"))
    return (
        tables["payment_plans"]
        .filter(F.col("duration_months") > 0)
        .join(tables["loan_orders"], "order_id")
        .select(
            "plan_id",
            "order_id",
            "order_date",
            "duration_months",
            amount.alias("amount"),
        )
    )


def _explode_installments(
    plans: DataFrame, step_days: int = DAYS_BETWEEN_INSTALLMENTS
) -> DataFrame:
    installments = plans.withColumn(
        "installment_number", F.explode(F.sequence(F.lit(1), "duration_months"))
    )
    due_offset = F.make_dt_interval(F.col("installment_number") * step_days)
    return installments.withColumn("due_date", F.col("order_date") + due_offset)
