"""Outstanding balances by installment, plan, customer and merchant.

Balances are derived from the repayment ledger because installment statuses may be stale.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.tables import clean_installments
from duebook.defaults import AS_OF, GRACE_PERIOD
from duebook.functions.money import round_total, to_cents, from_cents, safe_divide
from duebook.functions.times import timestamp_literal, month_start
from duebook.operators.joins import null_safe_join
from duebook.sources.scratch import materialized
from duebook.sources.store import publish_table
from duebook.sources.tables import Source, Tables, open_tables

# Maximum days past due (inclusive) for each aging bucket. The oldest bucket has no upper bound.
AGING_LIMITS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "91+"


def aging_bucket(days_past_due: Column) -> Column:
    """Map days past due to an aging bucket name."""
    bucket = F.lit(OLDEST_BUCKET)
    for name, max_days in reversed(AGING_LIMITS.items()):
        bucket = F.when(days_past_due <= max_days, name).otherwise(bucket)
    return bucket


def join_plans_to_orders(tables: Tables) -> DataFrame:
    """Inner join plans to their orders, keeping every plan when an order has several."""
    return tables["payment_plans"].join(tables["loan_orders"], "order_id")


def repayment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned installments whose status or amount does not match their repayments, labeled by `finding`."""
    cents_owed = F.col("cents_owed")
    is_completed = F.col("status") == "completed"
    finding = (
        F.when(F.col("amount").isNull(), "no_amount")
        .when(cents_owed < 0, "overpaid")
        .when(is_completed & (cents_owed > 0), "completed_but_unpaid")
        .when(~is_completed & (cents_owed == 0), "paid_but_open")
    )
    return (
        _installments_with_payments(spark, source)
        .withColumns({"paid": from_cents(F.col("cents_paid")), "finding": finding})
        .select("installment_id", "amount", "status", "payments", "paid", "finding")
        .dropna(subset="finding")
    )


def delinquency_aging(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each open plan's balance, overdue amount, days past due and aging bucket for collections.

    An overpayment on one installment does not offset another.
    """
    cents_owed = F.col("cents_owed")
    is_overdue = F.col("due_date") < timestamp_literal(as_of)
    return (
        _unpaid_installments(spark, source)
        .groupBy("plan_id")
        .agg(
            from_cents(F.sum(cents_owed)).alias("balance"),
            from_cents(F.sum(F.when(is_overdue, cents_owed))).alias("overdue"),
            _days_past_due(as_of).alias("days_past_due"),
        )
        .withColumn("bucket", aging_bucket(F.col("days_past_due")))
    )


def credit_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each customer's outstanding balance, including amounts not yet due, with their credit limit."""
    tables = open_tables(spark, source)
    customer_balances = (
        delinquency_aging(spark, tables)
        .join(join_plans_to_orders(tables), "plan_id")
        .groupBy("customer_id")
        .agg(F.sum("balance").alias("exposure"), F.count("*").alias("open_plans"))
    )
    credit_limit = F.abs("credit_limit")
    exposure = round_total("exposure")
    return (
        tables["customers"]
        .join(customer_balances, "customer_id", "left")
        .select(
            "customer_id",
            credit_limit.alias("credit_limit"),
            exposure.alias("exposure"),
            F.zeroifnull("open_plans").alias("open_plans"),
            safe_divide(exposure, credit_limit).alias("utilization"),
            F.coalesce(exposure > credit_limit, F.lit(False)).alias("over_limit"),
        )
    )


def merchant_delinquency(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return the at-risk share of the outstanding balance for each merchant and for its category.

    A plan's entire balance is at risk once any installment is past due by more than `grace`.
    """
    tables = open_tables(spark, source)
    merchant_balances = (
        delinquency_aging(spark, tables, as_of)
        .join(join_plans_to_orders(tables), "plan_id")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("open_plans"),
            F.sum("balance").alias("balance"),
            F.sum(F.when(F.col("days_past_due") > grace.days, F.col("balance"))).alias(
                "at_risk_balance"
            ),
        )
    )
    merchants = materialized(
        tables["merchants"]
        .join(merchant_balances, "merchant_id", "left")
        .select(
            "merchant_id",
            "category",
            F.zeroifnull("open_plans").alias("open_plans"),
            round_total("balance").alias("balance"),
            round_total("at_risk_balance").alias("at_risk_balance"),
            safe_divide(round_total("at_risk_balance"), F.col("balance")).alias(
                "at_risk_share"
            ),
        )
    )
    category_share = safe_divide(F.sum("at_risk_balance"), F.sum("balance")).alias(
        "category_share"
    )
    return null_safe_join(
        merchants, merchants.groupBy("category").agg(category_share), ["category"]
    )


def receivables_ladder(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate outstanding balances by due month and by the plan's aging bucket on `as_of`.

    Treasury forecasts from the 'current' rows, since future installments of delinquent plans are less likely to be paid.
    """
    unpaid = materialized(_unpaid_installments(spark, source))
    plan_buckets = unpaid.groupBy("plan_id").agg(
        aging_bucket(_days_past_due(as_of)).alias("bucket")
    )
    return (
        null_safe_join(unpaid, plan_buckets, ["plan_id"])
        .groupBy(month_start("due_date").alias("due_month"), "bucket")
        .agg(
            F.count("*").alias("installments"),
            from_cents(F.sum("cents_owed")).alias("balance"),
        )
    )


def refresh_installment_statuses(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write `status_corrections`: installments whose recorded status differs from the one derived from repayments.

    An installment is 'completed' if fully paid, otherwise 'late' if due before `as_of`, otherwise 'active'.
    If the amount is null, the status cannot be derived from the ledger, so only unknown statuses are reset.
    """
    derived_status = (
        F.when(F.col("amount").isNull(), F.col("status"))
        .when(F.col("cents_owed") <= 0, "completed")
        .when(F.col("due_date") < timestamp_literal(as_of), "late")
        .otherwise("active")
    )
    corrections = (
        _installments_with_payments(spark, source)
        .select(
            "installment_id",
            F.col("recorded_status").alias("old_status"),
            derived_status.alias("new_status"),
        )
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
    )
    return publish_table(corrections, target, "status_corrections")


def _unpaid_installments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plan ID, due date and `cents_owed` of installments that have a plan and are not fully paid."""
    balances = _installments_with_payments(spark, source).select(
        "plan_id", "due_date", "cents_owed"
    )
    return balances.filter(F.col("plan_id").isNotNull() & (F.col("cents_owed") > 0))


def _days_past_due(as_of: date) -> Column:
    """Build an aggregate expression for the days past due of the oldest unpaid installment, or 0 if none is overdue."""
    return F.greatest(F.datediff(F.lit(as_of), F.min("due_date")), F.lit(0))


def _installments_with_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned installments with their `payments` count, `cents_paid` and `cents_owed`.

    All repayments are included, regardless of date or sign.
    """
    tables = open_tables(spark, source)
    repayment_totals = (
        tables["repayments_log"]
        .groupBy("installment_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum(to_cents("amount_paid")).alias("cents_paid"),
        )
    )
    raw_installments = tables["installments"].withColumn(
        "recorded_status", F.col("installment_status")
    )
    return (
        clean_installments(spark, {"installments": raw_installments})
        .withColumnsRenamed(
            {"monthly_payment_amount": "amount", "installment_status": "status"}
        )
        .join(repayment_totals, "installment_id", "left")
        .withColumns(
            {
                "payments": F.zeroifnull("payments"),
                "cents_owed": to_cents("amount") - F.zeroifnull("cents_paid"),
            }
        )
    )
