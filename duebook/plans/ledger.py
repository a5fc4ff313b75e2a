"""Combine cleaned installments and repayments, either joined or unioned into a ledger of charges and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.rules import repair_payment_dates, repaired_payment_date
from duebook.cleaning.tables import clean_installments
from duebook.functions.money import round_total, to_cents, coalesce_zero
from duebook.operators.running import add_running_totals_by_key
from duebook.operators.skew import detect_hot_keys
from duebook.sources.scratch import materialized
from duebook.sources.tables import Source, open_tables


def plan_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Build an account statement with numbered entries and a running balance for each plan, regardless of size.

    Each installment is a 'charge' and each of its repayments a negative 'payment'; null amounts become 0.
    Entries are sorted by time, nulls last, with charges before payments at the same timestamp.
    """
    tables = open_tables(spark, source)
    installments = clean_installments(spark, tables).filter(
        F.col("plan_id").isNotNull()
    )
    repayments = repair_payment_dates(
        tables["repayments_log"], installments, keep=["plan_id"]
    )

    def to_ledger_entries(
        df: DataFrame, id_column: str, time_column: str, amount: Column
    ) -> DataFrame:
        columns = {
            "entry_id": F.col(id_column),
            "entry_time": F.col(time_column),
            "amount": coalesce_zero(amount),
        }
        return df.withColumns(columns).select("plan_id", *columns)

    charges = to_ledger_entries(
        installments, "installment_id", "due_date", F.col("monthly_payment_amount")
    )
    payments = to_ledger_entries(
        repayments, "repayment_id", "payment_date", -F.col("amount_paid")
    )
    ledger = charges.withColumn("is_payment", F.lit(False)).unionByName(
        payments.withColumn("is_payment", F.lit(True))
    )
    sort_keys = [F.asc_nulls_last("entry_time"), "is_payment", "entry_id"]
    totals = {"line": F.lit(1), "balance": F.col("amount")}
    return add_running_totals_by_key(
        materialized(ledger), "plan_id", sort_keys, totals
    ).select(
        "plan_id",
        "line",
        F.when(F.col("is_payment"), "payment").otherwise("charge").alias("kind"),
        "entry_id",
        "entry_time",
        "amount",
        round_total("balance").alias("balance"),
    )


def dated_payments(spark: SparkSession, source: Source, period: Column) -> DataFrame:
    """Left join installments (`cents_due`) that have a plan and due date to their dated repayments (`cents_paid`).

    An installment with no dated repayments yields one row with a null `payment_date`. The result is
    partitioned by `installment_id`. To limit skew, repayments for hot keys are pre-aggregated by `period`,
    an expression over `payment_date` and `due_date` that defines the granularity the caller needs.
    """
    tables = open_tables(spark, source)
    installments = (
        clean_installments(spark, tables)
        .dropna(subset=["plan_id", "due_date"])
        .select(
            "installment_id",
            "plan_id",
            "due_date",
            to_cents("monthly_payment_amount").alias("cents_due"),
        )
    )
    payments = (
        tables["repayments_log"]
        .dropna(subset=["installment_id", "payment_date"])
        .select(
            "installment_id",
            "payment_date",
            to_cents("amount_paid").alias("cents_paid"),
        )
    )
    if (is_hot_key := detect_hot_keys(payments, "installment_id")) is not None:
        # The broadcast side is small: one row per hot key.
        pre_aggregated = (
            repair_payment_dates(
                payments.filter(is_hot_key),
                F.broadcast(installments.filter(is_hot_key)),
                keep=["due_date"],
            )
            .groupBy("installment_id", period.alias("period"))
            .agg(
                F.max("payment_date").alias("payment_date"),
                F.sum("cents_paid").alias("cents_paid"),
            )
        )
        payments = payments.filter(~is_hot_key).unionByName(
            pre_aggregated.drop("period")
        )
    joined = installments.join(payments, "installment_id", "left")
    return joined.withColumns(
        {
            "payment_date": repaired_payment_date(),
            "cents_paid": F.zeroifnull("cents_paid"),
        }
    )
