"""Detect orders that should have failed a credit check on order velocity or credit limit.

Both reports use running totals over each customer's events and scale to skewed keys such as a walk-in account.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import round_total, coalesce_zero
from duebook.operators.frames import explode_records, named_struct, union_all
from duebook.operators.joins import null_safe_join
from duebook.operators.running import add_running_totals_by_key
from duebook.plans.balances import join_plans_to_orders
from duebook.sources.scratch import materialized
from duebook.sources.tables import Source, open_tables

# Event order at the same timestamp: orders enter the sliding window, totals are read, expired orders leave.
ENTER, READ, LEAVE = 1, 0, -1


def order_velocity(
    spark: SparkSession,
    source: Source,
    span: timedelta = timedelta(hours=24),
    min_orders: int = 3,
) -> DataFrame:
    """Return orders whose customer placed at least `min_orders` in the trailing `span` window, bounds inclusive."""
    order_date = F.col("order_date")
    step = F.col("step")
    events = (
        open_tables(spark, source)["loan_orders"]
        .dropna(subset=["customer_id", "order_date"])
        .select(
            "order_id",
            "customer_id",
            coalesce_zero("total_amount").alias("amount"),
            explode_records(
                named_struct(time=order_date, step=F.lit(ENTER)),
                named_struct(time=order_date, step=F.lit(READ)),
                named_struct(time=order_date + F.lit(span), step=F.lit(LEAVE)),
            ),
        )
    )
    window_deltas = {"orders_24h": step, "amount_24h": F.col("amount") * step}
    return (
        add_running_totals_by_key(
            events, "customer_id", ["time", step.desc(), "order_id"], window_deltas
        )
        .filter((step == READ) & (F.col("orders_24h") >= min_orders))
        .withColumns(
            {"order_date": F.col("time"), "amount_24h": round_total("amount_24h")}
        )
        .select("order_id", "customer_id", "order_date", "orders_24h", "amount_24h")
    )


def over_limit_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders after which the customer's debt exceeded their credit limit.

    `debt` is the cumulative order amount, including this order, minus repayments up to that time.
    Dates and amounts are used without cleaning, and rows with null dates are excluded.
    """
    tables = open_tables(spark, source)
    orders = tables["loan_orders"].dropna(subset=["customer_id", "order_date"])
    order_events = orders.select(
        "customer_id",
        F.col("order_date").alias("time"),
        "order_id",
        coalesce_zero("total_amount").alias("change"),
    )
    last_order_dates = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order")
    )
    repayment_events = (
        tables["repayments_log"]
        .join(tables["installments"], "installment_id")
        .join(
            null_safe_join(
                join_plans_to_orders(tables), last_order_dates, ["customer_id"]
            ),
            "plan_id",
        )
        # Repayments after a customer's last order cannot affect the debt at any order.
        .filter(F.col("payment_date") <= F.col("last_order"))
        .withColumns(
            {
                "time": F.col("payment_date"),
                "change": coalesce_zero(-F.col("amount_paid")),
            }
        )
        .select("customer_id", "time", "repayment_id", "change")
    )
    events = union_all([order_events, materialized(repayment_events)])
    # Repayments have a null order_id, so they sort before orders with the same timestamp.
    debts = add_running_totals_by_key(
        events,
        "customer_id",
        ["time", "order_id", "repayment_id"],
        {"debt": F.col("change")},
    )
    return (
        debts.dropna(subset="order_id")
        .join(tables["customers"], "customer_id")
        .withColumns(
            {
                "order_date": F.col("time"),
                "debt": round_total("debt"),
                "credit_limit": F.abs("credit_limit"),
            }
        )
        .filter(F.col("debt") > F.col("credit_limit"))
        .select("order_id", "customer_id", "order_date", "debt", "credit_limit")
    )
