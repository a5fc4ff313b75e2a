"""Revenue reports: interest breakdown, accrual, effective yield and reconciliation to raw orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.analytics.measures import (
    combined_measures,
    gmv,
    interest,
    partial_measures,
    total_orders,
)
from duebook.analytics.star import StarSchema
from duebook.cleaning.rules import impute_mean
from duebook.functions.money import round_total, divide_amount, coalesce_zero, total
from duebook.functions.times import month_start
from duebook.plans.schedule import DAYS_BETWEEN_INSTALLMENTS
from duebook.schemas import MONEY, WAREHOUSE_TABLES
from duebook.sources.tables import Source, open_tables
from duebook.warehouse.model import FACT_COLUMNS

# Enough iterations for the rate to converge to full double precision.
BISECTION_STEPS = 64


def interest_decomposition(
    spark: SparkSession,
    source: Source,
    levels: tuple[str, ...] = ("category", "merchant_id", "duration_months"),
) -> DataFrame:
    """Roll up interest revenue by the fact and dimension columns in `levels`, with subtotals.

    `level` is the number of active grouping columns, which is 0 for the grand total.
    """
    star = StarSchema(spark, source)
    # Aggregate before joining merchants to keep the join small.
    non_merchant_columns = [
        name for name in levels if name not in WAREHOUSE_TABLES["dim_merchants"].columns
    ]
    return (
        star.facts(*[name for name in non_merchant_columns if name not in FACT_COLUMNS])
        .groupBy("merchant_id", *non_merchant_columns)
        .agg(*partial_measures())
        .join(star.merchants(), "merchant_id", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("level"),
            *combined_measures(),
        )
        .select("level", *levels, "orders", "interest_revenue")
    )


def interest_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked, earned and deferred interest by month.

    An order's interest is booked up front and recognized on a straight-line basis as installments fall due.
    The final installment absorbs the rounding remainder, so total earned equals total booked.
    """
    months = F.col("duration_months")
    installment_number = F.col("number")
    booked_interest = interest().cast(MONEY)
    # Orders with the same date and duration share due dates, so aggregate them before exploding into installments.
    loans = (
        StarSchema(spark, source)
        .facts()
        .dropna(subset=["order_time", "total_amount", "interest_rate"])
        .filter(months > 0)
        .groupBy("order_date_key", months)
        .agg(
            total(booked_interest).alias("interest"),
            total(divide_amount(booked_interest, months)).alias("portion"),
        )
    )
    final_accrual = F.col("interest") - F.col("portion") * (months - 1)
    monthly_interest = (
        loans.withColumn("number", F.explode(F.sequence(F.lit(0), months)))
        .groupBy(
            month_start(
                F.date_add(
                    "order_date_key", installment_number * DAYS_BETWEEN_INSTALLMENTS
                )
            ).alias("month")
        )
        .agg(
            total(F.when(installment_number == 0, F.col("interest"))).alias("booked"),
            total(
                F.when(installment_number == months, final_accrual).when(
                    installment_number > 0, F.col("portion")
                )
            ).alias("earned"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    deferred_interest = F.sum(F.col("booked") - F.col("earned")).over(
        Window.orderBy("month")
    )
    return monthly_interest.withColumn("deferred", round_total(deferred_interest))


def effective_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the contractual compound yield on each merchant's loans, including flat interest and commission.

    The lender pays out the order amount less commission and is repaid the full amount plus interest in equal
    monthly installments. `monthly_growth` is 1 plus the monthly internal rate of return (IRR), and
    `annual_growth` is its twelfth power: 1.25 means 25% a year. Null and negative rates are treated as 0.
    """
    star = StarSchema(spark, source)

    def percent_to_fraction(rate_column: str) -> Column:
        return F.greatest(coalesce_zero(rate_column).cast("double"), F.lit(0.0)) / 100

    cash_flows = (
        star.facts()
        .filter((F.col("total_amount") > 0) & (F.col("duration_months") > 0))
        .groupBy("merchant_id", F.col("duration_months").alias("months"))
        .agg(
            total_orders(),
            gmv(),
            F.sum(
                F.col("total_amount") * (1 + percent_to_fraction("interest_rate"))
            ).alias("receipts"),
        )
        .groupBy("merchant_id")
        .agg(
            F.sum("orders").alias("orders"),
            total("gmv").alias("gmv"),
            F.sum("receipts").alias("all_receipts"),
            F.sort_array(F.collect_list(F.struct("months", "receipts"))).alias(
                "by_duration"
            ),
        )
        .join(star.merchants(), "merchant_id")
    )
    payouts = F.col("gmv") * (1 - percent_to_fraction("commission_rate"))
    yields = cash_flows.withColumn(
        "rate", _solve_log_irr(F.col("by_duration"), F.col("all_receipts"), payouts)
    )
    growth_factors = [
        F.exp("rate").alias("monthly_growth"),
        F.exp(F.col("rate") * 12).alias("annual_growth"),
    ]
    return yields.select("merchant_id", "orders", "gmv", *growth_factors)


def _solve_log_irr(
    receipts_by_duration: Column, total_receipts: Column, payouts: Column
) -> Column:
    """Use bisection to find log(1 + monthly IRR), at which the present value of the receipts equals the payouts."""

    def present_value(rate: Column) -> Column:
        def add_annuity(acc: Column, annuity: Column) -> Column:
            discount_factor = F.try_divide(
                -F.expm1(-rate * annuity["months"]), F.expm1(rate) * annuity["months"]
            )
            return acc + annuity["receipts"] * F.coalesce(discount_factor, F.lit(1.0))

        return F.aggregate(receipts_by_duration, F.lit(0.0), add_annuity)

    # Receipts cover the payouts and arrive at least one month later, so the rate lies in [0, upper_bound].
    upper_bound = F.greatest(F.log(total_receipts / payouts), F.lit(0.0))

    def update_lower_bound(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + upper_bound / F.pow(F.lit(2.0), step)
        return F.when(present_value(midpoint) >= payouts, midpoint).otherwise(
            lower_bound
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), F.lit(0.0), update_lower_bound
    )


def gmv_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw order amounts to reported GMV for each merchant.

    GMV equals raw plus imputed amounts, minus orders with no matching customer, minus any remaining
    orders with no payment plan. The source must be operational tables.
    """
    tables = open_tables(spark, source)
    amount = F.col("total_amount")
    orders = (
        impute_mean(tables["loan_orders"].withColumn("raw", amount), "total_amount")
        .join(
            tables["customers"].select(
                "customer_id", F.lit(True).alias("has_customer")
            ),
            "customer_id",
            "left",
        )
        .join(
            tables["payment_plans"]
            .select("order_id", F.lit(True).alias("has_plan"))
            .distinct(),
            "order_id",
            "left",
        )
        .fillna(False, ["has_customer", "has_plan"])
    )
    has_customer = F.col("has_customer")
    has_plan = F.col("has_plan")

    def count_and_sum_if(
        condition: Column, count_alias: str, amount_alias: str
    ) -> list[Column]:
        return [
            F.count_if(condition).alias(count_alias),
            total(F.when(condition, amount)).alias(amount_alias),
        ]

    return orders.groupBy("merchant_id").agg(
        F.count("*").alias("raw_orders"),
        total("raw").alias("raw_amount"),
        total(F.when(F.col("raw").isNull(), amount)).alias("imputed_amount"),
        *count_and_sum_if(~has_customer, "no_customer_orders", "no_customer_amount"),
        *count_and_sum_if(has_customer & ~has_plan, "no_plan_orders", "no_plan_amount"),
        *count_and_sum_if(has_customer & has_plan, "fact_orders", "gmv"),
    )
