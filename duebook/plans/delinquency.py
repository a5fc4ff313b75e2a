"""Month-over-month transitions of plans between delinquency states.

Month starts are indexed from 0, and sets of them are encoded as bitmasks. A plan's full history
fits in five bitmasks, which avoids exploding the ledger by month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import AS_OF, FIRST_DAY
from duebook.functions.bits import WORD_SIZE, bit_mask_from
from duebook.functions.times import add_months, month_start, calendar_months_between
from duebook.plans.balances import AGING_LIMITS, OLDEST_BUCKET, join_plans_to_orders
from duebook.plans.ledger import dated_payments
from duebook.sources.tables import Source, open_tables

# Plan states in order of increasing severity.
STATES = ["closed", *AGING_LIMITS, OLDEST_BUCKET]

# One bitmask per state after 'closed', marking the month starts at which a plan is in that state or worse.
STATE_BITMASK_COLUMNS = [
    f"at_least_{state_index}" for state_index in range(1, len(STATES))
]


def roll_rates(
    spark: SparkSession, source: Source, since: date = FIRST_DAY, as_of: date = AS_OF
) -> DataFrame:
    """Count plans by delinquency state transition between consecutive month starts.

    At a month start, a plan is 'closed' if earlier payments cover all its installments, including those
    not yet due. Otherwise its state is the aging bucket of its oldest open installment. A plan is
    included from the first month start after its order date.
    """
    tables = open_tables(spark, source)
    num_months = (as_of.year - since.year) * 12 + as_of.month - since.month
    if num_months >= WORD_SIZE:
        split_date = add_months(since, WORD_SIZE - 1)
        return roll_rates(spark, tables, since, split_date).unionByName(
            roll_rates(spark, tables, split_date, as_of)
        )

    def state_index_at(month_index: Column) -> Column:
        return F.zeroifnull(
            sum(
                F.bit_get(mask_column, month_index)
                for mask_column in STATE_BITMASK_COLUMNS
            )
        )

    first_month = F.lit(since.replace(day=1))
    month_index = F.col("start")
    plan_start_index = F.greatest(
        _next_month_index(first_month, F.col("order_date")), F.lit(0)
    )
    return (
        join_plans_to_orders(tables)
        .filter(F.col("order_date").isNotNull() & (plan_start_index < num_months))
        .join(_build_state_bitmasks(spark, tables, first_month), "plan_id", "left")
        .withColumn(
            "start", F.explode(F.sequence(plan_start_index, F.lit(num_months - 1)))
        )
        .groupBy(
            month_index,
            state_index_at(month_index).alias("before"),
            state_index_at(month_index + 1).alias("after"),
        )
        .agg(F.count("*").alias("plans"))
        .select(
            F.add_months(first_month, month_index).alias("month"),
            F.get(F.lit(STATES), "before").alias("from_state"),
            F.get(F.lit(STATES), "after").alias("to_state"),
            "plans",
        )
    )


def _build_state_bitmasks(
    spark: SparkSession, source: Source, first_month: Column
) -> DataFrame:
    """Compute the `STATE_BITMASK_COLUMNS` for each plan that is open at any month start."""
    open_mask = F.col("open_at")
    bucket_starts = [
        _next_month_index(first_month, F.date_add("due_date", days))
        for days in AGING_LIMITS.values()
    ]
    state_masks = [
        open_mask,
        *[
            open_mask.bitwiseAND(bit_mask_from(start_index))
            for start_index in bucket_starts
        ],
    ]
    agg_exprs = [
        F.bit_or(mask).alias(name)
        for name, mask in zip(STATE_BITMASK_COLUMNS, state_masks)
    ]
    return (
        _build_open_month_bitmasks(spark, source, first_month)
        .groupBy("plan_id")
        .agg(*agg_exprs)
    )


def _build_open_month_bitmasks(
    spark: SparkSession, source: Source, first_month: Column
) -> DataFrame:
    """Return `open_at` bitmasks whose bitwise OR marks the month starts at which an installment is not fully paid."""
    installment_window = Window.partitionBy("installment_id").orderBy("counts_from")
    cumulative_window = installment_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = (
        dated_payments(spark, source, period=month_start("payment_date"))
        .withColumn(
            "counts_from", _next_month_index(first_month, F.col("payment_date"))
        )
        .select(
            "plan_id",
            F.col("due_date").cast("date"),
            "cents_due",
            "counts_from",
            F.sum("cents_paid").over(cumulative_window).alias("paid_so_far"),
            F.min("counts_from").over(cumulative_window).alias("first_payment"),
            F.lead("counts_from").over(installment_window).alias("next_payment"),
        )
    )

    def build_open_mask(
        cents_paid: Column, start_index: Column, end_column: str
    ) -> Column:
        range_mask = bit_mask_from(start_index).bitwiseXOR(
            bit_mask_from(F.col(end_column))
        )
        return F.when(cents_paid < F.col("cents_due"), range_mask).otherwise(0)

    initial_mask = build_open_mask(F.lit(0), F.lit(0), "first_payment")
    post_payment_mask = build_open_mask(
        F.col("paid_so_far"), F.col("counts_from"), "next_payment"
    )
    return intervals.withColumn(
        "open_at", initial_mask.bitwiseOR(post_payment_mask)
    ).filter(F.col("open_at") != 0)


def _next_month_index(first_month: Column, timestamp: Column) -> Column:
    """Return the index of the first month start after `timestamp`, where `first_month` has index 0."""
    return calendar_months_between(first_month, timestamp) + 1
