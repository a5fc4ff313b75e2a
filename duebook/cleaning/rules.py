"""The ten data cleaning rules. Each modifies one column and passes all others through."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import exact_mean
from duebook.functions.text import capitalize, strip

MISSING_LABEL = "Unknown"
MISSING_PLACEHOLDERS = ("None",)
PHONE_ERROR, PHONE_FILLER = "ERR", "00"
AFTER_SIGNUP_OFFSET = timedelta(hours=1)
INSTALLMENT_LIMIT = Decimal(50000)
STATUSES = ("completed", "active", "late")
DEFAULT_STATUS = "active"
MAX_EARLY_PAYMENT_INTERVAL = timedelta(days=360)
BEFORE_DUE_OFFSET = timedelta(days=1)


def strip_text(rows: DataFrame, column: str) -> DataFrame:
    """Trim leading and trailing whitespace."""
    return rows.withColumn(column, strip(column))


def capitalize_text(rows: DataFrame, column: str) -> DataFrame:
    """Trim whitespace, then uppercase the first character and lowercase the rest."""
    return rows.withColumn(column, capitalize(strip(column)))


def fill_label(
    rows: DataFrame,
    column: str,
    label: str = MISSING_LABEL,
    sentinels: Sequence[str] = MISSING_PLACEHOLDERS,
) -> DataFrame:
    """Replace nulls and sentinel values with `label`. Empty strings are left unchanged."""
    value = F.col(column)
    return rows.withColumn(
        column, F.when(value.isNull() | value.isin(*sentinels), label).otherwise(value)
    )


def replace_token(
    rows: DataFrame, column: str, old: str = PHONE_ERROR, new: str = PHONE_FILLER
) -> DataFrame:
    """Replace every occurrence of a literal, case-sensitive token."""
    return rows.withColumn(column, F.replace(column, F.lit(old), F.lit(new)))


def repair_sign(rows: DataFrame, column: str) -> DataFrame:
    """Replace negative values with their absolute value."""
    return rows.withColumn(column, F.abs(column))


def impute_mean(
    rows: DataFrame, column: str, population: DataFrame | None = None
) -> DataFrame:
    """Fill null amounts with the mean of `population`, which defaults to `rows`.

    When cleaning a batch, pass the full table as `population` so the imputed value doesn't depend on batching.
    """
    mean = (rows if population is None else population).agg(exact_mean(column)).scalar()
    return rows.withColumn(column, F.coalesce(column, mean))


def replace_outliers(
    rows: DataFrame, column: str, threshold: Decimal = INSTALLMENT_LIMIT
) -> DataFrame:
    """Replace amounts above the threshold with the mean of those below it.

    Amounts equal to the threshold are left unchanged and excluded from the mean.
    """
    amount = F.col(column)
    inlier_mean = rows.filter(amount < threshold).agg(exact_mean(amount)).scalar()
    return rows.withColumn(
        column, F.when(amount > threshold, inlier_mean).otherwise(amount)
    )


def coerce_category(
    rows: DataFrame,
    column: str,
    allowed: Sequence[str] = STATUSES,
    default: str = DEFAULT_STATUS,
) -> DataFrame:
    """Replace nulls and values that have no exact match in `allowed` with `default`."""
    value = F.col(column)
    return rows.withColumn(
        column, F.when(value.isin(*allowed), value).otherwise(default)
    )


def is_before_signup() -> Column:
    """Return whether `order_date` is strictly before `signup_date`, or null if either is null."""
    return F.col("order_date") < F.col("signup_date")


def repaired_order_date(offset: timedelta = AFTER_SIGNUP_OFFSET) -> Column:
    """Return `signup_date + offset` if the order predates signup, otherwise `order_date`."""
    return F.when(is_before_signup(), F.col("signup_date") + F.lit(offset)).otherwise(
        F.col("order_date")
    )


def repair_order_dates(
    orders: DataFrame,
    customers: DataFrame,
    offset: timedelta = AFTER_SIGNUP_OFFSET,
    keep: Sequence[str] = (),
    mark_orphans: bool = False,
) -> DataFrame:
    """Reset order dates that precede the customer's signup to `signup_date + offset`.

    Orders with no matching customer are dropped, or kept and flagged `is_orphan` if `mark_orphans` is set.
    `keep` lists customer columns to include in the result, saving the caller a second join.
    """
    repaired_date = repaired_order_date(offset)
    return _repair_by_parent(
        orders,
        "order_date",
        repaired_date,
        customers,
        "customer_id",
        keep,
        mark_orphans,
    )


def is_too_early(max_early: timedelta = MAX_EARLY_PAYMENT_INTERVAL) -> Column:
    """Return whether `payment_date` is more than `max_early` before `due_date`, or null if either is null."""
    return F.col("due_date") - F.col("payment_date") > F.lit(max_early)


def repaired_payment_date(
    max_early: timedelta = MAX_EARLY_PAYMENT_INTERVAL,
    offset: timedelta = BEFORE_DUE_OFFSET,
) -> Column:
    """Return `due_date - offset` if the payment is early by more than `max_early`, otherwise `payment_date`."""
    return F.when(is_too_early(max_early), F.col("due_date") - F.lit(offset)).otherwise(
        F.col("payment_date")
    )


def repair_payment_dates(
    repayments: DataFrame,
    installments: DataFrame,
    max_early: timedelta = MAX_EARLY_PAYMENT_INTERVAL,
    offset: timedelta = BEFORE_DUE_OFFSET,
    keep: Sequence[str] = (),
    mark_orphans: bool = False,
) -> DataFrame:
    """Reset payment dates more than `max_early` before the due date to `due_date - offset`.

    Payments with no matching installment are dropped, or kept and flagged `is_orphan` if `mark_orphans` is set.
    `keep` lists installment columns to include in the result, saving the caller a second join.
    """
    repaired_date = repaired_payment_date(max_early, offset)
    return _repair_by_parent(
        repayments,
        "payment_date",
        repaired_date,
        installments,
        "installment_id",
        keep,
        mark_orphans,
    )


def _repair_by_parent(
    rows: DataFrame,
    column: str,
    repair_expr: Column,
    parent_df: DataFrame,
    join_key: str,
    keep: Sequence[str],
    mark_orphans: bool,
) -> DataFrame:
    """Join to the parent table and set `column` to `repair_expr`, which may reference parent columns."""
    joined_df = rows.join(
        parent_df.withColumn("_found", F.lit(True)),
        join_key,
        "left" if mark_orphans else "inner",
    )
    flag_columns = [F.col("_found").isNull().alias("is_orphan")] if mark_orphans else []
    return joined_df.withColumn(column, repair_expr).select(
        *rows.columns, *keep, *flag_columns
    )
