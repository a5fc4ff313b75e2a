"""Dry-run previews of individual cleaning rules, showing the affected rows with `before` and `after` values.

Use these to review a rule on new data before the cleaning job applies it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning import rules
from duebook.sources.tables import Source, open_tables, scan_table


def stripped_names(spark: SparkSession, source: Source) -> DataFrame:
    """Preview trimming leading and trailing whitespace from customer names."""
    return _preview_changes(
        scan_table(spark, source, "customers"), "full_name", rules.strip_text
    )


def capitalized_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Preview trimming and capitalizing city names."""
    return _preview_changes(
        scan_table(spark, source, "customers"), "city", rules.capitalize_text
    )


def labelled_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Preview filling in a default label for cities that count as missing after capitalization."""
    capitalized_df = rules.capitalize_text(
        scan_table(spark, source, "customers"), "city"
    )
    return _preview_changes(capitalized_df, "city", rules.fill_label)


def repaired_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Preview replacing error tokens in phone numbers."""
    return _preview_changes(
        scan_table(spark, source, "customers"), "phone_number", rules.replace_token
    )


def repaired_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Preview replacing negative credit limits with their absolute values."""
    return _preview_changes(
        scan_table(spark, source, "customers"), "credit_limit", rules.repair_sign
    )


def filled_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Preview imputing missing order amounts with the mean."""
    return _preview_changes(
        scan_table(spark, source, "loan_orders"), "total_amount", rules.impute_mean
    )


def moved_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Preview correcting order dates to fall after the customer's signup date."""
    tables = open_tables(spark, source)
    customers = tables["customers"]
    return _preview_changes(
        tables["loan_orders"],
        "order_date",
        lambda df, _: rules.repair_order_dates(df, customers),
    )


def replaced_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Preview replacing outlier installment amounts with the mean of the non-outliers."""
    return _preview_changes(
        scan_table(spark, source, "installments"),
        "monthly_payment_amount",
        rules.replace_outliers,
    )


def reset_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Preview resetting unrecognized installment statuses."""
    return _preview_changes(
        scan_table(spark, source, "installments"),
        "installment_status",
        rules.coerce_category,
    )


def moved_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Preview correcting invalid payment dates to the day before the due date."""
    tables = open_tables(spark, source)
    installments = tables["installments"]
    return _preview_changes(
        tables["repayments_log"],
        "payment_date",
        lambda df, _: rules.repair_payment_dates(df, installments),
    )


PREVIEWS = [
    stripped_names,
    capitalized_cities,
    labelled_cities,
    repaired_phones,
    repaired_limits,
    filled_amounts,
    moved_orders,
    replaced_outliers,
    reset_statuses,
    moved_payments,
]


def _preview_changes(
    df: DataFrame, column: str, rule: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    cleaned_df = rule(df.withColumn("before", F.col(column)), column).withColumnRenamed(
        column, "after"
    )
    return cleaned_df.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        df.columns[0], "before", "after"
    )
