"""Apply the cleaning rules to whole tables.

Repairs don't cascade: a repayment keeps an amount copied from an outlier installment, and the plans
of a dropped order are retained. Cleaning is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.cleaning import rules
from duebook.schemas import OPERATIONAL_TABLES
from duebook.sources.tables import Source, open_tables

# Metadata key indicating that a target's tables have been cleaned.
IS_CLEAN = "is_clean"


def repair_customers(customers: DataFrame) -> DataFrame:
    """Apply the customer cleaning rules. They are stateless, so they also work on streaming DataFrames."""
    return (
        customers.transform(rules.strip_text, "full_name")
        .transform(rules.capitalize_text, "city")
        .transform(rules.fill_label, "city")
        .transform(rules.replace_token, "phone_number")
        .transform(rules.repair_sign, "credit_limit")
    )


def clean_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with trimmed names, normalized cities, repaired phone numbers and non-negative limits."""
    return repair_customers(open_tables(spark, source)["customers"])


def clean_orders(
    spark: SparkSession, source: Source, mark_orphans: bool = False
) -> DataFrame:
    """Return orders of known customers, with null amounts imputed and pre-signup dates moved to after signup.

    The mean used for imputation is computed before orphan orders are dropped, so it includes them.
    If `mark_orphans` is set, they are kept and flagged `is_orphan`.
    """
    tables = open_tables(spark, source)
    imputed_df = rules.impute_mean(tables["loan_orders"], "total_amount")
    return rules.repair_order_dates(
        imputed_df, tables["customers"], mark_orphans=mark_orphans
    )


def clean_order_batch(
    batch_df: DataFrame, all_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Clean a batch of orders, giving the same result for those rows as cleaning the full table."""
    return rules.repair_order_dates(
        rules.impute_mean(batch_df, "total_amount", population=all_orders), customers
    )


def clean_installments(spark: SparkSession, source: Source) -> DataFrame:
    """Return installments with outlier amounts replaced by the inlier mean and unknown statuses reset."""
    imputed_df = rules.replace_outliers(
        open_tables(spark, source)["installments"], "monthly_payment_amount"
    )
    return rules.coerce_category(imputed_df, "installment_status")


def clean_repayments(
    spark: SparkSession, source: Source, mark_orphans: bool = False
) -> DataFrame:
    """Return repayments of known installments, with dates over 360 days early moved to the day before the due date.

    If `mark_orphans` is set, repayments with no matching installment are kept and flagged `is_orphan`.
    """
    tables = open_tables(spark, source)
    repayments = tables["repayments_log"]
    installments = tables["installments"]
    return rules.repair_payment_dates(
        repayments, installments, mark_orphans=mark_orphans
    )


CLEANERS = {
    "customers": clean_customers,
    "loan_orders": clean_orders,
    "installments": clean_installments,
    "repayments_log": clean_repayments,
}

# Columns that the cleaning rules may modify, by table.
REPAIRED_COLUMNS = {
    "customers": ["full_name", "city", "phone_number", "credit_limit"],
    "loan_orders": ["total_amount", "order_date"],
    "installments": ["monthly_payment_amount", "installment_status"],
    "repayments_log": ["payment_date"],
}


def clean_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return all seven operational tables after cleaning. Merchants, products and plans pass through unchanged."""
    tables = open_tables(spark, source)
    return {
        name: CLEANERS[name](spark, tables) if name in CLEANERS else tables[name]
        for name in OPERATIONAL_TABLES
    }
