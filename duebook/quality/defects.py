"""Predicates for known defects in the raw tables, each corresponding to one cleaning rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning import rules
from duebook.functions.text import capitalize, strip
from duebook.operators.frames import union_all
from duebook.sources.tables import Source, open_tables


def customer_defects() -> dict[str, Column]:
    """Return predicates on customers, keyed by defect name."""
    city = F.col("city")
    needs_normalization = city != capitalize(strip(city))
    is_lowercase = city == F.lower(city)
    return {
        "mixed_case_city": needs_normalization & ~is_lowercase,
        "lower_case_city": needs_normalization & is_lowercase,
        "missing_city": city.isNull(),
        "phone_text": F.col("phone_number").contains(rules.PHONE_ERROR),
        "negative_limit": F.col("credit_limit") < 0,
        "padded_name": F.col("full_name") != strip("full_name"),
    }


def order_defects() -> dict[str, Column]:
    """Return predicates on orders, keyed by defect name. Rows must include the customer's `signup_date`."""
    return {
        "missing_amount": F.col("total_amount").isNull(),
        "order_before_signup": rules.is_before_signup(),
    }


def installment_defects() -> dict[str, Column]:
    """Return predicates on installments, keyed by defect name."""
    status = F.col("installment_status")
    return {
        "unknown_status": status.isNull() | ~status.isin(*rules.STATUSES),
        "outlier_installment": F.col("monthly_payment_amount")
        > rules.INSTALLMENT_LIMIT,
    }


def repayment_defects() -> dict[str, Column]:
    """Return predicates on repayments, keyed by defect name. Rows must include the installment's `due_date`."""
    return {"early_payment": rules.is_too_early()}


def audit_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows affected by each of the eleven known defects, in one pass per table."""
    tables = open_tables(spark, source)
    customers = tables["customers"]
    installments = tables["installments"]
    orders = tables["loan_orders"].join(customers, "customer_id", "left")
    repayments = tables["repayments_log"].join(installments, "installment_id", "left")
    return union_all(
        [
            _count_defects("customers", customers, customer_defects()),
            _count_defects("loan_orders", orders, order_defects()),
            _count_defects("installments", installments, installment_defects()),
            _count_defects("repayments_log", repayments, repayment_defects()),
        ]
    )


def _count_defects(
    table_name: str, df: DataFrame, defects: dict[str, Column]
) -> DataFrame:
    counts = [
        F.count_if(condition).alias(defect) for defect, condition in defects.items()
    ]
    return (
        df.agg(F.count("*").alias("rows_checked"), *counts)
        .unpivot("rows_checked", list(defects), "defect", "rows_found")
        .select(
            "defect",
            F.lit(table_name).alias("table_name"),
            "rows_checked",
            "rows_found",
        )
    )
