"""Boundary tests for the cleaning rules. Names, phone numbers and their corrupted forms are synthetic."""

import pytest
from duebook.cleaning.tables import (
    clean_customers,
    clean_installments,
    clean_orders,
    clean_repayments,
)
from duebook.quality.defects import audit_defects
from tests.tables import values, write_tables

SIGNUP = "2024-03-01 10:00:00"
DUE = "2024-12-26 00:00:00"


def test_clean_customers_normalizes_fields(spark, source):
    customers = [
        (1, "  Ada Noor\t", " pORT vELA ", "010-ERR-30", -5000),
        (2, "Bo Lin", None, None, 0),
        (3, None, "NONE", "010-err-1", None),
        (4, "　", "", "ERRERR", 20000),
    ]
    assert values(
        clean_customers(spark, write_tables(source, customers=customers)).drop(
            "signup_date"
        )
    ) == [
        (1, "Ada Noor", "Port vela", "010-00-30", "5000.00"),
        (2, "Bo Lin", "Unknown", None, "0.00"),
        (3, None, "Unknown", "010-err-1", None),
        (4, "", "", "0000", "20000.00"),
    ]


def test_imputed_mean_includes_dropped_orders_and_only_pre_signup_dates_are_corrected(
    spark, source
):
    tables = write_tables(
        source,
        customers=[(1, None, None, None, None, SIGNUP), (2,)],
        loan_orders=[
            (1, 1, 1, 1000, SIGNUP),
            (2, 1, 1, None, "2024-03-01 09:59:59.999999"),
            (3, 2, 1, 2000, "2020-01-01 00:00:00"),
            (4, None, 1, 6000, SIGNUP),
            (5, 1, 1, 3000, None),
        ],
    )
    assert values(
        clean_orders(spark, tables), "order_id", "total_amount", "order_date"
    ) == [
        (1, "1000.00", SIGNUP),
        (2, "3000.00", "2024-03-01 11:00:00"),
        (3, "2000.00", "2020-01-01 00:00:00"),
        (5, "3000.00", None),
    ]


def test_amount_at_outlier_threshold_is_unchanged_and_excluded_from_mean(spark, source):
    rows = [
        (100, "completed"),
        ("200.01", "Late"),
        (50000, None),
        ("50000.01", "late "),
        (None, "late"),
    ]
    tables = write_tables(
        source, installments=[(row_id, 1, DUE, *row) for row_id, row in enumerate(rows)]
    )
    assert values(clean_installments(spark, tables).drop("plan_id", "due_date")) == [
        (0, "100.00", "completed"),
        (1, "200.01", "active"),
        (2, "50000.00", "active"),
        (3, "150.01", "active"),
        (4, None, "late"),
    ]


def test_outliers_become_null_without_normal_amounts(spark, source):
    tables = write_tables(source, installments=[(1, 1, DUE, 99999)])
    assert values(clean_installments(spark, tables), "monthly_payment_amount") == [
        (None,)
    ]


def test_payment_date_exactly_360_days_early_is_unchanged(spark, source):
    tables = write_tables(
        source,
        installments=[(1, 1, DUE)],
        repayments_log=[
            (1, 1, 5, "2024-01-01"),
            (2, 1, 5, "2023-12-31 23:59:59.999999"),
            (3, 9, 5),
            (4, 1, 5),
        ],
    )
    assert values(clean_repayments(spark, tables), "repayment_id", "payment_date") == [
        (1, "2024-01-01 00:00:00"),
        (2, "2024-12-25 00:00:00"),
        (4, None),
    ]
