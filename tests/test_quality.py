"""Test data quality checks that SQL cannot express against Python references. Names and phone numbers are synthetic."""

import math
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from duebook.quality.constraints import check_primary_keys
from duebook.quality.duplicates import duplicate_repayments
from duebook.quality.identity import customer_identity_groups
from duebook.quality.outliers import outlier_limits
from duebook.quality.profile import (
    ACCOUNT_COLUMNS,
    approx_column_profile,
    approx_dominant_accounts,
)
from tests.compare import query_duckdb_rows
from tests.tables import MICROSECOND, MINUTE, after_snapshot, values, write_tables


def test_primary_key_check_reports_null_keys_and_distinguishes_null_from_empty_string(
    spark, source
):
    tables = write_tables(
        source,
        products=[(None, 1, "a"), (1, 1, None), (1, 1, ""), (1, 1, ""), (2, 1, "a")],
    )
    assert values(check_primary_keys(spark, tables)) == [
        ("products", None, 1, 1),
        ("products", 1, 3, 2),
    ]


def test_duplicate_repayment_chain_can_span_more_than_max_gap(spark, source):
    times = [
        after_snapshot(0),
        after_snapshot(0),
        after_snapshot(0) + 5 * MINUTE,
        after_snapshot(0) + 10 * MINUTE,
        after_snapshot(0) + 15 * MINUTE + MICROSECOND,
        after_snapshot(0.3),
    ]
    tables = write_tables(
        source, repayments_log=[(9 - i, 1, 10, time) for i, time in enumerate(times)]
    )
    pairs = values(duplicate_repayments(spark, tables), "repayment_id", "original_id")
    assert pairs == [(4, 5), (6, 8), (7, 8), (9, 8)]


def test_identity_groups_match_reference_connected_components(spark, either_input):
    customers = query_duckdb_rows(
        either_input, "SELECT * EXCLUDE (signup_date) FROM customers"
    )
    ids_by_match_key = defaultdict(set)
    credit_limits = {}
    for customer_id, name, city, phone, credit_limit in customers:
        credit_limits[customer_id] = abs(credit_limit or 0)
        digits = re.sub("[^0-9]", "", phone or "")
        if len(digits) >= 7 and not re.search("[A-Za-z]", phone):
            ids_by_match_key[digits].add(customer_id)
        name, city = (" ".join((text or "").lower().split()) for text in (name, city))
        if name and city not in ("", "none", "unknown"):
            ids_by_match_key[name, city].add(customer_id)
    group_by_customer = {customer_id: {customer_id} for customer_id in credit_limits}
    for linked_ids in ids_by_match_key.values():
        merged_group = set().union(
            *(group_by_customer[member] for member in linked_ids)
        )
        group_by_customer.update(dict.fromkeys(merged_group, merged_group))

    assert sorted(customer_identity_groups(spark, either_input).collect()) == [
        (
            customer_id,
            min(group),
            len(group),
            sum(credit_limits[member] for member in group),
        )
        for customer_id, group in sorted(group_by_customer.items())
    ]


def assert_limits_match_reference(spark, tables):
    sql = """
        SELECT merchant_id, list(monthly_payment_amount)
        FROM installments JOIN payment_plans USING (plan_id) JOIN loan_orders USING (order_id)
        WHERE monthly_payment_amount > 0 AND merchant_id IS NOT NULL GROUP BY ALL ORDER BY 1
    """
    expected = []
    for merchant_id, amounts in query_duckdb_rows(tables, sql):
        inliers, previous_inliers = amounts, None
        while inliers != previous_inliers:
            log_amounts = [math.log(amount) for amount in inliers]
            limit = math.exp(
                statistics.fmean(log_amounts) + 3 * statistics.pstdev(log_amounts)
            )
            inliers, previous_inliers = [
                amount for amount in inliers if amount <= limit + 0.001
            ], inliers
        mean = (sum(inliers) / len(inliers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected.append(
            (
                merchant_id,
                len(amounts),
                len(amounts) - len(inliers),
                pytest.approx(limit, rel=1e-9),
                mean,
            )
        )
    assert sorted(outlier_limits(spark, tables).collect()) == expected


def test_outlier_limits_match_per_merchant_sigma_clipping(spark, either_input):
    assert_limits_match_reference(spark, either_input)


def test_sigma_clipping_converges_when_remaining_amounts_are_equal(spark, source):
    amounts = ["777.77"] * 60 + [900, 5000, 99999999]
    installments = [(i, 1, None, amount) for i, amount in enumerate(amounts)]
    tables = write_tables(
        source,
        loan_orders=[(1, 1, 1)],
        payment_plans=[(1, 1)],
        installments=installments,
    )
    assert_limits_match_reference(spark, tables)


def test_column_profiles_have_exact_counts_and_approximate_cardinality(
    spark, either_input
):
    profiles = approx_column_profile(spark, either_input).collect()
    assert len(profiles) == 33
    for table, column, *counts, approx_distinct in profiles:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((*expected, exact_distinct),) = query_duckdb_rows(either_input, sql)
        assert counts == expected
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_empty_and_all_null_columns_have_zero_distinct_values(spark, source):
    profiles_df = approx_column_profile(spark, write_tables(source, customers=[(1,)]))
    counts = Counter(values(profiles_df, "row_count", "null_count", "distinct_values"))
    assert counts == {(1, 0, 1): 1, (1, 1, 0): 5, (0, 0, 0): 27}


def test_dominant_accounts_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, awkward_or_large
):
    reported = approx_dominant_accounts(spark, awkward_or_large).collect()
    for table, column in ACCOUNT_COLUMNS:
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(query_duckdb_rows(awkward_or_large, sql))
        total = sum(counts.values())
        reported_by_key = {
            row.key_value: row
            for row in reported
            if (row.table_name, row.column_name) == (table, column)
        }
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            reported_by_key
        )
        for key, row in reported_by_key.items():
            assert row.total_rows == total
            assert (
                counts[key]
                >= 0.005 * row.total_rows
                >= abs(row.estimated_rows - counts[key])
            )
