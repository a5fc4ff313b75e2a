from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product
from pathlib import Path

import pytest

from duebook.analytics import audiences
from duebook.analytics.dashboards import refresh_dashboards
from duebook.analytics.merchants import merchant_statements
from duebook.analytics.revenue import effective_yield
from duebook.analytics.sales import executive_kpis
from duebook.analytics.slices import DRIVER_COLUMNS, interest_drivers
from duebook.analytics.star import star_join
from duebook.crosscheck import build_crosscheck_sql
from duebook.functions.money import CENT
from duebook.sources.store import Store
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    query_duckdb_rows,
)
from tests.tables import after_snapshot, values, write_tables

CLEAN_FACTS = f"({build_crosscheck_sql('clean_facts')})"


def test_executive_kpis_count_each_order_once_using_first_plan(spark, source):
    tables = write_tables(
        source,
        customers=[(1,)],
        loan_orders=[
            (1, 1, 1, 1000),
            (2, 1, 1, None),
            (3, 1, 1, 2000),
            (4, None, 1, 6000),
            (5, 1, 1, 3000),
        ],
        payment_plans=[
            (2, 1, 12, 10),
            (1, 1, 3, 5),
            (3, 2, 6, 10),
            (4, 3, 12, None),
            (5, 4, 3, 5),
        ],
    )
    assert values(executive_kpis(spark, tables)) == [(3, "6000.00", "350.00")]


def test_interest_drivers_drill_down_by_highest_revenue(spark, either_input):
    query = f"""
        SELECT category, merchant_id::TEXT AS merchant_id, duration_months::TEXT AS duration_months, city,
               year(order_time)::TEXT AS year, coalesce(total_amount * interest_rate * 0.01, 0) AS interest
        FROM ({build_crosscheck_sql("star_join")})
    """
    facts, expected = query_duckdb(either_input, query).to_pylist(), set()
    for level in range(1, len(DRIVER_COLUMNS) + 1):
        revenue = {column: defaultdict(Decimal) for column in sorted(DRIVER_COLUMNS)}
        for fact, column in product(facts, DRIVER_COLUMNS):
            revenue[column][fact[column]] += fact["interest"]
        candidates = [
            (column, value)
            for column, sums in revenue.items()
            if len(sums) > 1
            for value in sums
        ]
        if candidates:
            column, top_value = max(
                candidates, key=lambda candidate: revenue[candidate[0]][candidate[1]]
            )
            rounded = {
                value: interest.quantize(CENT, ROUND_HALF_UP)
                for value, interest in revenue[column].items()
            }
            expected |= {
                (level, column, value, interest, value == top_value)
                for value, interest in rounded.items()
            }
            facts = [fact for fact in facts if fact[column] == top_value]

    drivers_df = interest_drivers(spark, either_input, depth=len(DRIVER_COLUMNS) + 1)

    assert (
        set(
            drivers_df.select(
                "level", "attribute", "value", "interest_revenue", "is_followed"
            ).collect()
        )
        == expected
    )
    assert {
        round(total_share, 9)
        for _, total_share in drivers_df.groupBy("level").sum("share").collect()
    } == {1}


def test_merchant_statements_are_idempotent_and_partitioned_by_month(
    spark, awkward, target
):
    merchant_statements(spark, awkward, target)
    merchant_statements(spark, awkward, target)
    statements_df = Store(spark, target)["merchant_statements"]
    assert_matches_sql(statements_df, awkward, "merchant_statements")
    partition_dirs = {Path(file).parent.name for file in statements_df.inputFiles()}
    assert partition_dirs == {
        f"month={month}" for (month,) in values(statements_df, "month")
    }


def test_receipts_discounted_at_effective_yield_equal_payouts(spark, either_input):
    query = f"""
        SELECT merchant_id, total_amount, duration_months,
               greatest(interest_rate, 0) / 100, greatest(commission_rate, 0) / 100
        FROM {CLEAN_FACTS} JOIN merchants USING (merchant_id) WHERE total_amount > 0 AND duration_months > 0
    """
    loans = defaultdict(list)
    for merchant_id, *loan in query_duckdb_rows(either_input, query):
        loans[merchant_id].append(loan)

    yields = effective_yield(spark, either_input).collect()

    assert sorted(row.merchant_id for row in yields) == sorted(loans)
    for merchant_id, order_count, gmv, growth, annual_growth in yields:
        payouts = present_value = 0
        for amount, months, rate, commission in loans[merchant_id]:
            payouts += float(amount) * (1 - commission)
            present_value += sum(
                float(amount) * (1 + rate) / months / growth**month
                for month in range(1, months + 1)
            )
        assert (order_count, gmv) == (
            len(loans[merchant_id]),
            sum(loan[0] for loan in loans[merchant_id]),
        )
        assert (present_value, annual_growth) == pytest.approx(
            (payouts, growth**12), rel=1e-11
        )


def test_effective_yield_equals_rate_for_interest_free_and_one_month_loans(
    spark, source
):
    tables = write_tables(
        source,
        customers=[(1,)],
        merchants=[(1,), (2,)],
        loan_orders=[
            (1, 1, 1, 100, after_snapshot(0)),
            (2, 1, 2, 100, after_snapshot(0)),
        ],
        payment_plans=[(1, 1, 12, 0), (2, 2, 1, 10)],
    )
    assert values(effective_yield(spark, tables), "monthly_growth") == [
        (1.0,),
        (pytest.approx(1.1),),
    ]


def test_approx_active_customers_are_within_tolerance_and_match_stored_sketches(
    spark, awkward_or_large, target
):
    query = f"""
        SELECT merchant_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_time, '%Y-%m'), strftime(order_time, '%Y'), 'all']) AS period
              FROM {CLEAN_FACTS} WHERE order_time IS NOT NULL)
        GROUP BY ALL ORDER BY 1 NULLS FIRST, 2
    """
    estimates_df = audiences.approx_active_customers(spark, awkward_or_large, target)

    exact_counts = query_duckdb_rows(awkward_or_large, query)
    assert values(estimates_df) == [
        (*row, pytest.approx(customers, rel=0.05, abs=2))
        for *row, customers in exact_counts
    ]
    assert_same_rows(
        audiences.audiences_by_period(Store(spark, target)["monthly_audiences"]),
        estimates_df,
    )


@pytest.mark.parametrize(
    "block", [audiences.BLOCK_MERCHANTS, 3], ids=["large blocks", "small blocks"]
)
def test_approx_merchant_overlap_is_within_tolerance_above_sketch_capacity(
    spark, source, monkeypatch, block
):
    monkeypatch.setattr(audiences, "BLOCK_MERCHANTS", block)
    customer_ids = {
        1: range(60_000),
        2: range(40_000, 90_000),
        5: range(3),
        9: range(-5, 0),
    }
    purchases = [
        (customer, merchant)
        for merchant, audience in (customer_ids | {7: [None], 8: [1]}).items()
        for customer in audience
    ]
    orders = [
        (order_id, *purchase)
        for order_id, purchase in enumerate(purchases + purchases[:10])
    ]
    tables = write_tables(
        source,
        merchants=[(merchant,) for merchant in [*customer_ids, 7]],
        loan_orders=orders,
    )

    overlaps = values(audiences.approx_merchant_overlap(spark, tables))

    assert [row[:2] for row in overlaps] == list(combinations(customer_ids, 2))
    for left, right, *estimates in overlaps:
        union_size = len({*customer_ids[left], *customer_ids[right]})
        intersection_size = len({*customer_ids[left]} & {*customer_ids[right]})
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=0.05 * union_size
        )
