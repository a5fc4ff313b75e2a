import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.crosscheck import build_crosscheck_sql
from duebook.plans.balances import (
    delinquency_aging,
    refresh_installment_statuses,
    repayment_reconciliation,
)
from duebook.plans.borrowing import order_velocity, over_limit_orders
from duebook.plans.delinquency import STATES, roll_rates
from duebook.plans.ledger import plan_statement
from duebook.plans.outlook import delinquency_projection, loss_provisions
from duebook.plans.schedule import (
    book_installments,
    installment_schedule,
    schedule_reconciliation,
)
from duebook.plans.vintages import vintage_curves
from duebook.sources.store import Store
from duebook.sources.tables import open_tables
from tests.compare import assert_matches_sql, query_duckdb_rows, get_physical_plan
from tests.settings import Outage, outage, settings
from tests.tables import values, write_tables


def test_installments_are_due_every_30_days_in_equal_rounded_amounts(spark, source):
    tables = write_tables(
        source,
        loan_orders=[
            (1, 1, 1, 1000, "2024-01-31 10:00:00"),
            (2, 1, 1, 0, None),
            (3, 1, 1, "-0.05", None),
        ],
        payment_plans=[(1, 1, 3), (2, 2, 1), (3, 1, 0), (4, 1, -1), (5, 3, 2)],
    )
    assert values(
        installment_schedule(spark, tables), "plan_id", "due_date", "amount"
    ) == [
        (1, "2024-03-01 10:00:00", "333.33"),
        (1, "2024-03-31 10:00:00", "333.33"),
        (1, "2024-04-30 10:00:00", "333.33"),
        (2, None, "12000.00"),
        (5, None, "-0.03"),
        (5, None, "-0.03"),
    ]


def test_book_installments_is_idempotent_and_reconciles(spark, source, target):
    tables = write_tables(
        source,
        loan_orders=[(1, 1, 1, 700, "2026-01-01")],
        payment_plans=[(1, 1, 1), (3, 1, 70), (2, 1, 2)],
        installments=[(2**31 - 1, 1, "2026-01-31", 700, "late")],
    )
    with outage(), pytest.raises(Outage):
        book_installments(spark, tables, target)
    assert_matches_sql(
        book_installments(spark, tables, target), tables, "book_installments"
    )
    assert book_installments(spark, tables, target).isEmpty()

    stored_df = Store(spark, target)["installments"]
    assert stored_df.count() == 73
    assert schedule_reconciliation(
        spark, {**open_tables(spark, tables), "installments": stored_df}
    ).isEmpty()


def test_schedule_reconciliation_avoids_union_and_sort_merge_join_on_plan_id(
    spark, awkward
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = get_physical_plan(schedule_reconciliation(spark, awkward))
    assert not re.findall(r"SortMergeJoin \[plan_id#\w+\]|Union", physical_plan)


def test_plan_without_installments_is_reported_once(spark, source):
    tables = write_tables(
        source,
        loan_orders=[(1, 1, 1, 600, "2026-01-01")],
        payment_plans=[(1, 1, 3), (1, 1, 3)],
    )
    assert values(schedule_reconciliation(spark, tables)) == [
        (1, 3, "200.00", 0, 3, 0, 0)
    ]


def test_payment_reversal_reopens_closed_plan(spark, source):
    tables = write_tables(
        source,
        loan_orders=[(1, 1, 1, 100, "2026-01-10")],
        payment_plans=[(1, 1, 1)],
        installments=[(1, 1, "2026-02-09", 100)],
        repayments_log=[
            (1, 1, 100, "2026-03-01"),
            (2, 1, -100, "2026-04-15"),
            (3, 1, 100, None),
        ],
    )
    assert values(
        roll_rates(spark, tables, since=date(2026, 1, 1), as_of=date(2026, 6, 1))
    ) == [
        ("2026-02-01", "current", "1-30", 1),
        ("2026-03-01", "1-30", "closed", 1),
        ("2026-04-01", "closed", "61-90", 1),
        ("2026-05-01", "61-90", "91+", 1),
    ]


def test_roll_rates_support_more_than_64_months(spark, awkward):
    transitions_df = roll_rates(spark, awkward, since=date(2020, 3, 1))
    assert_matches_sql(
        transitions_df.filter("month >= '2024-01-01'"), awkward, "roll_rates"
    )


def test_corrected_statuses_reconcile_with_ledger(spark, awkward):
    tables = open_tables(spark, awkward)
    corrected_df = (
        tables["installments"]
        .join(refresh_installment_statuses(spark, awkward), "installment_id", "left")
        .withColumn(
            "installment_status", F.coalesce("new_status", "installment_status")
        )
    )
    findings_df = repayment_reconciliation(
        spark, {**tables, "installments": corrected_df}
    )
    assert set(values(findings_df, "finding")) == {("no_amount",), ("overpaid",)}


def test_provisions_match_12_step_transition_matrix(spark, either_input):
    transitions = np.zeros((len(STATES), len(STATES)))
    for month, from_state, to_state, plan_count in query_duckdb_rows(
        either_input, build_crosscheck_sql("roll_rates")
    ):
        if month >= date(2025, 7, 1) and from_state != "91+":
            transitions[STATES.index(from_state), STATES.index(to_state)] += plan_count
    transitions += np.diag(transitions.sum(axis=1) == 0)
    expected_probs = dict(
        zip(
            STATES,
            np.linalg.matrix_power(
                transitions / transitions.sum(axis=1, keepdims=True), 12
            )[:, -1],
        )
    )

    provisions = sorted(
        loss_provisions(spark, either_input, recovery_share=0.25).collect()
    )

    aging_sql = f"SELECT plan_id, bucket, balance FROM ({build_crosscheck_sql('delinquency_aging')}) ORDER BY 1"
    assert [row[:3] for row in provisions] == query_duckdb_rows(either_input, aging_sql)
    for _, bucket, balance, default_prob, provision in provisions:
        assert default_prob == pytest.approx(expected_probs[bucket])
        assert float(provision) == pytest.approx(
            float(balance) * expected_probs[bucket] * 0.75, abs=0.00501
        )


def test_overpaying_one_installment_leaves_the_next_overdue(spark, source):
    tables = write_tables(
        source,
        installments=[
            (1, 1, "2026-05-01", 100),
            (2, 1, "2026-05-31 23:00:00", 100),
            (3, 1, "2026-07-01", 100),
        ],
        repayments_log=[(1, 1, 250)],
    )
    assert values(delinquency_aging(spark, tables)) == [
        (1, "200.00", "100.00", 31, "31-60")
    ]


@pytest.mark.parametrize(
    "query",
    [
        plan_statement,
        order_velocity,
        over_limit_orders,
        vintage_curves,
        roll_rates,
        delinquency_projection,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_match_sql_when_catch_all_accounts_span_partitions(
    spark, sample, many_partitions, query
):
    assert_matches_sql(query(spark, sample), sample, query.__name__)
