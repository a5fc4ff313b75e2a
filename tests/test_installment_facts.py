"""Tests for installment settlement rules and the plan operators that affect per-task memory use."""

import re
from itertools import product

import pytest

from duebook.warehouse.installments import build_installment_facts
from tests.compare import assert_matches_sql, get_physical_plan
from tests.settings import settings
from tests.tables import after_snapshot, write_tables


def test_physical_plan_avoids_aggregate_by_installment_id_and_sort_by_plan_id(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(
        "duebook.warehouse.installments.publish_table", lambda df, *_, **__: df
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = get_physical_plan(build_installment_facts(spark, awkward))
    assert not re.findall(
        r"Aggregate\(keys?=\[installment_id|Sort \[plan_id", physical_plan
    )


@pytest.mark.parametrize("repeats", [1, 10], ids=["ordinary", "hot"])
def test_payments_and_reversals_with_same_timestamp_are_netted(
    spark, source, small_keys_are_hot, many_partitions, repeats
):
    payment_dates = [
        (after_snapshot(1), after_snapshot(1), after_snapshot(1)),
        (after_snapshot(1), after_snapshot(1), after_snapshot(2)),
        (after_snapshot(1), after_snapshot(2), after_snapshot(2)),
        (after_snapshot(1), after_snapshot(2), None),
    ]
    cases = list(
        enumerate(
            product([-5, 0, 5, 10], product([-10, 5, 10], repeat=3), payment_dates)
        )
    )
    payments = [
        (installment_id, *payment)
        for installment_id, (_, *history) in cases
        for payment in zip(*history)
    ] * repeats
    tables = write_tables(
        source,
        installments=[
            (installment_id, 1, after_snapshot(0), amount * repeats)
            for installment_id, (amount, *_) in cases
        ],
        repayments_log=[
            (repayment_id, *payment) for repayment_id, payment in enumerate(payments)
        ],
    )
    assert_matches_sql(
        build_installment_facts(spark, tables), tables, "build_installment_facts"
    )
