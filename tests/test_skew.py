"""Test that skew handling preserves results and distributes each hot key's rows across tasks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cleaning.tables import clean_orders
from duebook.functions.times import month_start
from duebook.operators import skew
from duebook.operators.running import add_running_totals, add_running_totals_by_key
from duebook.plans.borrowing import order_velocity, over_limit_orders
from duebook.plans.delinquency import roll_rates
from duebook.plans.ledger import dated_payments, plan_statement
from duebook.plans.receipts import payment_delay_quantiles
from duebook.plans.schedule import schedule_reconciliation
from duebook.plans.vintages import first_payment_defaults, vintage_curves
from duebook.quality.outliers import outlier_limits
from duebook.sources.scratch import materialized
from duebook.streaming.credit import stream_limit_alerts
from duebook.warehouse.installments import build_installment_facts
from tests.compare import assert_matches_sql, get_physical_plan
from tests.settings import settings
from tests.tables import DAY, MINUTE, after_snapshot, append_file, values, write_tables

ROWS = 90_000

# Make Spark apply its large-table join strategies to tables with only a few thousand rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def one_third_hot(spark):
    """Return skewed data: key 0 holds a third of the rows and key -1 a sixth."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 ELSE id END AS key"
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_detect_hot_keys_flags_only_frequent_keys_and_prioritizes_largest(
    one_third_hot, monkeypatch
):
    def get_hot_keys():
        return values(
            one_third_hot.filter(skew.detect_hot_keys(one_third_hot, "key"))
            .select("key")
            .distinct()
        )

    assert skew.detect_hot_keys(one_third_hot, "id") is None
    assert get_hot_keys() == [(-1,), (0,)]
    monkeypatch.setattr(skew, "MAX_HOT_IDS", 1)
    assert get_hot_keys() == [(0,)]


def test_hot_key_and_global_running_totals_are_distributed_across_partitions(
    one_third_hot, many_partitions
):
    totals = {"line": F.lit(1)}
    assert (
        max_partition_share(
            add_running_totals_by_key(one_third_hot, "key", ["id"], totals)
        )
        < 0.1
    )
    assert max_partition_share(add_running_totals(one_third_hot, ["id"], totals)) < 0.2


def test_hot_installment_repayments_are_aggregated_before_join(
    spark, source, many_partitions
):
    tables = write_tables(
        source,
        installments=[(i, 1, after_snapshot(0), 1) for i in range(ROWS)],
        repayments_log=[
            (i, i % 3 and i, 1, after_snapshot(0) - i * MINUTE) for i in range(ROWS)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        payments_df = dated_payments(spark, tables, month_start("payment_date"))
        assert max_partition_share(payments_df) < 0.15
    assert values(payments_df.agg(F.sum("cents_paid"))) == [(100 * ROWS,)]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (clean_orders, "customer_id"),
        (schedule_reconciliation, "plan_id"),
        (payment_delay_quantiles, "plan_id"),
        (over_limit_orders, "plan_id"),
        (outlier_limits, "plan_id"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_aqe_splits_skewed_join_on_hot_customer_or_plan(
    spark, source, monkeypatch, query, key
):
    ids, physical_plans = range(12_000), []
    tables = write_tables(
        source, customers=[(n,) for n in ids], payment_plans=[(n, n, 3, 0) for n in ids]
    )
    for batch in (ids[start::4] for start in range(4)):
        append_file(
            source,
            "loan_orders",
            [(n, n % 3 and n, n % 7, n, after_snapshot(0) - n * MINUTE) for n in batch],
        )
        append_file(
            source,
            "installments",
            [(n, n % 3 and n, after_snapshot(0) - n * DAY, 50_000 - n) for n in batch],
        )
        append_file(
            source,
            "repayments_log",
            [(n, n, n, after_snapshot(0) - n * MINUTE) for n in batch],
        )

    def execute_and_capture_plan(df: DataFrame) -> DataFrame:
        df.toArrow()
        physical_plans.append(get_physical_plan(df))
        return materialized(df)

    monkeypatch.setattr(
        "duebook.plans.borrowing.materialized", execute_and_capture_plan
    )
    monkeypatch.setattr(
        "duebook.quality.outliers.checkpointed", execute_and_capture_plan
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        execute_and_capture_plan(query(spark, tables))
    assert any(f"Join(skew=true) [{key}#" in plan for plan in physical_plans)


@pytest.mark.parametrize(
    "query",
    [
        plan_statement,
        order_velocity,
        over_limit_orders,
        vintage_curves,
        first_payment_defaults,
        roll_rates,
        stream_limit_alerts,
        build_installment_facts,
    ],
    ids=lambda query: query.__name__,
)
def test_hot_key_code_path_matches_sql(
    spark, awkward, small_keys_are_hot, many_partitions, query
):
    assert_matches_sql(query(spark, awkward), awkward, query.__name__)
