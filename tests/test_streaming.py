"""Streams converge to the same state regardless of batching, input order, duplicate delivery or failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from duebook.schemas import FEED_TABLES
from duebook.sources.store import Store
from duebook.streaming.cash import stream_daily_collections
from duebook.streaming.credit import (
    stream_limit_alerts,
    stream_order_plan_match,
    stream_plan_balances,
)
from duebook.streaming.monitor import stream_defect_monitor
from duebook.streaming.runner import Pace
from duebook.streaming.sales import (
    stream_hourly_sales,
    stream_merchant_leaderboard,
    stream_order_sessions,
)
from duebook.streaming.warehouse import (
    stream_clean_load,
    stream_dim_customers,
    stream_warehouse_load,
)
from duebook.warehouse.model import FACTS
from tests.compare import assert_matches_sql
from tests.settings import Outage, outage
from tests.tables import (
    after_snapshot,
    generate_edge_case_rows,
    append_file,
    values,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMED_TABLES = {
    stream_dim_customers: ["customer_feed"],
    stream_hourly_sales: ["order_feed"],
    stream_merchant_leaderboard: ["order_feed"],
    stream_limit_alerts: ["order_feed"],
    stream_order_plan_match: ["order_feed", "plan_feed"],
    stream_defect_monitor: ["customer_feed", "order_feed"],
    stream_order_sessions: ["loan_orders"],
    stream_plan_balances: ["repayments_log"],
    stream_daily_collections: ["repayments_log"],
}


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_result_after_out_of_order_input_restart_and_crash(
    spark, source, target, stream
):
    rows = generate_edge_case_rows(seed=2)
    streamed_tables = STREAMED_TABLES[stream]
    tables = write_tables(
        source, **rows | {name: rows[name][::3] for name in streamed_tables}
    )
    stream(spark, tables, target)
    for name in streamed_tables:
        append_file(source, name, rows[name][1::3])
        append_file(source, name, rows[name][2::3])
    with outage(published=True), pytest.raises(StreamingQueryException):
        stream(spark, tables, target, ONE_FILE_PER_BATCH)

    assert_matches_sql(
        stream(spark, tables, target, ONE_FILE_PER_BATCH), tables, stream.__name__
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_replay_after_crash_is_idempotent(spark, source, target, published):
    tables = write_tables(
        source,
        loan_orders=[
            (1, 1, 1, 10, after_snapshot(1)),
            (2, 1, 1, 20, after_snapshot(2)),
        ],
    )
    append_file(source, "loan_orders", [(3, 1, 1, 40, after_snapshot(1.5))])

    with outage(at_publication=2, published=published), pytest.raises(
        StreamingQueryException
    ):
        stream_order_sessions(spark, tables, target, ONE_FILE_PER_BATCH)

    sessions_df = stream_order_sessions(spark, tables, target, ONE_FILE_PER_BATCH)
    assert values(sessions_df) == [
        (1, str(after_snapshot(1)), str(after_snapshot(2)), 3, "70.00")
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_daily_totals_are_correct_after_crash_recovery(
    spark, source, target, published
):
    tables = write_tables(source, repayments_log=[(1, 1, 10, after_snapshot(1))])
    append_file(source, "repayments_log", [(2, 1, 20, after_snapshot(2))])
    append_file(source, "repayments_log", [(3, 1, -5, after_snapshot(3))])

    with outage(at_publication=2, published=published), pytest.raises(
        StreamingQueryException
    ):
        stream_daily_collections(spark, tables, target, ONE_FILE_PER_BATCH)

    totals_df = stream_daily_collections(spark, tables, target, ONE_FILE_PER_BATCH)
    assert values(totals_df) == [("2026-07-01", None, 3, "30.00", "5.00")]


@pytest.mark.parametrize("first", ["order_feed", "plan_feed"])
def test_partial_extract_is_buffered_until_complete_and_recovered_after_crash(
    spark, source, target, first
):
    tables = write_tables(
        source,
        plan_feed=[(5, 1, 3, 5, after_snapshot(1))],
        order_feed=[(2, 1, 1, 10, after_snapshot(0), after_snapshot(1))],
    )
    extract = {
        "order_feed": [
            (1, 1, 1, 100, after_snapshot(1.5), after_snapshot(2)),
            (2, 1, 1, 20, after_snapshot(0), after_snapshot(2)),
        ],
        "plan_feed": [
            (5, 1, 12, 10, after_snapshot(2)),
            (6, 2, 6, 0, after_snapshot(2)),
        ],
    }
    append_file(source, first, extract.pop(first))
    assert stream_warehouse_load(spark, tables, target).isEmpty()

    append_file(source, *extract.popitem())
    with outage(at_publication=2), pytest.raises(Outage):
        stream_warehouse_load(spark, tables, target)

    facts_df = stream_warehouse_load(spark, tables, target)
    assert values(facts_df, "order_id", "total_amount", "duration_months") == [
        (1, "100.00", 12),
        (2, "20.00", 6),
    ]


def test_clean_load_matches_batch_result_after_restart_with_feeds_out_of_sync(
    spark, source, target
):
    rows = generate_edge_case_rows(seed=3)
    cutoffs = dict(
        zip(
            FEED_TABLES,
            (
                after_snapshot(12),
                after_snapshot(2),
                after_snapshot(15),
                after_snapshot(20),
            ),
        )
    )
    initial_rows = {
        name: [row for row in rows[name] if row[-1] <= cutoffs[name]]
        for name in FEED_TABLES
    }
    tables = write_tables(source, **rows | initial_rows)
    stream_clean_load(spark, tables, target)
    for name in FEED_TABLES:
        append_file(
            source,
            name,
            [
                row
                for row in rows[name]
                if not after_snapshot(5) < row[-1] <= cutoffs[name]
            ],
        )

    assert_matches_sql(
        stream_clean_load(spark, tables, target, final=True),
        tables,
        "stream_clean_load",
    )


@pytest.mark.parametrize("stream", [stream_daily_collections, stream_order_sessions])
def test_redelivered_file_does_not_change_totals(spark, source, target, stream):
    rows = {
        "repayments_log": [(1, 1, 30, after_snapshot(1))],
        "loan_orders": [(1, 1, 1, 30, after_snapshot(1))],
    }
    tables = write_tables(source, **rows)
    initial_result = values(stream(spark, tables, target))
    for name in rows:
        append_file(source, name, rows[name])

    assert (
        values(stream(spark, tables, target))
        == values(stream(spark, tables))
        == initial_result
    )


def test_running_load_buffers_plan_until_its_order_arrives(spark, source, target):
    tables = write_tables(
        source,
        plan_feed=[(1, 1, 3, 5, after_snapshot(1)), (2, None, 3, 5, after_snapshot(9))],
    )

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, target).marks.get("warehouse_load.batches", 0) < count:
            assert not load_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        load_future = pool.submit(
            stream_warehouse_load,
            spark,
            tables,
            target,
            Pace(every=timedelta(seconds=1)),
        )
        try:
            wait_for_batches(1)
            assert Store(spark, target)[FACTS].isEmpty()
            append_file(
                source,
                "order_feed",
                [(1, 7, None, 100, "2024-01-01", after_snapshot(9))],
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    assert values(load_future.result(), "order_id", "duration_months") == [(1, 3)]
    assert values(Store(spark, target)["unmatched_facts"], "missing_value") == [("7",)]


def test_plan_balances_deduplicate_repayments_and_quarantine_unmatched_rows(
    spark, source, target
):
    repayments = [
        (1, 1, 30, after_snapshot(-1)),
        (2, 9, 5, after_snapshot(-1)),
        (3, None, 5, after_snapshot(-1)),
    ]
    tables = write_tables(
        source, installments=[(1, 1, after_snapshot(0), 100)], repayments_log=repayments
    )
    append_file(source, "repayments_log", repayments)

    balances_df = stream_plan_balances(spark, tables, target, ONE_FILE_PER_BATCH)

    assert values(balances_df) == [
        (1, "100.00", 1, "30.00", "70.00", str(after_snapshot(-1)))
    ]
    assert values(Store(spark, target)["unmatched_repayments"], "repayment_id") == [
        (2,),
        (3,),
    ]


def test_late_arriving_refund_retracts_limit_alert(spark, source, target):
    tables = write_tables(
        source,
        customers=[(1, None, None, None, -100)],
        order_feed=[(2, 1, 1, 150, None, after_snapshot(2))],
    )
    assert values(stream_limit_alerts(spark, tables, target), "order_id", "spent") == [
        (2, "150.00")
    ]
    append_file(source, "order_feed", [(1, 1, 1, -50, None, after_snapshot(1))])
    assert stream_limit_alerts(spark, tables, target).isEmpty()


def test_stream_requires_source_directory_but_allows_it_to_be_empty(
    spark, source, target
):
    with pytest.raises(FileNotFoundError):
        stream_hourly_sales(spark, str(source), target)
    (source / "order_feed.parquet").mkdir(parents=True)
    assert stream_hourly_sales(spark, str(source), target).isEmpty()
    append_file(
        source, "order_feed", [(1, 1, 1, 10, after_snapshot(0.5), after_snapshot(1))]
    )
    assert values(stream_hourly_sales(spark, str(source), target)) == [
        (str(after_snapshot(0)), 1, 1, "10.00", 0)
    ]
