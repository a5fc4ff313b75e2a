"""Tests for initial and incremental warehouse loads. Names and cities are fictional."""

import pyarrow.parquet as pq
import pytest
from duebook.schemas import WAREHOUSE_TABLES
from duebook.sources.feeds import changes_since
from duebook.sources.store import Store
from duebook.sources.tables import open_tables
from duebook.sources.upkeep import compact_tables
from duebook.warehouse.corrections import (
    catch_up_load,
    restate_fact_months,
    warehouse_drift,
)
from duebook.warehouse.history import customer_history
from duebook.warehouse.model import FACTS, dim_date
from tests.tables import as_table, after_snapshot, append_file, values, write_tables


def test_dim_date_has_friday_and_saturday_weekends(spark):
    dim_date_df = dim_date(spark, pad_names=True)
    assert dim_date_df.dtypes == [
        (field.name, field.type.simpleString())
        for field in WAREHOUSE_TABLES["dim_date"].fields
    ]
    assert values(
        dim_date_df.filter("is_weekend").groupBy("day_name", "day_of_week").count()
    ) == [
        ("Friday   ", 6, 365),
        ("Saturday ", 7, 365),
    ]


def test_overwritten_feed_file_is_reprocessed(spark, source):
    tables = write_tables(source)
    _, bookmark = changes_since(
        open_tables(spark, tables), "customers", after_snapshot(5), None
    )
    (feed_file,) = (source / "customer_feed.parquet").iterdir()
    pq.write_table(
        as_table(
            "customer_feed", [(1, None, None, None, None, None, after_snapshot(1))]
        ),
        feed_file,
    )
    assert values(
        changes_since(
            open_tables(spark, tables), "customers", after_snapshot(6), bookmark
        )[0],
        "customer_id",
    ) == [(1,)]


def test_catch_up_load_defers_orders_until_their_customer_arrives(
    spark, source, target
):
    tables = write_tables(
        source,
        customers=[(1,)],
        loan_orders=[(1, 1, 1, 100, after_snapshot(-5))],
        payment_plans=[(1, 1), (2, 2), (3, 3)],
        order_feed=[
            (2, 1, 1, None, None, after_snapshot(1)),
            (3, 2, 1, 300, after_snapshot(-900), after_snapshot(1)),
        ],
    )
    assert values(catch_up_load(spark, tables, target), "order_id", "total_amount") == [
        (2, "200.00")
    ]
    assert values(Store(spark, target)["orders_without_customer"], "order_id") == [(3,)]

    append_file(
        source,
        "customer_feed",
        [(2, None, None, None, None, after_snapshot(-2), after_snapshot(2))],
    )
    assert values(catch_up_load(spark, tables, target), "order_id", "order_time") == [
        (3, str(after_snapshot(-1)))
    ]
    assert catch_up_load(spark, tables, target).isEmpty()
    assert values(Store(spark, target)[FACTS], "order_id") == [(1,), (2,), (3,)]


def test_late_arriving_change_turns_subsequent_no_op_update_into_new_version(
    spark, source, target
):
    def make_feed_row(city: str, hour: int) -> tuple:
        return 1, "Ada", city, None, None, None, after_snapshot(hour)

    tables = write_tables(
        source, customers=[(1, "Ada", "Vela")], customer_feed=[make_feed_row("Vela", 3)]
    )
    assert values(customer_history(spark, tables, target), "version", "city") == [
        (1, "Vela")
    ]

    append_file(
        source, "customer_feed", [make_feed_row("Orin", 2), make_feed_row("Vela", 3)]
    )
    for _ in range(2):
        assert values(
            customer_history(spark, tables, target), "version", "city", "valid_to"
        ) == [
            (1, "Vela", str(after_snapshot(2))),
            (2, "Orin", str(after_snapshot(3))),
            (3, "Vela", None),
        ]
