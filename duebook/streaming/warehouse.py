"""Streaming jobs that incrementally update the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.tables import repair_customers
from duebook.functions.times import timestamp_literal
from duebook.operators.frames import compact_partitions, empty_dataframe, union_all
from duebook.operators.joins import null_safe_join, prune_and_prefilter
from duebook.operators.keys import last_per_key, upsert
from duebook.schemas import (
    FEED_BY_TABLE,
    FEED_TABLES,
    OPERATIONAL_TABLES,
    WAREHOUSE_TABLES,
)
from duebook.session import run_in_parallel
from duebook.sources.scratch import materialized
from duebook.sources.store import KEY_RANGE, Draft, Store
from duebook.sources.tables import Tables, open_tables, read_stream
from duebook.streaming.runner import AVAILABLE_NOW, Pace, read_feeds, run_stream
from duebook.warehouse.dimensions import merge_dimension, new_members
from duebook.warehouse.model import DIMENSION_SOURCES, FACT_COLUMNS, FACTS
from duebook.warehouse.storage import append_facts, is_clean, open_warehouse
from duebook.warehouse.timeline import (
    amount_changes,
    cleaned,
    feed_versions,
    first_loads,
    with_plans,
)

# Staging table for feed rows that have been received but not yet applied.
PENDING = "pending_changes"
# State tables holding the latest applied version of each changed row. Orders and plans are seeded with the
# snapshot rows that have no fact yet.
LATEST_TABLES = {name: f"newest_{name}" for name in FEED_BY_TABLE}
# Per-extract deltas to the sum and count of all order amounts. Only maintained for a clean warehouse.
AMOUNT_CHANGES = "order_amount_changes"


def stream_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    final: bool = False,
    clean: bool = False,
) -> DataFrame:
    """Stream the four feeds into the dimension and fact tables, and return the facts.

    Late-arriving orders and plans are never dropped. An order is loaded as an immutable fact at the first
    extract where both the order and one of its plans are available, regardless of its age. An extract is
    applied only once the order and plan watermarks have both reached it, so each feed must deliver an
    extract's rows together.

    `final` treats all extracts received so far as complete and applies them. It is implied for a run without
    a target, which cannot be resumed. `clean` marks the warehouse as clean; rows are repaired before they
    are loaded into a clean warehouse.
    """
    return _load(spark, source, target, pace, final, clean)[FACTS].select(*FACT_COLUMNS)


def stream_clean_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    final: bool = False,
) -> DataFrame:
    """Run the streaming load with cleaning, and return the facts with their load time and customer attributes.

    Each row is repaired as if the full source had been cleaned as of its extract. In addition, an order is
    deferred until its customer arrives, and an extract until the customer feed's watermark reaches it.
    """
    warehouse = _load(spark, source, target, pace, final, clean=True)
    facts = warehouse[FACTS].select(*FACT_COLUMNS, "loaded_at")
    return null_safe_join(facts, warehouse["dim_customers"], ["customer_id"], "left")


def _load(
    spark: SparkSession,
    source: str,
    target: str | None,
    pace: Pace,
    final: bool,
    clean: bool,
) -> Store:
    if pace.every and pace.files_per_batch:
        raise ValueError(
            "A load that keeps running must take all waiting files in each batch"
        )
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, tables, target, clean=clean)
    with warehouse.update() as draft:
        _initialize_state(draft, tables)

    # When draining a backlog, micro-batches only stage rows, so the result is independent of how files are batched.
    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        for feed, max_extracted_at in (
            draft.append(PENDING, batch_df)
            .groupBy("feed")
            .agg(F.max("extracted_at"))
            .collect()
        ):
            draft.marks[f"{feed}.reached"] = max(
                max_extracted_at, _get_watermark(draft, feed)
            ).isoformat()
        if pace.every:
            _apply_extracts(draft, tables, final=False)

    run_stream(
        "warehouse_load",
        read_feeds(spark, source, list(FEED_TABLES), pace),
        warehouse,
        process_batch,
        pace,
    )
    with warehouse.update() as draft:
        _apply_extracts(draft, tables, final or target is None)
    return warehouse


def _initialize_state(draft: Draft, tables: Tables) -> None:
    def initialize_table(name: str) -> None:
        initial_df = empty_dataframe(draft.spark, OPERATIONAL_TABLES[name].schema)
        if "order_id" in initial_df.columns:
            initial_df = (
                tables[name]
                .dropna(subset="order_id")
                .join(draft[FACTS], "order_id", "left_anti")
                .to(initial_df.schema)
            )
        draft.replace(LATEST_TABLES[name], _as_initial_versions(initial_df), KEY_RANGE)

    run_in_parallel(
        draft.spark,
        *[
            partial(initialize_table, name)
            for name in FEED_BY_TABLE
            if LATEST_TABLES[name] not in draft
        ],
    )
    if is_clean(draft) and AMOUNT_CHANGES not in draft:
        changed_orders = draft[LATEST_TABLES["loan_orders"]].filter(
            F.col("extracted_at") > timestamp_literal(datetime.min)
        )
        orders = upsert(
            tables["loan_orders"], changed_orders.drop("extracted_at"), "order_id"
        )
        versions = orders.withColumns(
            {
                "seen_from": timestamp_literal(datetime.min),
                "seen_until": timestamp_literal(None),
            }
        )
        draft.replace(AMOUNT_CHANGES, amount_changes(versions))


def _get_watermark(draft: Draft, feed: str) -> datetime:
    return datetime.fromisoformat(
        draft.marks.get(f"{feed}.reached", datetime.min.isoformat())
    )


def _apply_extracts(draft: Draft, tables: Tables, final: bool) -> None:
    """Apply the complete pending extracts to the dimensions, then to the facts."""
    required_feeds = [
        "order_feed",
        "plan_feed",
        *(["customer_feed"] if is_clean(draft) else []),
    ]
    is_due = F.col("extracted_at") <= timestamp_literal(
        datetime.max
        if final
        else min(_get_watermark(draft, feed) for feed in required_feeds)
    )
    due = draft[PENDING].filter(is_due)
    if due.isEmpty():
        return
    new_versions = dict(
        zip(
            FEED_BY_TABLE,
            run_in_parallel(
                draft.spark,
                *[
                    partial(_get_new_versions, draft, due, name)
                    for name in FEED_BY_TABLE
                ],
            ),
        )
    )
    facts = _build_new_facts(draft, tables, new_versions)
    dimension_inserts = {
        dimension: new_members(draft, dimension, new_versions[name])
        for dimension, name in DIMENSION_SOURCES.items()
    }
    latest_versions = {
        name: last_per_key(df, [OPERATIONAL_TABLES[name].key], "extracted_at")
        for name, df in new_versions.items()
    }
    run_in_parallel(
        draft.spark,
        *[
            partial(merge_dimension, draft, dimension, latest_versions[name])
            for dimension, name in DIMENSION_SOURCES.items()
        ],
        *[
            partial(
                draft.merge, LATEST_TABLES[name], df, [OPERATIONAL_TABLES[name].key]
            )
            for name, df in latest_versions.items()
        ],
        partial(
            draft.replace, PENDING, compact_partitions(draft[PENDING].filter(~is_due))
        ),
    )
    append_facts(draft, facts, dimension_inserts)


def _get_new_versions(draft: Draft, due: DataFrame, name: str) -> DataFrame:
    """Return a table's row versions that are ready to apply, excluding any redelivered by a retry."""
    feed = FEED_BY_TABLE[name]
    key = OPERATIONAL_TABLES[name].key
    feed_df = due.filter(F.col("feed") == feed).select(*FEED_TABLES[feed].columns)
    applied_df = draft.near(LATEST_TABLES[name], feed_df, key).select(
        key, F.col("extracted_at").alias("applied_at")
    )
    joined_df = feed_df.join(applied_df, key, "left")
    return materialized(
        joined_df.filter("applied_at IS NULL OR extracted_at > applied_at").drop(
            "applied_at"
        )
    )


def _build_new_facts(
    draft: Draft, tables: Tables, new_versions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the facts completed by the new versions, each as of the first extract with all its inputs available."""
    affected_dfs = [new_versions["loan_orders"], new_versions["payment_plans"]]
    if is_clean(draft):
        new_customers = new_members(draft, "dim_customers", new_versions["customers"])
        affected_dfs.append(
            draft.near(LATEST_TABLES["loan_orders"], new_customers, "customer_id")
        )
    order_ids = union_all(df.select("order_id") for df in affected_dfs).dropna()
    unloaded_ids = materialized(
        order_ids.distinct().join(
            prune_and_prefilter(draft[FACTS], order_ids, "order_id"),
            "order_id",
            "left_anti",
        )
    )

    def build_versions(name: str, baseline_df: DataFrame) -> DataFrame:
        return feed_versions(
            baseline_df.unionByName(new_versions[name]),
            OPERATIONAL_TABLES[name].key,
            F.col("extracted_at"),
        )

    def get_baseline(name: str, batch_df: DataFrame) -> DataFrame:
        key = OPERATIONAL_TABLES[name].key
        existing_df = _as_initial_versions(
            prune_and_prefilter(tables[name], batch_df, key)
        ).unionByName(draft.near(LATEST_TABLES[name], batch_df, key))
        return _as_initial_versions(last_per_key(existing_df, [key], "extracted_at"))

    orders = build_versions(
        "loan_orders",
        draft.near(LATEST_TABLES["loan_orders"], unloaded_ids, "order_id"),
    )
    orders = orders.join(unloaded_ids, "order_id", "left_semi")
    plans = build_versions(
        "payment_plans",
        prune_and_prefilter(
            draft[LATEST_TABLES["payment_plans"]], unloaded_ids, "order_id"
        ),
    )
    if not is_clean(draft):
        return first_loads(with_plans(orders, plans))
    amount_deltas = amount_changes(
        build_versions(
            "loan_orders", get_baseline("loan_orders", new_versions["loan_orders"])
        )
    )
    draft.append(
        AMOUNT_CHANGES,
        amount_deltas.filter(F.col("time") > timestamp_literal(datetime.min)),
    )
    orders = materialized(orders)
    customers = build_versions("customers", get_baseline("customers", orders))
    return first_loads(
        cleaned(with_plans(orders, plans), customers, draft[AMOUNT_CHANGES])
    )


def _as_initial_versions(df: DataFrame) -> DataFrame:
    """Set `extracted_at` to the minimum timestamp so that the rows precede every extract."""
    return df.withColumn("extracted_at", timestamp_literal(datetime.min))


def stream_dim_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming customer changes, upsert them into the `live_customers` dimension, and return it.

    A stateful aggregation tracks the latest version of each changed customer, so stale versions never
    overwrite newer ones and batches need no comparison with the dimension. `updated_at` is null for snapshot rows.
    """
    name = "live_customers"

    def build_dimension_rows(customers: DataFrame) -> DataFrame:
        return repair_customers(customers).select(
            *WAREHOUSE_TABLES["dim_customers"].columns, "updated_at"
        )

    store = Store(spark, target)
    with store.update() as draft:
        snapshot = open_tables(spark, source)["customers"].withColumn(
            "updated_at", timestamp_literal(None)
        )
        draft.start_from(name, build_dimension_rows(snapshot), KEY_RANGE)

    feed_df = read_stream(spark, source, "customer_feed", pace.files_per_batch)
    versions = build_dimension_rows(
        feed_df.withColumnRenamed("extracted_at", "updated_at")
    )
    latest_versions = last_per_key(versions, ["customer_id"], "updated_at")
    run_stream(
        name,
        latest_versions,
        store,
        lambda draft, batch_df: draft.merge(name, batch_df, ["customer_id"]),
        pace,
    )
    return store[name]
