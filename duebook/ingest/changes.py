"""Snapshot-based change data capture (CDC) for sources without a change log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.times import timestamp_literal
from duebook.operators.frames import compact_partitions, empty_dataframe, union_all
from duebook.schemas import FEED_BY_TABLE, FEED_TABLES, OPERATIONAL_TABLES
from duebook.session import run_in_parallel
from duebook.sources.mirror import mirror_tables
from duebook.sources.scratch import materialized
from duebook.sources.store import KEY_RANGE, Draft, Store
from duebook.sources.tables import Source, open_tables

CHANGE_LOG = "source_changes"


def extract_source_changes(
    spark: SparkSession, source: Source, target: str, run_at: datetime
) -> DataFrame:
    """Diff customers, merchants, orders and plans against the previous run and append to their change feeds.

    The first run only takes a snapshot. The target can then serve as a source for the hourly and streaming
    loads: it holds that snapshot plus feeds of all inserts and updates, timestamped with `run_at`. Deletes are not
    captured because feeds can't represent them. Nothing is extracted if `run_at` is at or before the last run.

    Returns the run's changes: `table_name`, `row_id`, `change` and, for updates, `changed_columns`.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    if run_at.isoformat() > store.marks.get("extracted_at", ""):
        with store.update() as draft:
            change_logs = run_in_parallel(
                spark,
                *[
                    partial(_extract_table_changes, draft, name, tables[name], run_at)
                    for name in FEED_BY_TABLE
                ],
            )
            draft.append(CHANGE_LOG, compact_partitions(union_all(change_logs)))
            draft.marks["extracted_at"] = run_at.isoformat()
    mirror_tables(store, target, {feed: f"{feed}.parquet" for feed in FEED_TABLES})
    return (
        store[CHANGE_LOG]
        .filter(F.col("extracted_at") == timestamp_literal(run_at))
        .drop("extracted_at")
    )


def _extract_table_changes(
    draft: Draft, name: str, rows: DataFrame, run_at: datetime
) -> DataFrame:
    """Append a table's changes to its feed, upsert them into its state table and return the change log."""
    table = OPERATIONAL_TABLES[name]
    feed = FEED_BY_TABLE[name]
    state_table = f"last_seen_{name}"
    if state_table not in draft:
        draft.replace(state_table, draft.replace(name, rows), KEY_RANGE)
        rows = empty_dataframe(draft.spark, table.schema)
    before = F.col("before")
    diff_exprs = [
        F.when(~before[column].eqNullSafe(F.col(column)), column)
        for column in table.attributes
    ]
    changed_columns = F.concat_ws(",", *diff_exprs)
    previous_df = draft[state_table].select(
        table.key, F.struct(*table.attributes).alias("before")
    )
    joined_df = rows.join(previous_df, table.key, "left")
    diff_df = joined_df.filter(before.isNull() | (changed_columns != "")).select(
        *table.columns,
        timestamp_literal(run_at).alias("extracted_at"),
        F.when(before.isNull(), "inserted").otherwise("updated").alias("change"),
        F.when(before.isNotNull(), changed_columns).alias("changed_columns"),
    )
    changes = materialized(compact_partitions(diff_df))
    draft.append(feed, changes.select(*FEED_TABLES[feed].columns))
    draft.merge(state_table, changes, [table.key])
    return changes.select(
        F.lit(name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        "change",
        "changed_columns",
        "extracted_at",
    )
