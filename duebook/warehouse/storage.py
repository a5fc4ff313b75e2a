"""Storage layout for the star schema, and write helpers shared by all warehouse jobs.

Facts are partitioned by `order_month`, and `loaded_at` records the incremental run that added them, if any.
Facts with no matching customer, merchant or date dimension row are retained to avoid losing revenue,
and are logged in `unmatched_facts`. A warehouse's metadata records whether it holds cleaned rows,
and every job that writes to it respects that setting.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.tables import IS_CLEAN, clean_customers, clean_orders
from duebook.functions.times import timestamp_literal, month_label
from duebook.operators.frames import compact_partitions
from duebook.operators.joins import null_safe_join
from duebook.quality.constraints import (
    as_foreign_key_violations,
    find_foreign_key_violations,
)
from duebook.schemas import WAREHOUSE_TABLES
from duebook.session import run_in_parallel
from duebook.sources.store import KEY_RANGE, Draft, Snapshot, Store
from duebook.sources.tables import Tables
from duebook.warehouse.model import DIMENSION_SOURCES, FACT_COLUMNS, FACTS, star_tables

UNMATCHED_FACTS = "unmatched_facts"
NULL_MONTH_PARTITION = "none"


def open_warehouse(
    spark: SparkSession,
    tables: Tables,
    target: str | None,
    required_tables: Iterable[str] = WAREHOUSE_TABLES,
    clean: bool = False,
) -> Store:
    """Open the warehouse at `target`, building any missing required tables from the snapshot `tables`.

    `clean` marks the warehouse as clean for this and all later writes.
    """
    store = Store(spark, target)
    with store.update() as draft:
        if clean:
            draft.marks[IS_CLEAN] = True
        if missing_tables := [name for name in required_tables if name not in store]:
            if is_clean(draft):
                cleaned_tables = {
                    "customers": clean_customers(spark, tables),
                    "loan_orders": clean_orders(spark, tables),
                }
                tables = ChainMap(cleaned_tables, tables)
            write_star(draft, star_tables(spark, tables, *missing_tables))
            if is_complete(draft):
                draft.replace(
                    UNMATCHED_FACTS, find_unmatched_references(draft, draft[FACTS])
                )
    return store


def is_clean(tables: Tables) -> bool:
    """Return whether `tables` is a store snapshot marked as holding cleaned rows."""
    return isinstance(tables, Snapshot) and tables.marks.get(IS_CLEAN, False)


def write_star(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given warehouse tables."""

    def write_table(name: str) -> None:
        if name == FACTS:
            draft.replace(
                FACTS, add_storage_columns(tables[FACTS]), partition_by="order_month"
            )
        else:
            draft.replace(
                name, tables[name], KEY_RANGE if name in DIMENSION_SOURCES else None
            )

    run_in_parallel(draft.spark, *[partial(write_table, name) for name in tables])


def append_facts(
    draft: Draft,
    facts: DataFrame,
    dimension_inserts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Append facts for orders not yet stored, log foreign key violations, and return the facts as written.

    When several loads are applied at once, `dimension_inserts` maps each dimension to the feed rows for the keys
    those loads inserted. A fact loaded before its dimension row first arrived is still logged as unmatched.
    """
    added_facts = draft.append(FACTS, add_storage_columns(facts))
    if not is_complete(draft) or not added_facts.inputFiles():
        return added_facts
    parent_tables = ChainMap(
        {"dim_customers": draft.near("dim_customers", added_facts, "customer_id")},
        draft,
    )
    violations = find_foreign_key_violations(FACTS, added_facts, parent_tables)
    for dimension, inserts_df in (dimension_inserts or {}).items():
        key = WAREHOUSE_TABLES[dimension].key
        first_seen = inserts_df.groupBy(key).agg(
            F.min("extracted_at").alias("first_seen")
        )
        early_arriving_facts = null_safe_join(added_facts, first_seen, [key]).filter(
            F.col("loaded_at") < F.col("first_seen")
        )
        violations = violations.unionByName(
            as_foreign_key_violations(FACTS, key, early_arriving_facts)
        )
    draft.append(UNMATCHED_FACTS, compact_partitions(violations))
    return added_facts


def find_unmatched_references(warehouse: Tables, facts: DataFrame) -> DataFrame:
    """Return the foreign key references in `facts` that have no matching dimension row."""
    return compact_partitions(find_foreign_key_violations(FACTS, facts, warehouse))


def is_complete(warehouse: Tables) -> bool:
    """Return whether all four warehouse tables exist. Some jobs can maintain the fact table on its own."""
    return all(name in warehouse for name in WAREHOUSE_TABLES)


def order_month(timestamp: Column | str) -> Column:
    """Return the month partition value for a timestamp."""
    return F.coalesce(month_label(timestamp), F.lit(NULL_MONTH_PARTITION))


def add_storage_columns(facts: DataFrame) -> DataFrame:
    """Select the fact columns plus the `loaded_at` audit column and the `order_month` partition column."""
    loaded_at = (
        F.col("loaded_at") if "loaded_at" in facts.columns else timestamp_literal(None)
    )
    return facts.select(
        *FACT_COLUMNS,
        loaded_at.alias("loaded_at"),
        order_month("order_time").alias("order_month"),
    )
