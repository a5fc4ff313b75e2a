"""Load raw operational tables into a store, enforcing their declared constraints."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.frames import conform_schema, union_all
from duebook.operators.id_sets import find_unknown_ids
from duebook.operators.keys import require_unique_key
from duebook.quality.constraints import too_long
from duebook.schemas import OPERATIONAL_TABLES, topological_generations
from duebook.session import run_in_parallel
from duebook.sources.scratch import materialized
from duebook.sources.store import Draft, Store
from duebook.sources.tables import Source, Tables, open_tables


def load_operational_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append valid source rows to the target, parent tables first, and quarantine invalid rows.

    Rows that exceed a string length limit or reference a row that wasn't loaded are written to
    `rejected_<table>` with a rejection reason. A null or duplicate primary key aborts the load, since there is
    no basis for choosing a row. IDs already in the target are skipped, so a failed load can safely be rerun.

    Returns one row per table with counts of rows read, rejected for each reason, and now stored.
    """
    tables = open_tables(spark, source)
    incoming = {
        name: conform_schema(tables[name], table.schema)
        for name, table in OPERATIONAL_TABLES.items()
    }
    store = Store(spark, target)
    for generation in topological_generations(OPERATIONAL_TABLES):
        with store.update() as draft:
            key_checks = [
                partial(
                    require_unique_key, incoming[name], OPERATIONAL_TABLES[name].key
                )
                for name in generation
            ]
            load_tasks = [
                partial(_load_table, draft, name, incoming[name]) for name in generation
            ]
            run_in_parallel(spark, *key_checks, *load_tasks)
    return union_all(
        run_in_parallel(
            spark,
            *[
                partial(_build_load_summary, name, incoming[name], store)
                for name in incoming
            ],
        )
    )


def with_rejection_reason(
    name: str, rows: DataFrame, loaded_tables: Tables
) -> DataFrame:
    """Validate string lengths and foreign keys, adding a `reason` of 'too_long', 'orphan' or null if valid."""
    table = OPERATIONAL_TABLES[name]
    is_orphan = F.lit(False)
    for foreign_key, parent in table.parents.items():
        # Compare only IDs with the parent. Materializing the unmatched IDs lets Spark see their size
        # and, if they are few, broadcast them to avoid shuffling the rows.
        unmatched_ids = materialized(
            find_unknown_ids(rows, loaded_tables[parent], foreign_key)
        )
        rows = rows.join(
            unmatched_ids.withColumn(f"_no_{parent}", F.lit(True)), foreign_key, "left"
        )
        is_orphan |= F.col(f"_no_{parent}")
    is_too_long = reduce(or_, too_long(name).values(), F.lit(False))
    rejection_reason = F.when(is_too_long, "too_long").when(is_orphan, "orphan")
    return rows.select(*table.columns, rejection_reason.alias("reason"))


def _load_table(draft: Draft, name: str, rows: DataFrame) -> None:
    if name in draft:
        rows = rows.join(draft[name], OPERATIONAL_TABLES[name].key, "left_anti")
    # Write all rows once, partitioned by rejection reason, then move the valid partition into the target table.
    validated_df = with_rejection_reason(name, rows, draft).fillna({"reason": "none"})
    draft.replace(
        f"rejected_{name}", validated_df, partition_by="reason", regroup=False
    )
    draft.move_partition(f"rejected_{name}", "none", name)


def _build_load_summary(name: str, incoming: DataFrame, store: Store) -> DataFrame:
    return store[f"rejected_{name}"].agg(
        F.lit(name).alias("table_name"),
        F.lit(incoming.count()).cast("long").alias("rows_read"),
        F.count_if(F.col("reason") == "too_long").alias("too_long"),
        F.count_if(F.col("reason") == "orphan").alias("orphans"),
        F.lit(store[name].count()).cast("long").alias("rows_loaded"),
    )
