"""Reconciliation and backfill jobs for orders and late updates that the hourly load misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.analytics.star import StarSchema
from duebook.cleaning.tables import clean_order_batch
from duebook.functions.money import total
from duebook.operators.frames import compact_partitions, named_struct
from duebook.session import run_in_parallel
from duebook.sources.feeds import current_table
from duebook.sources.scratch import materialized
from duebook.sources.store import Store
from duebook.sources.tables import Source, Tables, open_tables
from duebook.warehouse.dimensions import dimension_batch, merge_dimensions
from duebook.warehouse.model import (
    DIMENSION_SOURCES,
    FACT_COLUMNS,
    FACTS,
    as_facts,
    fact_orders,
    order_facts,
)
from duebook.warehouse.storage import (
    UNMATCHED_FACTS,
    append_facts,
    is_clean,
    is_complete,
    open_warehouse,
    order_month,
    add_storage_columns,
    find_unmatched_references,
)

# Columns compared to detect drift, mapped from operational name to fact column name.
FACT_VALUES = {
    "customer_id": "customer_id",
    "merchant_id": "merchant_id",
    "total_amount": "total_amount",
    "order_date": "order_time",
    "duration_months": "duration_months",
    "interest_rate": "interest_rate",
}


def catch_up_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Clean and backfill all missing orders after an outage, regardless of age, and return the added facts.

    Missing amounts are imputed with the mean over all source orders. Orders without a customer cannot be
    cleaned; they are quarantined in `orders_without_customer` and retried on the next run. The dimensions
    are also updated, and each remains clean or raw as before.
    """
    tables = open_tables(spark, source)
    customers, orders, plans = (
        current_table(tables, name)
        for name in ("customers", "loan_orders", "payment_plans")
    )
    warehouse = open_warehouse(spark, tables, target, [FACTS])
    with warehouse.update() as draft:
        stored_dimensions = [name for name in DIMENSION_SOURCES if name in draft]
        merge_dimensions(
            draft, {name: dimension_batch(tables, name) for name in stored_dimensions}
        )
        missing_orders = materialized(
            compact_partitions(orders.join(draft[FACTS], "order_id", "left_anti"))
        )
        cleaned_orders = clean_order_batch(missing_orders, orders, customers)
        added_facts, _ = run_in_parallel(
            spark,
            lambda: append_facts(draft, order_facts(cleaned_orders, plans)),
            lambda: draft.replace(
                "orders_without_customer",
                missing_orders.join(customers, "customer_id", "left_anti"),
            ),
        )
    return added_facts.select(*FACT_COLUMNS)


def warehouse_drift(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Return the orders whose stored fact differs from a full rebuild from the latest source.

    `drift` is 'missing', 'obsolete' or 'changed'; changed rows also list the differing columns.
    Without a `warehouse` location, the stored facts are derived from the source's snapshot tables.
    With `clean`, or for a clean warehouse, the source is cleaned before the comparison.
    """
    tables = open_tables(spark, source)
    published_tables = Store(spark, warehouse) if warehouse else {}
    clean = clean or is_clean(published_tables)
    stored_facts = (
        published_tables[FACTS] if warehouse else _build_facts(spark, tables, clean)
    )
    stored = F.col("stored")
    recomputed = F.col("fresh")
    drift = (
        F.when(stored.isNull(), "missing")
        .when(recomputed.isNull(), "obsolete")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(~stored[name].eqNullSafe(recomputed[name]), name) for name in FACT_VALUES
    ]
    return _diff_facts(stored_facts, _recompute_facts(spark, tables, clean)).select(
        "order_id",
        drift.alias("drift"),
        F.when(drift == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        stored["total_amount"].alias("stored_amount"),
        recomputed["total_amount"].alias("fresh_amount"),
    )


def restate_fact_months(
    spark: SparkSession, source: Source, target: str | None = None, clean: bool = False
) -> DataFrame:
    """Reconcile the stored facts with a full rebuild, overwriting only the month partitions that differ.

    All affected partitions are published atomically, so an order that moves between months is never
    duplicated or lost. `clean` marks the warehouse as clean; the source is cleaned first for a clean warehouse.
    Returns each month's order count and GMV before and after, and whether it was rewritten.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, tables, target, [FACTS], clean)
    facts_before = warehouse[FACTS]
    drift_df = materialized(
        _diff_facts(facts_before, _recompute_facts(spark, tables, is_clean(warehouse)))
    )
    months = _get_affected_months(drift_df)
    if months:
        corrected_facts = as_facts(
            drift_df.dropna(subset="fresh").select("order_id", "fresh.*")
        )
        unchanged_facts = facts_before.filter(F.col("order_month").isin(months)).join(
            drift_df, "order_id", "left_anti"
        )
        with warehouse.update() as draft:
            draft.replace_partitions(
                FACTS,
                months,
                unchanged_facts.unionByName(add_storage_columns(corrected_facts)),
            )
            if is_complete(draft):
                retained_violations = draft[UNMATCHED_FACTS].join(
                    drift_df, F.col("row_id") == F.col("order_id"), "left_anti"
                )
                draft.replace(
                    UNMATCHED_FACTS,
                    retained_violations.unionByName(
                        find_unmatched_references(draft, corrected_facts)
                    ),
                )
    return _compare_by_month(facts_before, warehouse[FACTS], months)


def _compare_by_month(
    facts_before: DataFrame, facts_after: DataFrame, rewritten_months: list[str]
) -> DataFrame:
    def aggregate_by_month(facts: DataFrame, suffix: str) -> DataFrame:
        by_month = facts.groupBy(F.col("order_month").alias("month"))
        return by_month.agg(
            F.count("*").alias(f"orders_{suffix}"),
            total("total_amount").alias(f"gmv_{suffix}"),
        )

    monthly_totals = (
        aggregate_by_month(facts_before, "before")
        .join(aggregate_by_month(facts_after, "after"), "month", "full")
        .fillna(0)
    )
    return monthly_totals.withColumn("rewritten", F.col("month").isin(rewritten_months))


def _build_facts(spark: SparkSession, tables: Tables, clean: bool) -> DataFrame:
    return StarSchema(spark, tables).facts() if clean else fact_orders(spark, tables)


def _recompute_facts(spark: SparkSession, tables: Tables, clean: bool) -> DataFrame:
    """Rebuild the facts from the source with all feeds applied."""
    required_tables = [
        "loan_orders",
        "payment_plans",
        *(["customers"] if clean else []),
    ]
    return _build_facts(
        spark, {name: current_table(tables, name) for name in required_tables}, clean
    )


def _diff_facts(stored_facts: DataFrame, recomputed_facts: DataFrame) -> DataFrame:
    """Return the orders whose `stored` and `fresh` structs differ. A missing side is null."""
    values = named_struct(
        **{name: F.col(column) for name, column in FACT_VALUES.items()}
    )
    stored_df = stored_facts.select("order_id", values.alias("stored"))
    recomputed_df = recomputed_facts.select("order_id", values.alias("fresh"))
    return stored_df.join(recomputed_df, "order_id", "full").filter(
        ~F.col("stored").eqNullSafe(F.col("fresh"))
    )


def _get_affected_months(drift_df: DataFrame) -> list[str]:
    """Collect the old and new partitions of the drifted orders, at most one value per calendar month."""
    month_columns = [
        F.when(F.col(side).isNotNull(), order_month(f"{side}.order_date"))
        for side in ("stored", "fresh")
    ]
    months = (
        drift_df.select(F.explode(F.array(*month_columns)).alias("month"))
        .dropna()
        .distinct()
    )
    return [row.month for row in months.collect()]
