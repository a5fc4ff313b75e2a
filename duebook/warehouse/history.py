"""SCD Type 2 history of customer names, cities and credit limits, which the dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.times import timestamp_literal
from duebook.schemas import WAREHOUSE_TABLES
from duebook.sources.feeds import read_feed
from duebook.sources.store import KEY_RANGE, Store
from duebook.sources.tables import Source, open_tables

HISTORY = "customer_history"
OBSERVATIONS = "customer_sightings"
TRACKED_COLUMNS = WAREHOUSE_TABLES["dim_customers"].attributes


def customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the customer feed into an SCD Type 2 table with one row per customer version, and return it.

    The table is seeded from the snapshot, whose versions have a null `valid_from`. Only customers with new
    feed rows are recomputed. Every feed row is also retained in `customer_sightings`, because a row that
    changed nothing can still become a version if an earlier change arrives late.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    with store.update() as draft:
        draft.start_from(
            HISTORY, _build_initial_versions(tables["customers"]), KEY_RANGE
        )
        feed_df = read_feed(tables, "customers")
        observations = feed_df.select(
            "customer_id", *TRACKED_COLUMNS, F.col("extracted_at").alias("valid_from")
        ).distinct()
        if OBSERVATIONS in draft:
            observations = observations.join(
                draft[OBSERVATIONS], ["customer_id", "valid_from"], "left_anti"
            )
        new_observations = draft.append(OBSERVATIONS, observations)

        versions, stored_observations = (
            draft.near(name, new_observations, "customer_id")
            for name in (HISTORY, OBSERVATIONS)
        )
        snapshot_versions = versions.filter(F.col("valid_from").isNull()).select(
            *new_observations.columns
        )
        affected_observations = snapshot_versions.unionByName(stored_observations).join(
            new_observations, "customer_id", "left_semi"
        )
        # A new observation never reduces a customer's version count, so the upsert needs no deletes.
        draft.merge(
            HISTORY, _versions(affected_observations), ["customer_id", "version"]
        )
    return store[HISTORY]


def _build_initial_versions(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.lit(1).alias("version"),
        *TRACKED_COLUMNS,
        timestamp_literal(None).alias("valid_from"),
        timestamp_literal(None).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def _versions(observations: DataFrame) -> DataFrame:
    """Give each change a version and validity interval. Expects at most one observation per customer per extract."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    valid_to = F.lead("valid_from").over(customer_window)
    return (
        observations.withColumn(
            "is_change",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(customer_window)),
        )
        .filter("is_change")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            *TRACKED_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
