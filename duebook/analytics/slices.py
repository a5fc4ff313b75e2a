"""Headline KPIs for any combination of filters, used by dashboard slicers and drill-downs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.analytics.measures import (
    combined_measures,
    headline_measures,
    partial_measures,
)
from duebook.analytics.star import StarSchema
from duebook.functions.money import safe_divide
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.sources.scratch import checkpointed
from duebook.sources.store import publish_table
from duebook.sources.tables import Source
from duebook.warehouse.model import FACT_COLUMNS

# Maps each dashboard filter to its bit in `unused_mask`. The bit is set when the filter is not applied.
FILTER_BITS = {"year": 8, "category": 4, "city": 2, "duration_months": 1}

# Candidate attributes for each drill-down level.
DRIVER_COLUMNS = ("category", "merchant_id", "duration_months", "city", "year")


def sales_by(
    spark: SparkSession, source: Source, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the headline KPIs grouped by `by`, which may name fact columns, dimension columns or `hour`."""
    attributes = [name for name in by if name not in (*FACT_COLUMNS, "hour")]
    facts = (
        StarSchema(spark, source)
        .facts(*attributes)
        .withColumn("hour", F.hour("order_time"))
    )
    return facts.groupBy(*by).agg(*headline_measures())


def gmv_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV by customer city and merchant category."""
    return sales_by(spark, source, ("city", "category")).drop(
        "orders", "interest_revenue"
    )


def orders_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by day of week and hour. `day_name` is null for dates outside the date dimension."""
    return sales_by(spark, source, ("day_name", "hour")).drop("gmv", "interest_revenue")


def interest_by_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return interest revenue by loan duration and interest rate."""
    return sales_by(spark, source, ("duration_months", "interest_rate")).drop(
        "orders", "gmv"
    )


def kpi_slices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the dashboard measures for every combination of the year, category, city and duration filters.

    The `unused_mask` bitmask distinguishes an unused filter from a null value: 8 for year, 4 for category,
    2 for city and 1 for duration. `customers` is an exact distinct count.
    """
    customer_totals = checkpointed(
        _load_facts_with_filter_columns(spark, source)
        .groupBy("customer_id", *FILTER_BITS)
        .agg(*partial_measures())
    )
    base_totals = customer_totals.groupBy(*FILTER_BITS).agg(
        *[F.sum(name).alias(name) for name in ("orders", "gmv", "interest")]
    )
    measures = base_totals.cube(*FILTER_BITS).agg(
        F.grouping_id().cast("int").alias("unused_mask"), *combined_measures()
    )
    join_keys = ["unused_mask", *FILTER_BITS]
    slices = null_safe_join(
        measures, _count_customers_by_slice(customer_totals), join_keys
    )
    return publish_table(
        slices.select(*join_keys, "orders", "customers", "gmv", "interest_revenue"),
        target,
        "kpi_slices",
    )


def _count_customers_by_slice(customer_totals: DataFrame) -> DataFrame:
    """Count distinct customers per slice, given one row per customer and combination of the four filter columns."""
    mask = F.col("unused_mask")
    city_bit = FILTER_BITS["city"]
    masked_columns = {
        name: F.when(mask.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in FILTER_BITS.items()
    }
    # Repartition by customer before exploding so the exploded rows are never shuffled.
    counts_by_city = (
        customer_totals.repartition("customer_id")
        .withColumn(
            "unused_mask",
            F.explode(
                F.lit(
                    [
                        bits
                        for bits in range(2 ** len(FILTER_BITS))
                        if not bits & city_bit
                    ]
                )
            ),
        )
        .withColumns(masked_columns)
        .select("customer_id", mask, *FILTER_BITS)
        .distinct()
        .groupBy(mask, *FILTER_BITS)
        .count()
    )
    # Each customer has one city, so distinct counts are additive across cities.
    return (
        counts_by_city.withColumn(
            "unused_mask", F.explode(F.array(mask, mask + city_bit))
        )
        .withColumns(masked_columns)
        .groupBy(mask, *FILTER_BITS)
        .agg(F.sum("count").alias("customers"))
    )


def interest_drivers(spark: SparkSession, source: Source, depth: int = 3) -> DataFrame:
    """Drill down into the top drivers of interest revenue, greedily choosing the split attribute at each level.

    Level 1 splits all facts by the attribute whose top value has the highest revenue. Each further level repeats
    this within the previous level's top value (`is_followed`), until `depth` is reached or no split remains.
    Ties are broken alphabetically by attribute and value. `share` is a value's fraction of its level's revenue.
    """
    base_totals = (
        _load_facts_with_filter_columns(spark, source)
        .groupBy(*DRIVER_COLUMNS)
        .agg(*partial_measures())
    )
    base_totals = checkpointed(
        base_totals.withColumns(
            {name: F.col(name).cast("string") for name in DRIVER_COLUMNS}
        )
    )
    attribute = F.col("attribute")
    value = F.col("value")
    revenue = F.col("interest_revenue")
    levels = []
    for level in range(1, depth + 1):
        unpivoted_df = base_totals.unpivot(
            ["orders", "gmv", "interest"], list(DRIVER_COLUMNS), "attribute", "value"
        )
        splits = unpivoted_df.groupBy(attribute, value).agg(*combined_measures())
        split_attribute, top_value, total_revenue = _find_best_split(splits)
        derived_columns = {
            "share": safe_divide(revenue, F.lit(total_revenue)),
            "is_followed": value.eqNullSafe(top_value),
        }
        levels.append(
            splits.filter(attribute == split_attribute)
            .select(F.lit(level).alias("level"), "*")
            .withColumns(derived_columns)
        )
        if split_attribute is None:
            break
        base_totals = base_totals.filter(F.col(split_attribute).eqNullSafe(top_value))
    return union_all(levels)


def _find_best_split(
    splits: DataFrame,
) -> tuple[str | None, str | None, Decimal | None]:
    """Return (attribute, top value, total revenue) for the attribute whose top value has the highest revenue.

    Only attributes with multiple values are considered. Returns (None, None, None) if there are none.
    """
    revenue = F.col("interest_revenue")
    attribute_stats = splits.groupBy("attribute").agg(
        F.min_by("value", F.struct(-revenue, "value")).alias("value"),
        F.sum(revenue).alias("whole"),
        F.max(revenue).alias("most"),
        F.count("*").alias("values"),
    )
    best_split = (
        attribute_stats.filter(F.col("values") > 1)
        .orderBy(F.desc("most"), "attribute")
        .first()
    )
    return (
        (best_split.attribute, best_split.value, best_split.whole)
        if best_split
        else (None, None, None)
    )


def _load_facts_with_filter_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Load facts with category, city and year. The year is populated even for dates outside the date dimension."""
    return (
        StarSchema(spark, source)
        .facts("category", "city")
        .withColumn("year", F.year("order_time"))
    )
