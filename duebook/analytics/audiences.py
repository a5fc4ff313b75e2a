"""Approximate merchant audience (distinct customer) counts and overlap, using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.analytics.measures import total_orders
from duebook.analytics.star import StarSchema
from duebook.functions.times import month_label, month_start
from duebook.sources.scratch import materialized
from duebook.sources.store import publish_table
from duebook.sources.tables import Source, open_tables

# 2^13 entries give both HLL and Theta sketches a standard error of about 1.1%; small sets are exact.
HLL_LG_CONFIG_K = 13

# Target number of merchants per block in the pairwise join. A block's sketches take up to about 16 MB.
BLOCK_MERCHANTS = 128


def approx_active_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate each merchant's distinct customers by month, by year and overall.

    Stores one HLL sketch per merchant and month in `monthly_audiences`, then merges them for each period.
    """
    monthly_sketches = (
        StarSchema(spark, source)
        .facts()
        .dropna(subset="order_time")
        .groupBy("merchant_id", month_start("order_time").alias("month"))
        .agg(
            total_orders(),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("audience"),
        )
    )
    return audiences_by_period(
        publish_table(monthly_sketches, target, "monthly_audiences")
    )


def audiences_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up stored monthly sketches into periods such as '2025-03', '2025' and 'all'."""
    periods = F.array(
        month_label("month"),
        F.substring_index(month_label("month"), "-", 1),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("customers"),
        )
    )


def approx_merchant_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the combined and shared customer counts for each pair of known merchants.

    Orders are scanned once to build one Theta sketch per merchant. Only the sketches are compared, so
    the remaining work scales with the number of merchant pairs, not with orders or customers.
    """
    tables = open_tables(spark, source)
    sketches = (
        tables["loan_orders"]
        .dropna(subset="customer_id")
        .groupBy("merchant_id")
        .agg(F.theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("audience"))
        .join(tables["merchants"], "merchant_id", "left_semi")
    )
    sketches = materialized(sketches)
    num_blocks = max(math.ceil(sketches.count() / BLOCK_MERCHANTS), 1)

    # Join on blocks so each sketch is shuffled once per block pair instead of once per merchant pair.
    side_a, side_b = (
        sketches.withColumn(
            "block", F.pmod(F.xxhash64("merchant_id"), num_blocks)
        ).toDF(f"id_{side}", f"audience_{side}", f"block_{side}")
        for side in "ab"
    )
    side_a = side_a.withColumn(
        "block_b", F.explode(F.sequence("block_a", F.lit(num_blocks - 1)))
    )
    side_b = side_b.withColumn("block_a", F.explode(F.sequence(F.lit(0), "block_b")))
    pairs = side_a.join(side_b.hint("merge"), ["block_a", "block_b"]).filter(
        "block_a < block_b OR id_a < id_b"
    )

    size_a = F.theta_sketch_estimate("audience_a")
    size_b = F.theta_sketch_estimate("audience_b")
    overlap = F.least(
        F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b")),
        size_a,
        size_b,
    )
    return pairs.withColumn("shared_customers", overlap).select(
        F.least("id_a", "id_b").alias("merchant_a"),
        F.greatest("id_a", "id_b").alias("merchant_b"),
        (size_a + size_b - F.col("shared_customers")).alias("combined_customers"),
        "shared_customers",
    )
