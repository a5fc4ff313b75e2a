"""Single-pass profiling of the raw tables, using fixed-size sketches to avoid shuffling values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.frames import explode_records, named_struct, union_all
from duebook.schemas import OPERATIONAL_TABLES
from duebook.sources.tables import Source, open_tables

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# Sketches are pre-aggregated into this many groups, so that no single task receives one from every input split.
MERGE_GROUPS = 256

# Foreign key columns in which a catch-all account would distort reports.
ACCOUNT_COLUMNS = (
    ("loan_orders", "customer_id"),
    ("loan_orders", "merchant_id"),
    ("products", "merchant_id"),
    ("installments", "plan_id"),
)


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for every operational column."""
    tables = open_tables(spark, source)

    def build_partial_profiles(name: str) -> DataFrame:
        columns = OPERATIONAL_TABLES[name].columns
        profiles = [_column_profile(column).alias(column) for column in columns]
        by_group = (
            tables[name]
            .groupBy(_merge_group())
            .agg(F.count("*").alias("rows"), *profiles)
        )
        return by_group.select(
            F.lit(name).alias("table_name"),
            "rows",
            explode_records(*map(F.col, columns)),
        )

    # An empty table yields no partial profile, so add a placeholder row for every column.
    declared_columns = [
        [name, column]
        for name, table in OPERATIONAL_TABLES.items()
        for column in table.columns
    ]
    placeholders = spark.range(1).select(
        F.explode(F.lit(declared_columns)).alias("names")
    )
    placeholders = placeholders.select(
        placeholders.names[0].alias("table_name"),
        placeholders.names[1].alias("column_name"),
    )
    return (
        union_all([*map(build_partial_profiles, OPERATIONAL_TABLES), placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum("rows") - F.sum("values")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def _column_profile(column: str) -> Column:
    # The HLL sketch doesn't support decimals or timestamps and skips empty strings, so hash the values first.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return named_struct(
        column_name=F.lit(column),
        values=F.count(column),
        sketch=F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS),
    )


def approx_dominant_accounts(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: customers, merchants and plans with at least `share` of a foreign key's non-null rows.

    The frequent-items sketch has an error below `share / 4`, and the reporting threshold is `0.75 * share`.
    So every id at or above `share` is reported, and none below `share / 2` is.
    """
    tables = open_tables(spark, source)
    # A sketch that tracks n items is off by at most 2.7 / n of the rows.
    max_items_tracked = F.lit(int(15 / share))
    top_k = F.lit(int(2 / share))
    foreign_keys = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("id"),
        )
        for name, column in ACCOUNT_COLUMNS
    )
    sketches = (
        foreign_keys.dropna(subset="id")
        .groupBy("table_name", "column_name", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("id"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    return (
        sketches.select(
            "*",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .withColumnsRenamed({"item": "key_value", "count": "estimated_rows"})
        .select(
            "table_name", "column_name", "key_value", "total_rows", "estimated_rows"
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
