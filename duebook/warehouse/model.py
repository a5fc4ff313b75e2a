"""The star schema: three dimensions and the order facts, derived from the operational tables without cleaning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import FIRST_DAY, LAST_CALENDAR_DAY
from duebook.functions.times import WEEKEND_DAYS, is_weekend
from duebook.operators.keys import first_per_key
from duebook.schemas import WAREHOUSE_TABLES
from duebook.sources.tables import Source, open_tables

FACTS = "fact_orders"
FACT_COLUMNS = WAREHOUSE_TABLES[FACTS].columns

# The operational source table for each slowly changing dimension.
DIMENSION_SOURCES = {"dim_customers": "customers", "dim_merchants": "merchants"}

# Fixed-width consumers expect names padded to the length of 'September' and 'Wednesday'.
PADDED_NAME_LENGTH = 9


def dim_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension. Phone numbers and signup dates are excluded from the warehouse."""
    return open_tables(spark, source)["customers"].select(
        *WAREHOUSE_TABLES["dim_customers"].columns
    )


def dim_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Build the merchant dimension."""
    return open_tables(spark, source)["merchants"].select(
        *WAREHOUSE_TABLES["dim_merchants"].columns
    )


def dim_date(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_CALENDAR_DAY,
    weekend_days: tuple[int, ...] = WEEKEND_DAYS,
    pad_names: bool = False,
) -> DataFrame:
    """Build the date dimension, with one row per day in the inclusive range. `day_of_week` is 1 for Sunday."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))

    def format_name(pattern: str) -> Column:
        text = F.date_format(day, pattern)
        return F.rpad(text, PADDED_NAME_LENGTH, " ") if pad_names else text

    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("date_key"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        format_name("MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("day_of_week"),
        format_name("EEEE").alias("day_name"),
        is_weekend(day, weekend_days).alias("is_weekend"),
    )


def first_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plan that defines each order's terms: the one with the lowest `plan_id`."""
    return first_per_key(
        open_tables(spark, source)["payment_plans"].dropna(subset="order_id"),
        ["order_id"],
        "plan_id",
    )


def as_facts(orders_with_terms: DataFrame, *extra_columns: str) -> DataFrame:
    """Project orders joined with their plan terms to the fact columns, followed by `extra_columns`."""
    time_columns = {
        "order_date_key": F.col("order_date").cast("date"),
        "order_time": F.col("order_date"),
    }
    return orders_with_terms.withColumns(time_columns).select(
        *FACT_COLUMNS, *extra_columns
    )


def order_facts(orders: DataFrame, plans: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact per order that has a plan, using the terms of the plan with the lowest `plan_id`."""
    # Force a sort-merge join: plans are already partitioned by order, but compress so well that Spark would
    # broadcast millions of rows.
    terms = first_per_key(plans, ["order_id"], "plan_id").hint("merge")
    return as_facts(orders.join(terms, "order_id"), *extra_columns)


def fact_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order fact table from all source orders."""
    tables = open_tables(spark, source)
    return order_facts(tables["loan_orders"], tables["payment_plans"])


def star_tables(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Build the named warehouse tables from the source, or all four by default."""
    builders = {
        "dim_customers": lambda: dim_customers(spark, source),
        "dim_merchants": lambda: dim_merchants(spark, source),
        "dim_date": lambda: dim_date(spark),
        FACTS: lambda: fact_orders(spark, source),
    }
    return {name: builders[name]() for name in names or builders}
