"""Customer reports: rankings and concentration by gross merchandise value (GMV), credit limits and signup cohorts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.analytics.measures import gmv, total_orders
from duebook.analytics.star import StarSchema
from duebook.functions.money import round_total, exact_mean, safe_divide
from duebook.functions.times import month_start, calendar_months_between
from duebook.operators.running import add_running_totals
from duebook.sources.scratch import checkpointed
from duebook.sources.tables import Source


def top_customers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top `count` customers by GMV, breaking ties by lowest customer ID."""
    sort_order = [F.desc("gmv"), "customer_id"]
    sales = (
        StarSchema(spark, source)
        .facts("full_name")
        .groupBy("customer_id", "full_name")
        .agg(total_orders(), gmv())
    )
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return (
        sales.orderBy(*sort_order)
        .limit(count)
        .select("customer_id", position, "full_name", "orders", "gmv")
    )


def top_customers_per_merchant(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each merchant's top `count` customers and their share of its GMV."""
    facts = (
        StarSchema(spark, source).facts().dropna(subset=["merchant_id", "customer_id"])
    )
    group_keys = ["merchant_id", "customer_id"]
    sales = facts.groupingSets([group_keys, ["merchant_id"]], *group_keys).agg(
        total_orders(), gmv()
    )
    # Rank the merchant subtotal first (position 0) so it passes the top-N filter along with the customer rows.
    # Spark applies the limit in each task before the shuffle, so even a large merchant shuffles few rows.
    is_customer = F.col("customer_id").isNotNull()
    rank_window = Window.partitionBy("merchant_id").orderBy(
        is_customer, F.desc("gmv"), "customer_id"
    )
    return (
        sales.withColumn("row", F.row_number().over(rank_window))
        .filter(F.col("row") <= count + 1)
        .withColumn(
            "share", safe_divide(F.col("gmv"), F.first("gmv").over(rank_window))
        )
        .filter(F.col("row") > 1)
        .select(
            *group_keys, (F.col("row") - 1).alias("position"), "orders", "gmv", "share"
        )
    )


def customer_concentration(
    spark: SparkSession, source: Source, core_share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Rank all customers by GMV and flag the top customers needed to reach `core_share` of the total."""
    customer_gmv = checkpointed(
        StarSchema(spark, source).facts().groupBy("customer_id").agg(gmv())
    )
    running_totals = {"position": F.lit(1), "cumulative_gmv": F.col("gmv")}
    ranked_df = add_running_totals(
        customer_gmv, [F.desc("gmv"), "customer_id"], running_totals
    )
    core_threshold = customer_gmv.agg(F.sum("gmv") * core_share).scalar()
    return ranked_df.withColumns(
        {
            "cumulative_gmv": round_total("cumulative_gmv"),
            "is_core": F.col("cumulative_gmv") - F.col("gmv") < core_threshold,
        }
    )


def avg_credit_limit(
    spark: SparkSession, source: Source, by: tuple[str, ...] = ("city",)
) -> DataFrame:
    """Return the customer count and mean credit limit grouped by `by`, or overall if `by` is empty.

    Customers with no orders are included.
    """
    groups = StarSchema(spark, source).customers().groupBy(*by)
    return groups.agg(
        F.count("*").alias("customers"),
        exact_mean("credit_limit").alias("avg_credit_limit"),
    )


def signup_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return active customers, orders and GMV by monthly signup cohort and months since signup (`age`).

    The source must be operational tables, since the warehouse doesn't store signup dates.
    """
    star = StarSchema(spark, source)
    cohort = month_start("signup_date").alias("cohort")
    cohort_sizes = (
        star.customers().groupBy(cohort).agg(F.count("*").alias("cohort_size"))
    )
    return (
        star.facts("signup_date")
        .dropna(subset=["signup_date", "order_time"])
        .groupBy(
            cohort, calendar_months_between("signup_date", "order_time").alias("age")
        )
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            total_orders(),
            gmv(),
        )
        .join(cohort_sizes, "cohort")
        .select("cohort", "age", "cohort_size", "active_customers", "orders", "gmv")
    )
