"""Sales totals and trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.analytics.measures import gmv, headline_measures, total_orders
from duebook.analytics.star import StarSchema
from duebook.functions.money import round_total
from duebook.functions.times import month_start
from duebook.sources.tables import Source


def executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headline KPIs in one row: order count, gross merchandise value (GMV) and interest revenue."""
    return StarSchema(spark, source).facts().agg(*headline_measures())


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headline KPIs by month. Facts with no order time are grouped under a null year and month."""
    group_keys = [
        F.year("order_time").alias("year"),
        F.month("order_time").alias("month"),
    ]
    return (
        StarSchema(spark, source).facts().groupBy(*group_keys).agg(*headline_measures())
    )


def calendar_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full date dimension with daily order count and GMV, zero-filled for days with no orders."""
    star = StarSchema(spark, source)
    sales = (
        star.facts()
        .groupBy(F.col("order_date_key").alias("date_key"))
        .agg(total_orders(), gmv())
    )
    daily_sales = star.calendar().join(sales, "date_key", "left")
    return daily_sales.withColumns(
        {"orders": F.zeroifnull("orders"), "gmv": round_total("gmv")}
    )


def orders_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by hour of day. `is_peak` flags the busiest hour, breaking ties by earliest hour."""
    facts = StarSchema(spark, source).facts().dropna(subset="order_time")
    hourly_orders = facts.groupBy(F.hour("order_time").alias("hour")).agg(
        total_orders()
    )
    # An unpartitioned window is safe here: there are at most 24 rows.
    return hourly_orders.withColumn(
        "is_peak", F.row_number().over(Window.orderBy(F.desc("orders"), "hour")) == 1
    )


def peak_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return the busiest hour of the day and its order count."""
    return orders_by_hour(spark, source).filter("is_peak").drop("is_peak")


def period_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly GMV per category with previous-month, same-month-last-year and year-to-date values."""
    facts = StarSchema(spark, source).facts("category").dropna(subset="order_time")
    monthly_gmv = facts.groupBy(
        "category", month_start("order_time").alias("month")
    ).agg(gmv())
    month_index = F.year("month") * 12 + F.month("month")

    def lag_gmv(months: int) -> Column:
        lag_window = (
            Window.partitionBy("category")
            .orderBy(month_index)
            .rangeBetween(-months, -months)
        )
        return round_total(F.sum("gmv").over(lag_window))

    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    return monthly_gmv.withColumns(
        {
            "previous_month_gmv": lag_gmv(1),
            "previous_year_gmv": lag_gmv(12),
            "ytd_gmv": round_total(F.sum("gmv").over(ytd_window)),
        }
    )
