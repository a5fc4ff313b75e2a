"""Business measures, defined as aggregate expressions over the fact table at any grain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.money import percent_of, total


def total_orders() -> Column:
    """Return the order count."""
    return F.count("*").alias("orders")


def gmv() -> Column:
    """Return gross merchandise value (GMV), the sum of order amounts."""
    return total("total_amount").alias("gmv")


def interest() -> Column:
    """Return the unrounded interest per fact row. The rate is flat: it applies once, regardless of duration."""
    return percent_of(F.col("total_amount"), F.col("interest_rate"))


def interest_revenue() -> Column:
    """Return total interest, rounded once after summing."""
    return total(interest()).alias("interest_revenue")


def headline_measures() -> list[Column]:
    """Return the headline KPIs: order count, GMV and interest revenue."""
    return [total_orders(), gmv(), interest_revenue()]


def partial_measures() -> list[Column]:
    """Return partial aggregates of the headline KPIs, leaving `interest` unrounded for a later rollup."""
    return [total_orders(), gmv(), F.sum(interest()).alias("interest")]


def combined_measures() -> list[Column]:
    """Return the aggregates that roll up `partial_measures` rows into the headline KPIs."""
    return [
        F.sum("orders").alias("orders"),
        total("gmv").alias("gmv"),
        total("interest").alias("interest_revenue"),
    ]
