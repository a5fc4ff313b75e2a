"""Forecast delinquency and losses from recent roll rates, modeling a plan's state as a Markov chain.

A transition's probability is its share of all recent transitions from the same state; a state with no
observations is treated as absorbing. With only six states, the chain fits in a single row of small arrays.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import AS_OF
from duebook.functions.money import round_total
from duebook.functions.times import add_months
from duebook.plans.balances import OLDEST_BUCKET, delinquency_aging
from duebook.plans.delinquency import STATES, roll_rates
from duebook.sources.store import publish_table
from duebook.sources.tables import Source, open_tables


def delinquency_projection(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    months_back: int = 12,
    months_ahead: int = 12,
) -> DataFrame:
    """Project the monthly distribution of existing plans across delinquency states using recent roll rates.

    No new plans are added, so the total is the same in every month.
    """

    def append_next_month(acc: Column, _: Column) -> Column:
        counts = F.element_at(acc, -1)
        next_counts = F.transform(
            counts,
            lambda _, state: _dot_product(
                counts, F.transform("chances", lambda row: row[state])
            ),
        )
        return F.array_append(acc, next_counts)

    distributions = F.aggregate(
        _null_array(months_ahead), F.array("today"), append_next_month
    )
    return (
        _build_markov_chain(spark, source, as_of, months_back)
        .select(F.posexplode(distributions).alias("months_ahead", "spread"))
        .select(
            "months_ahead",
            F.explode(F.map_from_arrays(F.lit(STATES), "spread")).alias(
                "state", "expected_plans"
            ),
        )
    )


def loss_provisions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    months_back: int = 12,
    months_ahead: int = 12,
    recovery_share: float = 0.0,
) -> DataFrame:
    """Write each open plan's loss provision: balance times probability of default, net of expected recoveries.

    A plan defaults if it is already in the oldest aging bucket or reaches it within `months_ahead` months.
    `recovery_share` is the fraction of a defaulted balance that collections are expected to recover.
    """
    tables = open_tables(spark, source)
    default_state = STATES.index(OLDEST_BUCKET)

    def extend_horizon(probs: Column, _: Column) -> Column:
        return F.transform(
            "chances",
            lambda row, state: F.when(state == default_state, 1.0).otherwise(
                _dot_product(row, probs)
            ),
        )

    initial_probs = F.lit([float(state == OLDEST_BUCKET) for state in STATES])
    default_probs = F.aggregate(
        _null_array(months_ahead), initial_probs, extend_horizon
    )
    (probs_by_state,) = (
        _build_markov_chain(spark, tables, as_of, months_back)
        .select(default_probs)
        .first()
    )
    provisions = (
        delinquency_aging(spark, tables, as_of)
        .select("plan_id", "bucket", "balance")
        .withColumn(
            "default_chance",
            F.map_from_arrays(F.lit(STATES), F.lit(probs_by_state))[F.col("bucket")],
        )
        .withColumn(
            "provision",
            round_total(
                F.col("balance") * F.col("default_chance") * (1 - recovery_share)
            ),
        )
    )
    return publish_table(provisions, target, "loss_provisions")


def _build_markov_chain(
    spark: SparkSession, source: Source, as_of: date, months_back: int
) -> DataFrame:
    """Return a single row with the current plan count per state (`today`) and the transition matrix (`chances`)."""

    def count_plans_by_destination(condition: str) -> Column:
        sum_exprs = [
            f"nvl(sum(plans) FILTER (WHERE {condition} AND to_state = '{state}'), 0D)"
            for state in STATES
        ]
        return F.array(*map(F.expr, sum_exprs))

    def to_probabilities(transition_counts: Column, from_state: Column) -> Column:
        def transition_probability(count: Column, to_state: Column) -> Column:
            return F.coalesce(
                F.try_divide(count, _array_sum(transition_counts)),
                (to_state == from_state).cast("double"),
            )

        return F.transform(transition_counts, transition_probability)

    counts = roll_rates(spark, source, add_months(as_of, -months_back), as_of).agg(
        count_plans_by_destination(f"month = DATE '{add_months(as_of, -1)}'").alias(
            "today"
        ),
        F.array(
            *[count_plans_by_destination(f"from_state = '{state}'") for state in STATES]
        ).alias("moves"),
    )
    return counts.select(
        "today", F.transform("moves", to_probabilities).alias("chances")
    )


def _null_array(length: int) -> Column:
    return F.array_repeat(F.lit(None), length)


def _dot_product(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
