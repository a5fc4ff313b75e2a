"""Identity resolution: link accounts that likely belong to one person, who may be using all their credit limits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import round_total, total
from duebook.functions.text import normalize_name
from duebook.operators.components import connected_components
from duebook.operators.joins import null_safe_join
from duebook.sources.scratch import checkpointed
from duebook.sources.tables import Source, open_tables

MIN_PHONE_DIGITS = 7
CITY_PLACEHOLDERS = ("", "none", "unknown")


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are transitively linked by a shared phone number, or a shared name and city.

    Returns one row per customer with the group's smallest id, its size and its total credit limit.
    """
    customers = open_tables(spark, source)["customers"]
    components = connected_components(_build_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    credit_limits = customers.select(
        "customer_id", F.abs("credit_limit").alias("credit_limit")
    )
    accounts = checkpointed(credit_limits.join(components, "customer_id", "left"))

    linked = accounts.filter(F.col("component").isNotNull())
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total("credit_limit").alias("group_limit"),
    )
    singletons = accounts.filter(F.col("component").isNull()).select(
        "customer_id",
        F.col("customer_id").alias("group_id"),
        F.lit(1).alias("group_size"),
        round_total("credit_limit").alias("group_limit"),
    )
    return (
        null_safe_join(linked, groups, ["component"])
        .select(*singletons.columns)
        .unionByName(singletons)
    )


def _build_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest id sharing a match key, giving the same components as linking all pairs."""
    match_keys = customers.select(
        F.col("customer_id").alias("a"),
        F.explode(F.array(_phone_match_key(), _name_match_key())).alias("trait"),
    ).dropna(subset="trait")
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("a").alias("b"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    return (
        null_safe_join(match_keys, shared_keys, ["trait"])
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def _phone_match_key() -> Column:
    digits = F.regexp_replace("phone_number", "[^0-9]+", "")
    return F.when(
        ~F.col("phone_number").rlike("[A-Za-z]")
        & (F.length(digits) >= MIN_PHONE_DIGITS),
        digits,
    )


def _name_match_key() -> Column:
    name = normalize_name("full_name")
    city = normalize_name("city")
    # Normalized names, cities and phone digits contain no newlines, so this separator prevents key collisions.
    return F.when(
        (name != "") & ~city.isin(*CITY_PLACEHOLDERS), F.concat_ws("\n", name, city)
    )
