"""Checks that list or count violations of primary key, foreign key and domain constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bits import word_index
from duebook.functions.money import parse_money
from duebook.operators.frames import explode_records, named_struct, union_all
from duebook.operators.id_sets import find_words_with_duplicates
from duebook.operators.joins import null_safe_join
from duebook.operators.keys import find_orphans
from duebook.schemas import OPERATIONAL_TABLES, TABLES
from duebook.sources.feeds import read_feed
from duebook.sources.scratch import materialized
from duebook.sources.tables import Source, Tables, open_tables
from duebook.warehouse.model import star_tables


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return primary keys that would be null or duplicated if the feeds were appended to their tables as is.

    `versions` counts the distinct rows per key, which distinguishes a retried extract from an update.
    """
    tables = open_tables(spark, source)
    appended = {
        name: union_all([tables[name], read_feed(tables, name)])
        for name in OPERATIONAL_TABLES
    }
    # Scan only the key columns first, then read full rows only for tables with violations.
    candidate_words = materialized(
        union_all(
            find_words_with_duplicates(df, OPERATIONAL_TABLES[name].key).withColumn(
                "table_name", F.lit(name)
            )
            for name, df in appended.items()
        )
    )
    affected_tables = [
        row.table_name
        for row in candidate_words.select("table_name").distinct().collect()
    ]

    def serialize_rows(name: str) -> DataFrame:
        table = OPERATIONAL_TABLES[name]
        row_json = F.to_json(
            F.struct(*[F.col(column).cast("string") for column in table.attributes])
        )
        key = F.col(table.key)
        return appended[name].select(
            F.lit(name).alias("table_name"),
            key.alias("key_value"),
            word_index(key).alias("word"),
            row_json.alias("row"),
        )

    serialized_rows = union_all(map(serialize_rows, OPERATIONAL_TABLES)).filter(
        F.col("table_name").isin(affected_tables)
    )
    return (
        null_safe_join(
            serialized_rows, candidate_words, ["table_name", "word"], "left_semi"
        )
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"), F.count_distinct("row").alias("versions"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-null foreign keys with no parent row, in the operational tables and the derived fact tables."""
    operational = open_tables(spark, source)
    tables = {name: operational[name] for name in OPERATIONAL_TABLES} | star_tables(
        spark, operational
    )
    return union_all(
        find_foreign_key_violations(name, df, tables)
        for name, df in tables.items()
        if TABLES[name].parents
    )


def find_foreign_key_violations(
    table_name: str, df: DataFrame, parents: Tables
) -> DataFrame:
    """Return one violation per row and foreign key of `df` that has no match in `parents`."""
    return union_all(
        as_foreign_key_violations(
            table_name,
            column,
            find_orphans(df, column, parents[parent], TABLES[parent].key),
        )
        for column, parent in TABLES[table_name].parents.items()
    )


def as_foreign_key_violations(
    table_name: str, column: str, orphans: DataFrame
) -> DataFrame:
    """Format a table's orphaned rows as violations of the foreign key `column`."""
    return orphans.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(TABLES[table_name].key).alias("row_id"),
        F.col(column).cast("string").alias("missing_value"),
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per column, strings that exceed their declared length and uploaded prices that cannot be parsed."""
    tables = open_tables(spark, source)
    entries = tables["catalog_uploads"].select(F.inline("entries"))
    entry_violations = too_long("products") | {
        "price": parse_money(F.col("price")).isNull()
    }
    constrained_tables = [
        name for name, table in OPERATIONAL_TABLES.items() if table.max_lengths
    ]
    return union_all(
        [
            _count_violations(name, tables[name], too_long(name))
            for name in constrained_tables
        ]
        + [_count_violations("catalog_uploads", entries, entry_violations)]
    )


def too_long(table_name: str) -> dict[str, Column]:
    """Map each length-limited column of the table to a predicate that is true when its value is too long."""
    return {
        column: F.length(column) > max_length
        for column, max_length in TABLES[table_name].max_lengths.items()
    }


def _count_violations(
    table_name: str, df: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    counts = [
        named_struct(
            column_name=F.lit(column),
            values_checked=F.count(column),
            violations=F.count_if(F.col(column).isNotNull() & is_violation),
            max_length=F.max(F.length(column)),
        ).alias(column)
        for column, is_violation in predicates.items()
    ]
    return df.agg(*counts).select(
        F.lit(table_name).alias("table_name"), explode_records(*map(F.col, predicates))
    )
