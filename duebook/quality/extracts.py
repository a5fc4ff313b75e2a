"""Audit row counts per hourly extract to spot extracts that are missing, oversized or contain no changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.operators.frames import union_all
from duebook.operators.joins import semi_join
from duebook.schemas import FEED_BY_TABLE, OPERATIONAL_TABLES
from duebook.sources.feeds import read_feed
from duebook.sources.tables import Source, Tables, open_tables


def audit_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inserted, changed, unchanged and duplicate rows per feed and extract.

    Each row version is compared with the previous one, falling back to the snapshot. The four counts
    add up to `rows_received`.
    """
    tables = open_tables(spark, source)
    versions = union_all(
        _classify_feed_versions(tables, name).withColumn("feed", F.lit(feed))
        for name, feed in FEED_BY_TABLE.items()
    )
    return versions.groupBy("feed", "extracted_at").agg(
        F.sum("copies").alias("rows_received"),
        *[
            F.count_if(F.col("effect") == change_type).alias(change_type)
            for change_type in ("inserted", "changed", "unchanged")
        ],
        F.sum(F.col("copies") - 1).alias("repeated"),
    )


def _classify_feed_versions(tables: Tables, name: str) -> DataFrame:
    """Return one row per version in the table's feed, with its row count (`copies`) and change type (`effect`)."""
    table = OPERATIONAL_TABLES[name]
    feed = read_feed(tables, name)
    versions = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    current = F.struct(*table.attributes)
    # The snapshot row has a null `extracted_at` and sorts first. After it, an id has at most one version per extract.
    previous = F.lag(current).over(
        Window.partitionBy(table.key).orderBy("extracted_at")
    )
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(current == previous, "unchanged")
        .otherwise("changed")
    )
    history = union_all([versions, semi_join(tables[name], feed, [table.key])])
    return history.select("extracted_at", "copies", change_type.alias("effect")).dropna(
        subset="extracted_at"
    )
