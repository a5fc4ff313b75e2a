"""Read hourly change feeds and apply them to the operational tables."""

from datetime import datetime
from hashlib import blake2b
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.times import timestamp_literal
from duebook.operators.joins import bloom_prefilter
from duebook.operators.keys import last_per_key, upsert
from duebook.schemas import FEED_BY_TABLE, OPERATIONAL_TABLES
from duebook.sources.store import Snapshot
from duebook.sources.tables import ParquetTables, Tables, fingerprint


def has_feed(tables: Tables, name: str) -> bool:
    """Return whether the source has a feed for the table. A live database has none and is already up to date."""
    return name in FEED_BY_TABLE and FEED_BY_TABLE[name] in tables


def read_feed(tables: Tables, name: str, as_of: datetime | None = None) -> DataFrame:
    """Return the table's feed rows extracted at or before `as_of`, or an empty DataFrame if it has no feed."""
    if not has_feed(tables, name):
        return tables[name].limit(0).withColumn("extracted_at", timestamp_literal(None))
    feed = tables[FEED_BY_TABLE[name]]
    return (
        feed
        if as_of is None
        else feed.filter(F.col("extracted_at") <= timestamp_literal(as_of))
    )


def latest_changes(
    tables: Tables, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest feed version of each changed row, with the base table's columns."""
    feed = read_feed(tables, name, as_of)
    return last_per_key(feed, [OPERATIONAL_TABLES[name].key], "extracted_at").drop(
        "extracted_at"
    )


def changes_since(
    tables: Tables, name: str, as_of: datetime, bookmark: dict[str, Any] | None
) -> tuple[DataFrame | None, dict[str, Any] | None]:
    """Read `latest_changes` incrementally, skipping rows that haven't changed since `bookmark`.

    Returns the rows, or None if there are none, and the next bookmark. Reads only later extracts
    and newly arrived files, however old their rows. A feed whose files were rewritten in place
    is read in full.
    """
    if not isinstance(tables, ParquetTables | Snapshot):
        return latest_changes(tables, name, as_of), None
    key, feed = OPERATIONAL_TABLES[name].key, read_feed(tables, name, as_of)
    files = {
        blake2b(file.encode(), digest_size=8).hexdigest(): unquote(file)
        for file in feed.inputFiles()
    }
    feed_fingerprint = (
        fingerprint(tables, [FEED_BY_TABLE[name]])
        if isinstance(tables, ParquetTables)
        else None
    )
    next_bookmark = {
        "as_of": as_of.isoformat(),
        "files": sorted(files),
        "state": feed_fingerprint,
    }
    was_rewritten = (
        bookmark
        and bookmark["files"] == sorted(files)
        and bookmark["state"] != feed_fingerprint
    )
    if bookmark and not was_rewritten:
        new_rows = feed.filter(
            F.col("extracted_at")
            > timestamp_literal(datetime.fromisoformat(bookmark["as_of"]))
        )
        if new_files := [files[digest] for digest in files.keys() - bookmark["files"]]:
            new_rows = new_rows.unionByName(
                feed.sparkSession.read.schema(feed.schema).parquet(*new_files)
            )
        min_extracted_at = new_rows.agg(F.min("extracted_at")).first()[0]
        if min_extracted_at is None or min_extracted_at > as_of:
            return None, next_bookmark
        # A late-arriving file may contain a stale version, so deduplicate its rows against all later ones.
        feed = bloom_prefilter(
            feed.filter(F.col("extracted_at") >= timestamp_literal(min_extracted_at)),
            new_rows,
            key,
        )
    return last_per_key(feed, [key], "extracted_at").drop("extracted_at"), next_bookmark


def current_table(
    tables: Tables, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the base table upserted with each id's latest feed version at or before `as_of`."""
    if not has_feed(tables, name):
        return tables[name]
    return upsert(
        tables[name], latest_changes(tables, name, as_of), OPERATIONAL_TABLES[name].key
    )
