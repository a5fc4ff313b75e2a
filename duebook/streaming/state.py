"""Streaming state persisted in published tables.

Rows may arrive months late or be dated years ahead, and none may be dropped, so no watermark can safely
expire this state. It is stored in Parquet instead, where a batch reads and rewrites only the affected key ranges.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.id_sets import is_unique
from duebook.operators.joins import key_range_condition, semi_join
from duebook.operators.keys import first_per_key, last_per_key
from duebook.sources.store import Draft


def upsert_versions(
    draft: Draft,
    name: str,
    batch: DataFrame,
    key: str,
    keep: Literal["earliest", "latest"],
) -> DataFrame:
    """Upsert each key's earliest or latest version by `extracted_at`, regardless of arrival order.

    Returns a changelog: upserted versions with `sign` 1, and the versions they supersede with `sign` -1.
    """
    candidates = (first_per_key if keep == "earliest" else last_per_key)(
        batch, [key], "extracted_at"
    )
    if name not in draft:
        return draft.merge(name, candidates, [key]).withColumn("sign", F.lit(1))

    stored = draft.near(name, batch, key)
    extracted_at = F.col("extracted_at")
    stored_at = F.col("stored_at")
    supersedes_stored = (
        extracted_at < stored_at if keep == "earliest" else extracted_at > stored_at
    )
    joined = candidates.join(
        stored.select(key, extracted_at.alias("stored_at")), key, "left"
    )
    upserted = draft.merge(
        name, joined.filter(stored_at.isNull() | supersedes_stored), [key]
    )
    superseded = stored.join(upserted, key, "left_semi")
    return upserted.withColumn("sign", F.lit(1)).unionByName(
        superseded.withColumn("sign", F.lit(-1))
    )


def deduplicate_against_table(
    draft: Draft, name: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the batch's exact duplicates and rows whose keys are already in the table. The first key must be an id."""
    # Checking id uniqueness is much cheaper than shuffling full rows, so skip distinct() when ids are unique.
    deduplicated = batch if is_unique(batch, keys[0]) else batch.distinct()
    if name not in draft:
        return deduplicated
    stored = draft.near(name, batch, *keys).filter(key_range_condition(batch, keys[0]))
    return deduplicated.join(stored, list(keys), "left_anti")


def register_new_ids(draft: Draft, name: str, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch's rows with new ids, and append those ids to the named table of processed ids."""
    new_rows = deduplicate_against_table(draft, name, batch, [key])
    draft.append(name, new_rows.select(key))
    return new_rows


def merge_aggregates(
    draft: Draft,
    name: str,
    changes: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    remove_if: Column | None = None,
) -> None:
    """Aggregate `changes` together with the table's stored rows for the same keys, and upsert the result."""
    if name in draft:
        stored = semi_join(draft.near(name, changes, *keys), changes, keys)
        changes = changes.unionByName(stored, allowMissingColumns=True)
    aggregated = changes.groupBy(*keys).agg(
        *[expr.alias(column) for column, expr in aggregations.items()]
    )
    draft.merge(name, aggregated, keys, remove_if)
