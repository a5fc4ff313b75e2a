"""Key-based deduplication, upserts and constraint checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import ConstraintError
from duebook.operators.id_sets import is_unique


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` per key. It must be non-null and tie only for exact duplicates.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key. See `first_per_key` for requirements."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def upsert(existing_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert rows with new keys and overwrite matching rows, even with null values. Nothing is deleted."""
    return existing_df.join(batch, key, "left_anti").unionByName(batch)


def find_invalid_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate key values as `key_value` and `row_count`."""
    counts = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def require_unique_key(rows: DataFrame, key: str) -> None:
    """Raise `ConstraintError` if any id is null or duplicated."""
    if not is_unique(rows, key):
        violation = find_invalid_keys(rows, key).first()
        raise ConstraintError(
            f"{key} is no key: {violation.key_value} occurs in {violation.row_count} row(s)"
        )


def find_orphans(
    rows: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows whose non-null `foreign_key` has no match in the parent table."""
    parent_ids = parent_df.select(F.col(parent_key).alias(foreign_key))
    return rows.filter(F.col(foreign_key).isNotNull()).join(
        parent_ids, foreign_key, "left_anti"
    )
