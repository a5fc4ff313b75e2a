"""Detect hot keys, such as a walk-in account or a catch-all plan, that have too many rows for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000

# Any id ranked below this cutoff has less than one core's share of the rows, even on a large cluster.
MAX_HOT_IDS = 4096


def detect_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching rows with a hot or null key, or None if no key (including null) is hot.

    Row counts are estimated from a sample of the key column. The predicate only selects which rows get
    skew handling, so it never affects results.
    """
    sample_counts = df.select(key).sample(SAMPLE_FRACTION, seed=1).groupBy(key).count()
    hot_counts = sample_counts.filter(F.col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
    hot_ids = [
        row[key]
        for row in hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_IDS).collect()
    ]
    if not hot_ids:
        return None
    return F.col(key).isNull() | F.col(key).isin(
        [hot_id for hot_id in hot_ids if hot_id is not None]
    )
