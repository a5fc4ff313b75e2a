"""Gap-based sessionization: consecutive events at most a given gap apart share a session.

Events are first aggregated into time buckets as wide as the gap. All events in a bucket belong to one
session, so only the buckets need sorting. The number of buckets per key is bounded by its time span,
regardless of its row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize_buckets(
    buckets: DataFrame, keys: Sequence[str], gap: timedelta, label: Column
) -> DataFrame:
    """Add a session id (`chain`) to each bucket: the `label` of the first bucket in its session.

    `buckets` has one row per key and bucket, with the `first_time` and `last_time` of its events.
    A bucket continues a session if it starts at most `gap` after the session's latest event so far.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("first_time") > previous_end + F.lit(gap), F.lit(True)
    )
    session_id = F.last("_start", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_start", F.when(is_session_start, label))
        .withColumn("chain", session_id)
        .drop("_start")
    )
