"""Streaming query runner that applies micro-batches to published tables exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConcurrentUpdateError
from duebook.operators.frames import empty_dataframe, union_all
from duebook.sources.store import Draft, Store
from duebook.sources.tables import read_stream


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    If `every` is set, the query keeps running and triggers at that interval. Otherwise it processes all
    available data and stops. `files_per_batch` limits the files one micro-batch reads from each source.
    """

    every: timedelta | None = None
    files_per_batch: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.every is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.every.total_seconds()} seconds"}


AVAILABLE_NOW = Pace()


def read_feeds(
    spark: SparkSession, folder: str, names: list[str], trigger_config: Pace
) -> DataFrame:
    """Union several feeds into one stream with all their columns, plus a `feed` column naming each row's source."""
    return union_all(
        read_stream(spark, folder, name, trigger_config.files_per_batch).withColumn(
            "feed", F.lit(name)
        )
        for name in names
    )


def run_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    trigger_config: Pace,
) -> None:
    """Apply each micro-batch to a draft of the store and commit it, blocking until the query stops.

    Batch progress is committed atomically with the batch's writes, which makes replays after a
    failure idempotent: a committed batch is skipped, and an uncommitted one is applied in full.
    """
    checkpoint_key = f"{name}.checkpoint"
    batch_count_key = f"{name}.batches"
    checkpoint = store.marks.get(checkpoint_key, f"_streams/{name}-{uuid.uuid4().hex}")
    if checkpoint_key in store.marks and not store.root.has(checkpoint):
        raise FileNotFoundError(
            f"The stream can't resume without {store.root / checkpoint}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        next_batch_id = store.marks.get(batch_count_key, 0)
        if batch_id > next_batch_id:
            raise ConcurrentUpdateError(
                f"{store.root.path} was rebuilt under the stream; start it again"
            )
        if batch_id < next_batch_id:
            # Force evaluation: Spark only saves streaming aggregation state when the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        with store.update() as draft:
            apply_batch(draft, batch)
            draft.marks.update(
                {checkpoint_key: checkpoint, batch_count_key: next_batch_id + 1}
            )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_config.trigger())
    )
    query = writer.option("checkpointLocation", store.root / checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_count_key not in store.marks:
        # No data has arrived yet. Apply an empty batch to create the tables so they can still be read.
        with store.update() as draft:
            apply_batch(draft, empty_dataframe(store.spark, stream.schema))
