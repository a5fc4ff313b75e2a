"""Table maintenance for stores that receive hourly loads."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.store import Draft, Snapshot, Store, partition_of


def compact_tables(
    spark: SparkSession, source: str, max_folders: int = 24
) -> DataFrame:
    """Compact published tables fragmented by many small loads, to keep reads fast.

    An unpartitioned table or a single partition is rewritten if it spans more than `max_folders` folders.
    No rows are changed and no files are deleted. Returns each table's folder count before and after.
    """
    store = Store(spark, source)
    counts_before = _folder_counts(store)
    with store.update() as draft:
        for name, folder_count in counts_before.items():
            if draft.layouts[name].partition_by:
                _compact_partitions(draft, name, max_folders)
            elif folder_count > max_folders:
                draft.replace(name, draft[name])
    counts = [
        (name, counts_before[name], count_after)
        for name, count_after in _folder_counts(store).items()
    ]
    return spark.createDataFrame(
        counts, "table_name string, folders_before int, folders_after int"
    )


def _compact_partitions(draft: Draft, name: str, max_folders: int) -> None:
    folder_counts = Counter(map(partition_of, draft.layouts[name].folders))
    if fragmented := [
        value for value, count in folder_counts.items() if count > max_folders
    ]:
        draft.replace_partitions(name, fragmented, draft.partitions(name, fragmented))


def _folder_counts(snapshot: Snapshot) -> dict[str, int]:
    return {name: len(layout.folders) for name, layout in snapshot.layouts.items()}
