"""Atomic commits across several Parquet tables, so a failed job leaves the previous version readable.

A job writes to new folders and then commits by adding one small manifest that lists each table's
folders. Reading those folders as plain Parquet gives the table. No file is ever overwritten or deleted.

    target/_versions/0000000002.json
    target/dim_customers/write=9b2e.../key_range=0/part-....parquet
    target/fact_orders/write=5f1c.../order_month=2026-03/part-....parquet
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.errors import ConcurrentUpdateError
from duebook.operators.frames import empty_dataframe
from duebook.operators.joins import (
    ID_BLOCK_BITS,
    null_safe_join,
    key_range_id,
    bloom_prefilter,
)
from duebook.session import run_in_parallel
from duebook.sources.files import HadoopFolder
from duebook.sources.scratch import materialized, new_scratch_path

log = logging.getLogger(__name__)

VERSIONS = "_versions"

# Pass as `partition_by` to range-partition a table on its first column, an id or a timestamp.
KEY_RANGE = "key_range"


@dataclass
class TableLayout:
    """A table's manifest entry: its schema, partition column and data folders."""

    schema: dict[str, Any]
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one manifest, keyed by name, with job progress metadata in `marks`."""

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopFolder,
        layouts: dict[str, TableLayout],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.root = root
        self.layouts = layouts
        self.marks = marks

    def __contains__(self, name: object) -> bool:
        return name in self.layouts

    def __iter__(self) -> Iterator[str]:
        return iter(self.layouts)

    def __len__(self) -> int:
        return len(self.layouts)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root.path} holds no table {name}")
        return self.scan(name, self.layouts[name].folders)

    def near(self, name: str, batch: DataFrame, *keys: str) -> DataFrame:
        """Prefilter a table to the batch's keys without shuffling it. The result may include false positives.

        If the table is range-partitioned on the first key, partitions outside the batch's ranges are pruned.
        """
        layout = self.layouts[name]
        has_ranges = layout.partition_by == KEY_RANGE and len(layout.folders) > 1
        if has_ranges and layout.schema["fields"][0]["name"] == keys[0]:
            return bloom_prefilter(
                self.partitions(name, _collect_key_ranges(batch, keys[0])), batch, *keys
            )
        return bloom_prefilter(self[name], batch, *keys)

    def partitions(self, name: str, values: Collection[str]) -> DataFrame:
        """Read the given partitions of a table."""
        return self.scan(
            name,
            [
                folder
                for folder in self.layouts[name].folders
                if partition_of(folder) in values
            ],
        )

    def scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders of a table."""
        schema = StructType.fromJson(self.layouts[name].schema)
        return _scan(
            self.spark,
            self.root / name,
            tuple(self.root / folder for folder in folders),
            schema,
        )


class Draft(Snapshot):
    """The next version, staged for commit. Reads include its uncommitted changes.

    Different tables may be written from different threads.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        With `regroup=False`, the rebalance is skipped and every task writes its own file to each
        partition, which suits tables with a few large partitions.
        """
        self.layouts[name] = TableLayout(
            df.schema.toNullable().jsonValue(), partition_by
        )
        return self._add(name, _rebalance(df, partition_by) if regroup else df)

    def start_from(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create the table from `df` if it does not exist."""
        if name not in self:
            self.replace(name, df, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` by column name, creating the table if needed, and return the written rows."""
        layout = self.layouts.setdefault(
            name, TableLayout(df.schema.toNullable().jsonValue(), partition_by)
        )
        return self._add(
            name,
            _rebalance(df.to(StructType.fromJson(layout.schema)), layout.partition_by),
        )

    def replace_partitions(
        self, name: str, values: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with `df`. Those that receive no rows become empty."""
        self._unlist(name, values)
        self.append(name, df)

    def move_partition(self, name: str, value: str, target_table: str) -> None:
        """Move a partition written by this draft to an unpartitioned table, without rereading its data."""
        if target_table not in self:
            self.layouts[target_table] = TableLayout(
                self[name].drop(self.layouts[name].partition_by).schema.jsonValue()
            )
        for folder in self.layouts[name].folders:
            if partition_of(folder) == value:
                self.root.move(
                    folder, target_folder := f"{target_table}/write={uuid.uuid4().hex}"
                )
                self.layouts[target_table].folders.append(target_folder)
        self._unlist(name, [value])

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        remove_if: Column | None = None,
    ) -> DataFrame:
        """Upsert one row per key and return the upserted rows. Only the affected key ranges are rewritten.

        The table is partitioned by `KEY_RANGE`, and its first column must be the first key. A row that
        matches `remove_if` deletes its key instead.
        """
        is_upsert = F.lit(True) if remove_if is None else ~remove_if
        if name not in self:
            return self.replace(name, df.filter(is_upsert), KEY_RANGE)
        if self.layouts[name].partition_by != KEY_RANGE:
            self.replace(name, self[name], KEY_RANGE)
        changes = materialized(df.to(StructType.fromJson(self.layouts[name].schema)))
        if affected_ranges := _collect_key_ranges(changes, keys[0]):
            unchanged = null_safe_join(
                self.partitions(name, affected_ranges), changes, keys, "left_anti"
            )
            self._unlist(name, affected_ranges)
            # Unchanged rows are already partitioned by key range, so only the changes need a rebalance.
            self._add(
                name,
                unchanged.unionByName(_rebalance(changes.filter(is_upsert), KEY_RANGE)),
            )
        return changes.filter(is_upsert)

    def _unlist(self, name: str, values: Collection[str]) -> None:
        layout = self.layouts[name]
        layout.folders = [
            folder for folder in layout.folders if partition_of(folder) not in values
        ]

    def _add(self, name: str, df: DataFrame) -> DataFrame:
        layout = self.layouts[name]
        folder = f"{name}/write={uuid.uuid4().hex}"
        key = df.columns[0]
        if layout.partition_by is None:
            df.write.parquet(self.root / folder)
            # Leave an empty append out of the manifest so readers don't have an extra folder to open.
            folders = (
                []
                if layout.folders and self.scan(name, [folder]).isEmpty()
                else [folder]
            )
        else:
            if layout.partition_by == KEY_RANGE:
                df = df.withColumn(KEY_RANGE, key_range_id(df, key))
            # Sorting by the first column enables data skipping for selective id lookups.
            sorted_df = df.sortWithinPartitions(layout.partition_by, key)
            sorted_df.write.partitionBy(layout.partition_by).parquet(self.root / folder)
            folders = [
                f"{folder}/{partition}" for partition in self.root.names_in(folder)
            ]
        layout.folders += folders
        return self.scan(name, folders)


class Store(Snapshot):
    """The latest committed version at a location, which defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(
            spark, HadoopFolder(spark, location or new_scratch_path(spark)), {}, {}
        )
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, which another job may have committed."""
        latest_filename = self.root.last_matching(f"{VERSIONS}/[0-9]*.json")
        latest_version = (
            int(latest_filename.removesuffix(".json")) if latest_filename else 0
        )
        if latest_version != self.version:
            manifest = json.loads(self.root.read_text(_manifest_name(latest_version)))
            self.version, self.marks = latest_version, manifest["marks"]
            self.layouts = {
                name: TableLayout(**layout)
                for name, layout in manifest["tables"].items()
            }

    @contextmanager
    def update(self, afresh: bool = False) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an error.

        With `afresh=True`, the draft starts empty, discarding existing tables and progress metadata.
        """
        layouts, marks = (
            ({}, {}) if afresh else copy.deepcopy((self.layouts, self.marks))
        )
        draft = Draft(self.spark, self.root, layouts, marks)
        yield draft
        if (draft.layouts, draft.marks) != (self.layouts, self.marks):
            self._publish(draft)

    def _publish(self, draft: Draft) -> None:
        version = self.version + 1
        tables = {name: asdict(layout) for name, layout in draft.layouts.items()}
        manifest = json.dumps({"marks": draft.marks, "tables": tables})
        try:
            self.root.create_text(_manifest_name(version), manifest)
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root.path} changed during this run; run it again"
            ) from error
        changed_tables = sorted(
            name
            for name, layout in draft.layouts.items()
            if layout != self.layouts.get(name)
        )
        log.info(
            "Published version %d of %s: %s",
            version,
            self.root.path,
            ", ".join(changed_tables) or "progress only",
        )
        self.version, self.layouts, self.marks = version, draft.layouts, draft.marks


@lru_cache(maxsize=64)
def _scan(
    spark: SparkSession, table_path: str, folders: tuple[str, ...], schema: StructType
) -> DataFrame:
    """Read the given data folders of a table. Folders are immutable, so their file listings are safe to cache."""
    if not folders:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*folders)
        .to(schema)
    )


def _rebalance(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by partition, so a small partition produces one file and a skewed one is split across tasks."""
    if partition_by is None:
        return df
    key = df.columns[0]
    if partition_by == KEY_RANGE:
        return (
            df.withColumn("_block", key_range_id(df, key))
            .hint("rebalance", "_block")
            .drop("_block")
        )
    with_block_id = df.withColumn("_block", F.shiftright(key, ID_BLOCK_BITS))
    return with_block_id.hint("rebalance", partition_by, "_block").drop("_block")


def _collect_key_ranges(batch: DataFrame, key: str) -> set[str]:
    return {
        str(range_id)
        for (range_id,) in batch.select(key_range_id(batch, key)).distinct().collect()
    }


def _manifest_name(version: int) -> str:
    return f"{VERSIONS}/{version:010d}.json"


def partition_of(folder: str) -> str:
    """Extract the partition value from a partition folder's path."""
    return folder.rpartition("=")[2]


def publish_table(
    df: DataFrame, target: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite one table at the target and return the written rows."""
    with Store(df.sparkSession, target).update() as draft:
        return draft.replace(name, df, partition_by)
