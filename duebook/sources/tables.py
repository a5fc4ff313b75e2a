"""A common interface for reading input tables from any supported source.

Every job and report takes a `source`, which may be

- a folder containing one `<table>.parquet` file or folder per table,
- the target of an upstream job,
- a `Database` or a JDBC URL, or
- a mapping from table names to DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from duebook.schemas import OPERATIONAL_TABLES, TABLES
from duebook.sources.database import Database
from duebook.sources.files import HadoopFolder
from duebook.sources.store import VERSIONS, Store

Tables = Mapping[str, DataFrame]
Source = str | Database | Tables


class ParquetTables(Mapping[str, DataFrame]):
    """The declared tables in a folder, read with their declared schemas.

    Each table's file listing is cached, so all steps of a job see the same files even as new ones arrive.
    """

    def __init__(self, spark: SparkSession, folder: HadoopFolder):
        self.folder = folder
        self._read = cache(
            lambda name: spark.read.schema(TABLES[name].schema).parquet(
                folder / f"{name}.parquet"
            )
        )

    def __contains__(self, name: object) -> bool:
        return name in TABLES and self.folder.has(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)


class DatabaseTables(Mapping[str, DataFrame]):
    """The operational tables of a database, plus any other declared tables configured in its `table_names`."""

    def __init__(self, spark: SparkSession, database: Database):
        self._names = list({**OPERATIONAL_TABLES, **database.table_names})
        self._read = cache(lambda name: database.read(spark, name))

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the source's tables keyed by name. Tables are read lazily."""
    if isinstance(source, Mapping):
        return source
    if isinstance(source, Database):
        return DatabaseTables(spark, source)
    if str(source).startswith("jdbc:"):
        return DatabaseTables(spark, Database(source))
    folder = HadoopFolder(spark, source)
    return (
        Store(spark, source) if folder.has(VERSIONS) else ParquetTables(spark, folder)
    )


def scan_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table from the source, scanning only `columns` if given."""
    df = open_tables(spark, source)[name]
    return df.select(*columns) if columns else df


def fingerprint(tables: Tables, names: Iterable[str]) -> str | None:
    """Return a fingerprint for detecting changes to the named tables, or None if the source doesn't support it."""
    if isinstance(tables, Store):
        return f"{tables.root.path}@{tables.version}"
    if isinstance(tables, ParquetTables):
        table_fingerprints = [
            tables.folder.fingerprint(f"{name}.parquet")
            for name in names
            if name in tables
        ]
        return f"{tables.folder.path}@{','.join(table_fingerprints)}"
    return None


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a declared table as a file stream from `<folder>/<name>.parquet`."""
    source_folder = HadoopFolder(spark, folder)
    if not source_folder.has(f"{name}.parquet"):
        raise FileNotFoundError(
            f"There is no {source_folder / name}.parquet to stream from"
        )
    reader = spark.readStream.schema(TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file copied in late keeps its original modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the path can match either a single file or a folder.
    return reader.parquet(source_folder / f"{{{name}.parquet}}")
