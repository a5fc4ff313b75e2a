"""Tests for exports to databases and plain directories, using an embedded database and synthetic names."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from duebook.analytics.star import star_join
from duebook.schemas import TABLES, WAREHOUSE_TABLES
from duebook.sources.database import Database, embedded_database
from duebook.sources.tables import Source, scan_table
from tests.compare import assert_same_rows
from tests.tables import after_snapshot, values, write_tables


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with embedded_database(spark) as embedded:
        yield Database(
            embedded.url, table_names={name: f"dw.{name}" for name in WAREHOUSE_TABLES}
        )


@contextmanager
def failing_before_commit() -> Iterator[None]:
    """Inject a failure just before commit in the transaction that modifies the live tables."""
    original_transact = Database._transact

    def failing_transact(database: Database, spark, statements: list[str]) -> None:
        has_insert = any("INSERT" in statement for statement in statements)
        original_transact(
            database, spark, [*statements, *["a statement that can't run"] * has_insert]
        )

    with patch.object(Database, "_transact", failing_transact), pytest.raises(
        Py4JJavaError
    ):
        yield


def assert_same_tables(spark, actual: Source, expected: Source, table_names) -> None:
    for name in table_names:
        assert_same_rows(
            *[
                scan_table(spark, source, name, TABLES[name].columns)
                for source in (actual, expected)
            ]
        )


def test_replace_tables_supports_reading_from_target_table(spark, source, database):
    merchants_df = scan_table(
        spark, write_tables(source, merchants=[(1, "One"), (2, "Two")]), "merchants"
    )
    database.replace_tables(spark, {"merchants": merchants_df})
    database.replace_tables(
        spark,
        {"merchants": database.read(spark, "merchants").filter("merchant_id > 1")},
    )
    assert values(database.read(spark, "merchants"), "merchant_name") == [("Two",)]
