from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from duebook.errors import ConcurrentUpdateError
from duebook.sources.scratch import new_scratch_path, get_checkpoint_dir
from duebook.sources.store import Store, publish_table
from duebook.sources.tables import scan_table
from duebook.sources.upkeep import compact_tables
from tests.settings import Outage, outage
from tests.tables import values


def create_key_value_df(spark, values_sql: str):
    return spark.sql(
        f"SELECT cast(id AS long), cast(value AS string) FROM VALUES {values_sql} AS rows(id, value)"
    )


def test_failed_update_leaves_committed_tables_unchanged(spark, target):
    store = Store(spark, target)
    with store.update() as txn:
        txn.replace_all(
            {
                "one": create_key_value_df(spark, "(1, 'a')"),
                "two": create_key_value_df(spark, "(2, 'b')"),
            }
        )

    with outage(), pytest.raises(Outage), store.update() as txn:
        txn.replace("one", create_key_value_df(spark, "(3, 'c')"))
        txn.append("two", create_key_value_df(spark, "(4, 'd')"))
        txn.marks["done"] = True

    for reader in (store, Store(spark, target)):
        assert (values(reader["one"]), values(reader["two"]), reader.marks) == (
            [(1, "a")],
            [(2, "b")],
            {},
        )


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(spark, target):
    original_df = publish_table(create_key_value_df(spark, "(1, 'a')"), target, "rows")
    publish_table(original_df.withColumn("value", F.upper("value")), target, "rows")
    assert values(original_df) == [(1, "a")]
    assert values(scan_table(spark, target, "rows", ["value"])) == [("A",)]


def test_append_matches_columns_by_name(spark, target):
    with Store(spark, target).update() as txn:
        txn.append("rows", create_key_value_df(spark, "(1, 'a')"))
        appended_df = txn.append("rows", spark.sql("SELECT 'b' AS value, 2 AS id"))
    assert values(appended_df) == [(2, "b")]
    assert values(Store(spark, target)["rows"]) == [(1, "a"), (2, "b")]


def test_merge_output_is_readable_as_plain_parquet(spark, target):
    steps = {
        "(NULL, 'a'), (1, 'a'), (2, 'a'), (9, 'gone')": [
            (None, "a"),
            (1, "a"),
            (2, "a"),
        ],
        "(NULL, 'b'), (1, 'gone'), (3, 'b')": [(None, "b"), (2, "a"), (3, "b")],
        "(1, 'c'), (3, 'gone')": [(None, "b"), (1, "c"), (2, "a")],
        "(2, 'd')": [(None, "b"), (1, "c"), (2, "d")],
    }
    for changes, expected in steps.items():
        with Store(spark, target).update() as txn:
            txn.merge(
                "rows",
                create_key_value_df(spark, changes),
                ["id"],
                remove_if=F.col("value") == "gone",
            )
        assert values(Store(spark, target)["rows"]) == expected
        paths = [
            f"{target}/{folder}"
            for folder in Store(spark, target).layouts["rows"].folders
        ]
        assert values(spark.read.parquet(*paths)) == expected


def test_merge_reads_and_rewrites_only_affected_key_ranges(spark, target):
    with Store(spark, target).update() as txn:
        original_files = set(
            txn.merge(
                "rows",
                create_key_value_df(spark, "(-1, 'a'), (1, 'a'), (9000000, 'a')"),
                ["id"],
            ).inputFiles()
        )
        updates_df = create_key_value_df(spark, "(9000000, 'b')")
        assert len(txn.near("rows", updates_df, "id").inputFiles()) == 1
        txn.merge("rows", updates_df, ["id"])
    assert values(txn["rows"]) == [(-1, "a"), (1, "a"), (9000000, "b")]
    assert len(original_files & set(txn["rows"].inputFiles())) == 2


def test_replace_partitions_preserves_files_of_other_partitions(spark, target):
    original_df = publish_table(
        create_key_value_df(spark, "(1, 'a'), (2, 'b'), (3, 'c')"),
        target,
        "rows",
        partition_by="value",
    )
    store = Store(spark, target)
    with store.update() as txn:
        txn.replace_partitions(
            "rows", ["a", "b"], create_key_value_df(spark, "(4, 'b')")
        )
    assert values(store["rows"]) == [(3, "c"), (4, "b")]
    (unchanged_file,) = set(original_df.inputFiles()) & set(store["rows"].inputFiles())
    assert "value=c" in unchanged_file


def test_compaction_rewrites_only_fragmented_data_and_preserves_rows(spark, target):
    with Store(spark, target).update() as txn:
        for values_sql in ("(1, 'a'), (2, 'b')", "(3, 'b')", "(4, 'b')"):
            txn.append(
                "by_value", create_key_value_df(spark, values_sql), partition_by="value"
            )
            txn.append("plain", create_key_value_df(spark, values_sql))
        txn.replace("tidy", create_key_value_df(spark, "(1, 'a')"))
    before = Store(spark, target)

    assert values(compact_tables(spark, target, max_folders=2)) == [
        ("by_value", 4, 2),
        ("plain", 3, 1),
        ("tidy", 1, 1),
    ]

    after = Store(spark, target)
    assert all(values(after[name]) == values(before[name]) for name in before)
    assert (
        len(set(before["by_value"].inputFiles()) & set(after["by_value"].inputFiles()))
        == 1
    )


def test_store_is_readable_after_deleting_old_manifest(spark, target):
    for value in "abc":
        publish_table(create_key_value_df(spark, f"(1, '{value}')"), target, "rows")
    min(Path(target, "_versions").glob("*.json")).unlink()
    assert values(Store(spark, target)["rows"]) == [(1, "c")]


def test_empty_partitioned_table_preserves_schema(spark, target):
    publish_table(
        create_key_value_df(spark, "(1, 'a')").limit(0),
        target,
        "rows",
        partition_by="value",
    )
    assert Store(spark, target)["rows"].dtypes == [
        ("id", "bigint"),
        ("value", "string"),
    ]


def test_stale_writer_raises_concurrent_update_error(spark, target):
    stale_store = Store(spark, target)
    publish_table(create_key_value_df(spark, "(1, 'fast')"), target, "rows")
    with pytest.raises(ConcurrentUpdateError), stale_store.update() as txn:
        txn.replace("rows", create_key_value_df(spark, "(1, 'slow')"))
    assert values(Store(spark, target)["rows"]) == [(1, "fast")]


def test_full_refresh_does_not_delete_files(spark, target):
    publish_table(create_key_value_df(spark, "(1, 'a')"), target, "old")
    Path(target, "notes.txt").write_text("not ours")
    original_files = set(Path(target).rglob("*"))
    with Store(spark, target).update(afresh=True) as txn:
        txn.replace("new", create_key_value_df(spark, "(2, 'b')"))
    assert list(Store(spark, target)) == ["new"]
    assert original_files < set(Path(target).rglob("*"))


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/duebook-")
