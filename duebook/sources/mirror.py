"""Mirror published tables to plain Parquet folders at fixed paths, for readers that don't support manifests.

A table's published folders are immutable, so each is copied once, into files named after it. Files whose source
folder is no longer part of the table are moved to `_superseded`, which readers ignore. Nothing is deleted.
"""

import re
import uuid
from collections.abc import Mapping
from functools import partial
from hashlib import md5

from pyspark.sql import functions as F

from duebook.operators.frames import empty_dataframe
from duebook.schemas import TABLES
from duebook.session import run_in_parallel
from duebook.sources.files import HadoopFolder
from duebook.sources.store import Snapshot, Store

MIRROR_FILE_PATTERN = re.compile(r"([0-9a-f]{32})-[0-9]+\.parquet")

# The name of a zero-row file that lets readers infer the schema of an empty table.
EMPTY_PART_NAME = "0" * 32


def mirror_tables(
    tables: Snapshot, target: str, folder_by_table: Mapping[str, str]
) -> None:
    """Sync each `<target>/<folder_by_table[name]>` to hold exactly the rows and declared columns of the named table.

    All new files are staged first, so the target folders are updated by a short sequence of renames.
    If interrupted, calling this again completes the sync.
    """
    root = HadoopFolder(tables.spark, target)
    run_id = uuid.uuid4().hex
    with Store(tables.spark, root / "_mirror").update() as state:
        parts = {
            name: {
                _part_name(folder): folder for folder in tables.layouts[name].folders
            }
            for name in folder_by_table
        }
        synced_parts = {
            name: {*parts[name], EMPTY_PART_NAME}.intersection(
                state.marks.get(name, [])
            )
            for name in parts
        }

        def stage_table(name: str) -> None:
            staging_path = root / f"_staging/{run_id}/{name}"
            table = TABLES[name]
            if missing := [
                folder
                for part, folder in parts[name].items()
                if part not in synced_parts[name]
            ]:
                part = F.md5(
                    F.regexp_extract(F.input_file_name(), "^.*/(write=.*)/", 1)
                ).alias("part")
                tables.scan(name, missing).select(
                    *table.columns, part
                ).write.partitionBy("part").parquet(staging_path)
            if EMPTY_PART_NAME not in synced_parts[name]:
                empty_dataframe(tables.spark, table.schema).write.parquet(
                    f"{staging_path}/part={EMPTY_PART_NAME}"
                )

        run_in_parallel(
            tables.spark, *[partial(stage_table, name) for name in folder_by_table]
        )
        for name, folder in folder_by_table.items():
            for file in root.names_in(folder):
                if (match := MIRROR_FILE_PATTERN.fullmatch(file)) and match[
                    1
                ] not in synced_parts[name]:
                    root.move(
                        f"{folder}/{file}", f"_superseded/{run_id}/{folder}/{file}"
                    )
            for part in root.names_in(f"_staging/{run_id}/{name}"):
                staged_folder = f"_staging/{run_id}/{name}/{part}"
                for index, file in enumerate(root.names_in(staged_folder)):
                    root.move(
                        f"{staged_folder}/{file}",
                        f"{folder}/{part.removeprefix('part=')}-{index}.parquet",
                    )
            state.marks[name] = sorted({*parts[name], EMPTY_PART_NAME})


def _part_name(folder: str) -> str:
    return md5(folder.partition("/")[2].encode()).hexdigest()
