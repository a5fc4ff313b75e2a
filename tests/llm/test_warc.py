"""All pages and URLs in these tests are synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from duebook.llm.batches import ship_library
from duebook.llm.warc import read_warc, write_warc
from duebook.sources.files import HadoopFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    create_df,
    add_placeholder_columns,
)
from tests.settings import Outage
from tests.tables import values

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_SIZE_LIMITS = {"file_bytes": 20_000, "shard_bytes": 100_000}


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(1)
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", random_text(rng, 40_000)] + [
        random_text(rng, 200) for _ in range(200)
    ]
    payloads += ["<p>not found</p>"] * 100
    rng.shuffle(payloads)
    return [
        (3 * i - 50, f"http://example.org/{i} é\r\nX: y", html)
        for i, html in enumerate(payloads)
    ]


def read_archives(archive_dir: str | Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, pages, target):
    reversed_df = add_placeholder_columns(
        create_df(spark, pages[::-1], PAGE_SCHEMA), "payload"
    )
    manifest = sorted(write_warc(reversed_df, target, **SMALL_SIZE_LIMITS).collect())

    first_id_by_payload = {}
    for (page_id, _, html), record in zip(
        pages, read_warc(spark, target).orderBy("page_id").collect(), strict=True
    ):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.page_id, record.payload_bytes, record.payload_digest) == (
            page_id,
            len(payload),
            digest,
        )
        expected = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected

    files = read_archives(target)
    assert [row.file for row in manifest] == list(files)
    assert all(
        row.sha256 == hashlib.sha256(files[row.file]).hexdigest() for row in manifest
    )
    assert all(
        row.n_bytes <= SMALL_SIZE_LIMITS["file_bytes"] or row.n_records == 1
        for row in manifest
    )
    assert all(
        prev_row.last_page_id < row.first_page_id
        for prev_row, row in zip(manifest, manifest[1:])
    )
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)


def test_archive_is_unreadable_until_committed_and_write_can_be_retried(
    spark, pages, target
):
    ship_library(spark)
    with patch.object(HadoopFolder, "move", side_effect=Outage), pytest.raises(Outage):
        write_warc(create_df(spark, pages, PAGE_SCHEMA), target, **SMALL_SIZE_LIMITS)
    uncommitted_files = read_archives(target)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, target)

    write_warc(create_df(spark, pages, PAGE_SCHEMA), target, **SMALL_SIZE_LIMITS)

    assert read_archives(target) == uncommitted_files and read_warc(
        spark, target
    ).count() == len(pages)
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGE_SCHEMA), target)


def test_read_detects_corrupted_payload(spark, target):
    write_warc(create_df(spark, [(1, None, "the original page")], PAGE_SCHEMA), target)
    ((name, content),) = read_archives(target).items()
    corrupted = gzip.compress(
        gzip.decompress(content).replace(b"the original page", b"e" * 17), mtime=0
    )
    Path(target, name).write_bytes(corrupted.ljust(len(content), b"\0"))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, target).collect()


def test_handles_duplicate_rows_null_ids_small_payloads_and_empty_input(
    spark, tmp_path
):
    rows = [
        (None, None, "large"),
        (2, "b", "large"),
        (2, "b", "large"),
        (3, "c", "x"),
        (4, "d", "x"),
    ]
    write_warc(
        create_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "odd"), min_revisit_bytes=2
    )
    records_df = read_warc(spark, str(tmp_path / "odd"))
    assert values(records_df, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 2),
        (2, "response", None),
        (2, "revisit", 2),
        (3, "response", None),
        (4, "response", None),
    ]
    assert records_df.select("record_id").distinct().count() == len(rows)
    write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).isEmpty()
