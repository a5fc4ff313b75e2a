"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Each task writes one range of page ids in order. A file is written to a temporary path and then renamed to
include its checksum, so task retries are idempotent. The archive is committed by renaming its manifest
into place, and readers open only the files listed in the manifest.

Tasks access the directory through PyArrow, so it can be on HDFS, S3, GCS or a file system mounted on all executors.
"""

import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.batches import (
    SLICE_BYTES,
    with_batch_columns,
    ship_library,
    split_batches,
)
from duebook.llm.warc_records import Capture, build_record, sha1_base32, parse_records
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.sources.files import HadoopFolder
from duebook.sources.scratch import materialized

MANIFEST = "manifest"
MAX_INT64 = 2**63 - 1
GZIP_WBITS = 31

# Approximate number of page ids sampled per shard when computing shard boundaries.
SAMPLES_PER_SHARD = 32

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "n_records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    target: str,
    file_bytes: int = 10**9,
    shard_bytes: int = 1 << 24,
    max_shards: int = 1 << 15,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html`, and return the manifest, one row per file.

    Each shard holds about `shard_bytes` of pages, or more once `max_shards` is reached. The writer rolls over
    to a new file before the compressed size would exceed `file_bytes`; an oversized record gets its own file.
    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by id and URL is a response record
    and the rest, including duplicate rows, are revisit records. Null html becomes an empty payload, a null URL
    becomes `about:blank`, and null ids sort last. Other columns are ignored. Empty input gives an empty manifest.
    Raises `FileExistsError` if the target already holds a committed archive; an uncommitted one is completed.
    """
    spark = pages.sparkSession
    folder = HadoopFolder(spark, target)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{target} already holds an archive")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(MAX_INT64)).alias("place"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    page_index = materialized(
        pages.withColumn("size", F.length("payload")).drop("payload")
    )
    bounds = _compute_shard_bounds(page_index, shard_bytes, max_shards)

    def assign_shard(place: pa.Array) -> dict:
        return {"shard": np.searchsorted(bounds, place.to_numpy())}

    # Sort each revisit marker just before its page, avoiding a join that would shuffle the payloads a second time.
    revisit_markers = _find_revisits(
        page_index.where(F.col("size") >= min_revisit_bytes)
    )
    rows = with_batch_columns(
        union_all([pages, revisit_markers]),
        assign_shard,
        "shard int",
        place=F.col("place"),
    )
    shards = rows.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        "place", "page_id", "content", F.col("original").isNull(), "url"
    )
    write_partition = partial(
        _write_shard, folder.uri, file_bytes, min_revisit_bytes, date
    )
    temp_manifest = f"_{MANIFEST}-{uuid.uuid4().hex}"
    shards.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA)).write.json(
        folder / temp_manifest
    )
    folder.move(temp_manifest, MANIFEST)
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Read the manifest of a committed archive, one row per file. Raises `FileNotFoundError` if there is none."""
    folder = HadoopFolder(spark, source)
    if not folder.has(MANIFEST):
        raise FileNotFoundError(f"{source} holds no committed archive")
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(folder / MANIFEST)


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read an archive as one row per record. A size or digest mismatch in a file or record fails the job.

    A revisit has a null `payload`, but carries the original payload's size and digest and references its response.
    """
    ship_library(spark)
    manifest = read_manifest(spark, source).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest.mapInArrow(
        partial(_read_files, HadoopFolder(spark, source).uri),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _compute_shard_bounds(
    page_index: DataFrame, shard_bytes: int, max_shards: int
) -> np.ndarray:
    """Return the inclusive upper page id bound of every shard except the last.

    Spark's built-in range partitioning samples differently on each run. This samples by id hash, with
    probability proportional to page size, so the bounds are deterministic for a given input.
    """
    record_bytes = F.col("size") + len(build_record(Capture(None, None, ""), b"", ""))
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 0
    stride = math.ceil(max(shard_bytes, total_bytes / max_shards) / SAMPLES_PER_SHARD)
    sample = (
        page_index.where(F.pmod(F.xxhash64("place"), stride) < record_bytes)
        .select("place")
        .distinct()
    )
    return np.sort(sample.toArrow()["place"].to_numpy())[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ][: max_shards - 1]


def _find_revisits(page_index: DataFrame) -> DataFrame:
    """Return the pages whose payload duplicates that of an earlier id, with the first occurrence as `original`."""
    original = F.min(F.struct("place", "page_id", "url")).alias("original")
    duplicates = (
        page_index.groupBy("content")
        .agg(original, F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    revisits = null_safe_join(page_index, duplicates, ["content"]).where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return revisits.select("page_id", "place", "content", "original")


def _write_shard(
    uri: str,
    file_bytes: int,
    min_revisit_bytes: int,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    records = _iter_compressed_records(rows, min_revisit_bytes, date)
    page_id, record = next(records, (None, None))
    for file_index in count():
        if record is None:
            return
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        checksum = hashlib.sha256()
        entry = {"n_bytes": 0, "n_records": 0, "first_page_id": page_id}
        with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
            while record is not None and (
                not entry["n_records"] or entry["n_bytes"] + len(record) <= file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry.update(
                    n_bytes=stream.tell(),
                    n_records=entry["n_records"] + 1,
                    last_page_id=page_id,
                )
                page_id, record = next(records, (None, None))
        filename = f"pages-{TaskContext.get().partitionId():05}-{file_index:05}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{filename}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{filename}")
        else:
            fs.delete_file(temp_path)
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": filename, "sha256": checksum.hexdigest()}],
            MANIFEST_SCHEMA,
        )


def _iter_compressed_records(
    rows: Iterable[dict], min_revisit_bytes: int, date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and record for each sorted page. Each record is an independently readable gzip member."""
    for (page_id, _), group in groupby(rows, itemgetter("page_id", "content")):
        original_row, repeat_counter = None, count()
        for row in group:
            if row["original"]:
                original_row = row["original"]
                continue
            page = Capture(page_id, row["url"], sha1_base32(row["payload"]))
            original = original_row and Capture(
                original_row["page_id"], original_row["url"], page.payload_digest
            )
            record = build_record(
                page, row["payload"], date, next(repeat_counter), original
            )
            yield page_id, zlib.compress(record, wbits=GZIP_WBITS)
            if original_row is None and len(row["payload"]) >= min_revisit_bytes:
                original_row = row


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = f"{folder}/{entry['file']}"
        rows = []
        buffered_bytes = 0
        if fs.get_file_info(path).size != entry["n_bytes"]:
            raise ValueError(f"{path} is missing or not of the size in the manifest")
        with fs.open_input_stream(path, compression=None) as raw, gzip.open(
            raw
        ) as stream:
            for row in parse_records(stream):
                rows.append(row | {"file": entry["file"]})
                buffered_bytes += len(row["payload"] or row["record_id"]) + len(
                    row["url"]
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
