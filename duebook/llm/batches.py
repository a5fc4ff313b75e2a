"""Run vectorized functions in Spark tasks over size-bounded Arrow batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.operators.frames import named_struct
from duebook.sources.files import HadoopFolder
from duebook.sources.scratch import materialized, new_scratch_path

# Intermediate arrays are tens of times larger than their input, so these limits determine per-task memory.
# A single row is never split, so memory usage also grows with the longest text.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 14

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
BatchFunction = Callable[..., Mapping[str, Any]]

_contexts_with_library: WeakSet = WeakSet()


def sanitized_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_batch_columns(
    df: DataFrame, batch_fn: BatchFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns of the same name.

    `batch_fn` receives each input as an Arrow array and returns a mapping of column names to values, one per row.
    Only the `inputs` columns are serialized to the Python workers.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield _to_record_batch(
                batch_fn(**dict(zip(input_names, batch.flatten()))), arrow_schema
            ).to_struct_array()
        _release_memory()

    input_names = list(inputs)
    result_column = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so Spark doesn't inline it into downstream filters and evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_df = df.withColumn(result_column, batch_udf(named_struct(**inputs)))
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def flat_map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Like `with_batch_columns`, but `batch_fn` may return any number of rows and no columns are passed through."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _to_record_batch(
                batch_fn(**dict(zip(batch.schema.names, batch.columns))), arrow_schema
            )
        _release_memory()

    return df.select(
        *[column.alias(name) for name, column in inputs.items()]
    ).mapInArrow(process_batches, schema)


def split_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Split batches until each fits `SLICE_BYTES` and `SLICE_ROWS` or has a single row, preserving row order."""
    for batch in batches:
        if len(batch) > (1 if batch.nbytes > SLICE_BYTES else SLICE_ROWS):
            rows_per_slice = (
                min(len(batch) * SLICE_BYTES * 7 // (batch.nbytes * 8), len(batch) // 2)
                or 1
            )
            yield from split_batches(
                batch.slice(start, rows_per_slice)
                for start in range(0, len(batch), rows_per_slice)
            )
        elif len(batch):
            yield batch


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to the shared scratch directory and have Spark clean up its shuffle files.

    Shuffle files otherwise remain until garbage collection, so disk usage would accumulate across a job's steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialized(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it even where it isn't installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    scratch_dir = HadoopFolder(spark, new_scratch_path(spark))
    zip_name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
    scratch_dir.create_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(scratch_dir / zip_name)
    _contexts_with_library.add(sc)


def _release_memory() -> None:
    """Release unused memory to the OS after a task, since its Python worker stays alive and is often idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
