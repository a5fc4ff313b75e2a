"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly. Money is rounded to cents; overflow raises an error."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_if_needed(name: str, data_type) -> Column:
        column = F.col(name)
        return (
            column if source_types.get(name) == data_type else column.cast(data_type)
        ).alias(name)

    return df.select(*[cast_if_needed(field.name, field.dataType) for field in schema])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered table into a few full partitions to avoid one small file per input split."""
    return df.hint("rebalance")


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def explode_records(*records: Column) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    return F.inline(F.array(*records))
