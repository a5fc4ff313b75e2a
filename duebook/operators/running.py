"""Running totals, row numbers and ranks over groups of any size.

A window processes a whole group in one task, which fails for a hot key or a global ordering.
Such groups are instead range-partitioned into equal blocks by sort order. Running totals are computed
within each block, then offset by the group's totals from all preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.joins import null_safe_join
from duebook.operators.skew import detect_hot_keys
from duebook.sources.scratch import checkpointed

BLOCK = "_block"

# One task sorts a group of this size in about a second.
MAX_WINDOW_ROWS = 1_000_000

OrderBy = Sequence[Column | str]
Totals = Mapping[str, Column]


def add_running_totals(df: DataFrame, order_by: OrderBy, totals: Totals) -> DataFrame:
    """Add a cumulative sum column for each entry in `totals`, including the current row.

    `order_by` must be unique and the summed values non-null. Summing `lit(1)` produces row numbers.
    """
    return add_blockwise_totals(df, [], order_by, totals)


def add_running_totals_by_key(
    df: DataFrame, key: str, order_by: OrderBy, totals: Totals
) -> DataFrame:
    """Add running totals like `add_running_totals`, but partitioned by `key`.

    Only hot keys are split into blocks; the rest use a plain window. The input is read once to detect
    hot keys and once per branch, so callers should materialize an expensive join first.
    """
    is_hot = detect_hot_keys(df, key)
    if is_hot is None:
        return add_windowed_totals(df, [key], order_by, totals)
    non_hot_df = add_windowed_totals(df.filter(~is_hot), [key], order_by, totals)
    return non_hot_df.unionByName(
        add_blockwise_totals(df.filter(is_hot), [key], order_by, totals)
    )


def assign_ids(
    df: DataFrame, id_column: str, order_by: OrderBy, start: int = 1
) -> DataFrame:
    """Add `id_column` with consecutive ids beginning at `start`. `order_by` must be unique."""
    numbered = add_running_totals(df, order_by, {id_column: F.lit(1)})
    return numbered.withColumn(id_column, F.col(id_column) + (start - 1))


def next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus 1, or 1 for an empty table."""
    max_id = df.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def rank_descending(
    df: DataFrame,
    value_column: str,
    rank_column: str,
    keys: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows with the same keys and a higher value, so ties share a rank.

    Uses a plain window if the caller passes a `largest_group` row count of at most `MAX_WINDOW_ROWS`.
    """
    if largest_group is not None and largest_group <= MAX_WINDOW_ROWS:
        return df.withColumn(
            rank_column,
            F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value_column))),
        )
    df = checkpointed(df)
    value_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("_tied"))
    ranks = add_blockwise_totals(
        value_counts, keys, [F.desc(value_column)], {"_at_least": F.col("_tied")}
    ).select(
        *keys,
        value_column,
        (F.col("_at_least") - F.col("_tied") + 1).cast("int").alias(rank_column),
    )
    return null_safe_join(df, ranks, [*keys, value_column])


def add_windowed_totals(
    df: DataFrame, keys: Sequence[str], order_by: OrderBy, totals: Totals
) -> DataFrame:
    """Add running totals per group using a plain window. All groups must be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def add_blockwise_totals(
    df: DataFrame, keys: Sequence[str], order_by: OrderBy, totals: Totals
) -> DataFrame:
    """Add running totals per group using range-partitioned blocks, so any group may be large."""
    # Range boundaries come from a sample, so checkpoint to keep them stable across both uses.
    blocks = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )
    partitioned = blocks.repartitionById(max(blocks.rdd.getNumPartitions(), 1), BLOCK)
    # Only a block's first key can continue from an earlier block, so this broadcasts at most one row per block.
    offsets = F.broadcast(_compute_block_offsets(blocks, keys, totals))
    return (
        null_safe_join(
            add_windowed_totals(partitioned, [BLOCK, *keys], order_by, totals),
            offsets,
            [BLOCK, *keys],
            "left",
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in totals}
        )
        .select(*df.columns, *totals)
    )


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], totals: Totals
) -> DataFrame:
    """For each block that continues a key, return that key's totals over all preceding blocks."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.groupBy(BLOCK, *keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            BLOCK,
            *keys,
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carried"),
            F.count("*").over(preceding_window).alias("_earlier_blocks"),
        )
        .filter(F.col("_earlier_blocks") > 0)
        .drop("_earlier_blocks")
    )
