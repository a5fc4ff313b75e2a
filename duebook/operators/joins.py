"""Join helpers for two cases Spark's defaults handle poorly: hot keys, and small batches against large tables."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from duebook.functions.bits import bit_mask

# Maximum rows (16 bytes each) in a batch's Bloom filter. Ten million keys give about 1% false positives.
FILTER_WORDS = 1 << 21

# A key range is a block of 2^22 consecutive ids, or a month. Range ids wrap around to bound their cardinality.
ID_BLOCK_BITS = 22
NUM_KEY_RANGES = 4096

# Maximum number of id intervals pushed down to a scan.
MAX_INTERVALS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null keys match each other as they do in `groupBy`.

    Also use this for a join adjacent to an aggregation on the same keys when the data may be skewed.
    A plain join would reuse the aggregation's partitioning, and adaptive query execution never splits
    a shared partition. Here each side gets its own shuffle for the join, so a hot key can be split.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def semi_join(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys also occur in the batch. Either side may have hot keys."""
    return null_safe_join(df, batch.select(*keys).distinct(), keys, "left_semi")


def key_range_id(df: DataFrame, key: str) -> Column:
    """Return the key range id for an integer, date or timestamp column."""
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    block = (
        F.shiftright(key, ID_BLOCK_BITS)
        if is_integral
        else F.year(key) * 12 + F.month(key)
    )
    return F.zeroifnull(F.pmod(block, NUM_KEY_RANGES)).cast("int")


def key_range_condition(batch: DataFrame, key: str) -> Column:
    """Build a predicate from a few id intervals that cover every non-null id in the batch.

    Ids are sequential, so a batch covers the newest ids and a few blocks of older ones. The bounds
    are pushed down to the scan, which can then skip most of a large table.
    """
    range_bounds = (
        batch.dropna(subset=key)
        .groupBy(key_range_id(batch, key))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    if not range_bounds:
        return F.lit(False)
    lows, highs = zip(*sorted((low, high) for _, low, high in range_bounds))
    highs = list(accumulate(highs, max))
    widest_gaps = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
        : MAX_INTERVALS - 1
    ]
    intervals = pairwise([0, *sorted(widest_gaps), len(lows)])
    return F.expr(
        " OR ".join(
            f"{key} BETWEEN {lows[start]}L AND {highs[end - 1]}L"
            for start, end in intervals
        )
    )


def prune_and_prefilter(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune the scan to the batch's id ranges, then apply `bloom_prefilter` on the same id column."""
    return bloom_prefilter(df.filter(key_range_condition(batch, key)), batch, key)


def bloom_prefilter(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in the batch, plus some false positives, without shuffling `df`.

    Use it on a large table before joining a batch to it. Only a Bloom filter of the batch's keys is
    broadcast. An oversized batch raises the false positive rate but does not affect the join result.
    """
    # Equal values only produce the same hash if they have the same type.
    key_hash = F.xxhash64(
        *[F.col(key).cast(df.schema.toNullable()[key].dataType) for key in keys]
    )
    mask1, mask2, mask3 = (
        bit_mask(F.shiftright(key_hash, shift)) for shift in (32, 40, 48)
    )
    word = F.pmod(key_hash, FILTER_WORDS)
    bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_filter = batch.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    may_match = (word == F.col("_word")) & (bits.bitwiseAND(F.col("_bits")) == bits)
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi")
