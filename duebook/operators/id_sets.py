"""Uniqueness and referential integrity checks for large tables that shuffle ids as 64-bit bitmap words.

Ids are sequential and files tend to hold contiguous ranges, so a task's ids compress into a few words.
Sparse ids take one word each, which is no worse than shuffling the ids themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.bits import WORD_SIZE, bit_mask, word_index
from duebook.operators.frames import union_all


def find_words_with_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the index (`word`) of each bitmap word with a duplicate id, plus a null index if any id is null."""
    by_word = df.groupBy(word_index(F.col(key)).alias("word"))
    counts = by_word.agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(bit_mask(F.col(key)))).alias("ids"),
    )
    return counts.filter(F.col("rows") > F.zeroifnull("ids")).select("word")


def is_unique(df: DataFrame, key: str) -> bool:
    """Return whether every row has a unique, non-null id."""
    return find_words_with_duplicates(df, key).count() == 0


def find_unknown_ids(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null ids in `df` that are missing from `reference_df`."""
    word = word_index(F.col(key)).alias("word")
    mask = bit_mask(F.col(key))
    return (
        union_all(
            [
                df.select(word, mask.alias("named")),
                reference_df.select(word, mask.alias("known")),
            ]
        )
        .groupBy("word")
        .agg(
            F.bit_or("named")
            .bitwiseAND(F.bitwise_not(F.zeroifnull(F.bit_or("known"))))
            .alias("unknown")
        )
        .filter(F.col("unknown") != 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1))))
        .filter(F.bit_get("unknown", "place") == 1)
        .select((F.col("word") * WORD_SIZE + F.col("place")).alias(key))
    )
