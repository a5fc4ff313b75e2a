"""Integer bitsets stored as 64-bit words, merged with `bit_or` before a shuffle and counted with `bit_count`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def word_index(value: Column) -> Column:
    """Return the index of the word containing `value`. Each word covers 64 consecutive integers."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for `value` set within its word."""
    return _shift_left(1, F.pmod(value, WORD_SIZE))


def bit_mask_from(start_bit: Column) -> Column:
    """Return a mask with bits `start_bit` through 63 set, or 0 if `start_bit` is above 63 or null."""
    return F.when(
        start_bit < WORD_SIZE, _shift_left(-1, F.greatest(start_bit, F.lit(0)))
    ).otherwise(0)


def _shift_left(word: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(word).cast("long"), num_bits.cast("int"))
