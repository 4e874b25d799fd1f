"""Integer bitsets stored as 64-bit bigint words.

Aggregating the words with ``bit_or`` deduplicates values and allows partial aggregation before
the shuffle, with fixed-size state per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, call_function, lit, sequence, shiftright

_WORD_SHIFT = 6
WORD_BITS = 1 << _WORD_SHIFT


def word_index(value: Column) -> Column:
    """Return the index of the word that contains ``value``."""
    return shiftright(value, _WORD_SHIFT)


def bit_position(value: Column) -> Column:
    """Return the bit position of ``value`` within its word."""
    return value.bitwiseAND(WORD_BITS - 1).cast("int")


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for ``value`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position(value))


def has_bit(word: Column, position: Column) -> Column:
    """Return true if the bit at ``position`` is set."""
    return bit_get(word, position) == 1


def set_bit_positions(word: Column) -> Column:
    """Return the positions of all set bits in ascending order."""
    return F.filter(
        sequence(lit(0), lit(WORD_BITS - 1)), lambda pos: has_bit(word, pos)
    )
