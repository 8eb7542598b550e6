"""Blocked Bloom filters (Putze, Sanders and Singler, 2007), built in Spark as a table of non-zero words.

Each 64-bit hash maps to four bits within one 64-bit word, so a probe is a single lookup.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

# Cap collected or broadcast filters at 32 MiB. An overfull filter only has a higher false positive rate.
MAX_WORDS = 1 << 22

_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def filter_size_in_words(keys: int, bits_per_key: int) -> int:
    """Return the filter size in 64-bit words for the given number of keys, capped at ``MAX_WORDS``."""
    return min(keys * bits_per_key // 64 + 1, MAX_WORDS)


def word_index(key: Column, num_words: int) -> Column:
    """Return the index of the word that a hash maps to."""
    return pmod(shiftright(key, _WORD_SHIFT), lit(num_words))


def bit_positions(key: Column) -> list[Column]:
    """Return the bit positions (0 to 63) that a hash sets in its word. Positions may repeat."""
    return [shiftright(key, shift).bitwiseAND(63) for shift in _BIT_SHIFTS]


def shift_left(bits: Column, num_bits: Column) -> Column:
    """Left-shift a 64-bit word by a per-row number of bits."""
    return call_function("shiftleft", bits.cast("long"), num_bits.cast("int"))


def bit_mask(key: Column) -> Column:
    """Return the mask of all bits that a hash sets in its word."""
    return reduce(
        Column.bitwiseOR,
        (shift_left(lit(1), position) for position in bit_positions(key)),
    )


def build_bloom_filter(df: DataFrame, key_col: str, num_words: int) -> np.ndarray:
    """Build a Bloom filter from a column of hashes, for use with :func:`might_contain`."""
    table = (
        df.groupBy(word_index(col(key_col), num_words))
        .agg(bit_or(bit_mask(col(key_col))))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[np.asarray(table[0])] = np.asarray(table[1])
    return bits


def might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    words = bits[(keys >> _WORD_SHIFT) % len(bits)]
    candidates = np.flatnonzero(words)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            (words[candidates] >> (keys[candidates] >> shift & 63) & 1) == 1
        ]
    return candidates
