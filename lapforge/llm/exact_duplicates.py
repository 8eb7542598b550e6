"""Exact deduplication with a two-pass Bloom filter, using only Spark expressions.

The first pass adds every row to a counting Bloom filter (Fan et al., 2000) and sets a bit for each counter
that reaches two. The second pass probes a broadcast of those bits. A row with any of its bits unset is
unique and skips the shuffle; only the remaining rows are shuffled and grouped by their SHA-256 digest.

Texts are compared after ASCII lowercasing, and null is treated as the empty string. Every row counts, even
one with a duplicate id. The largest id in each duplicate group is kept; a null id ranks lowest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from lapforge.llm import bloom
from lapforge.llm.documents import lower_ascii
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import run_with_metrics, store

# Each word of the counting filter packs 15 four-bit counters, leaving the sign bit unused.
_COUNTERS_PER_WORD = 15
_MAX_COUNT = 15


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Return each row's doc_id, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    ``max_filter_words`` limits the broadcast size. If there are far more duplicated texts than that, more rows
    are shuffled, but the result is the same.
    """
    digests = store(docs.select("doc_id", _text_digest()))
    unique, candidates = DuplicateFilter(digests, max_filter_words).split(digests)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)})
    return singletons.unionByName(join_lookup(candidates, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Return one row per distinct text, with its original columns. Only candidate duplicates are shuffled."""
    duplicate_filter = DuplicateFilter(docs.select(_text_digest()), max_filter_words)
    unique, candidates = duplicate_filter.split(
        docs.select(_text_digest(), struct("*").alias("row"))
    )
    deduplicated = candidates.groupBy("digest").agg(
        max_by("row", struct("row.doc_id", "row.text")).alias("row")
    )
    return unique.unionByName(deduplicated).select("row.*")


class DuplicateFilter:
    """A Bloom filter that tests whether a ``digest`` may occur in more than one row.

    The underlying counting filter has 2 ** 40 words and stays distributed as a sparse table of nonzero words,
    so unique rows rarely collide. Only words with a counter of at least two are folded, four to one, into
    the broadcast filter, which holds at most ``words`` words. Its fill rate therefore depends on the number
    of duplicated texts rather than the total row count.
    """

    def __init__(self, digests: DataFrame, words: int) -> None:
        key = xxhash64("digest")
        self._word = bloom.word_index(key, 1 << 40)
        self._ones = reduce(
            Column.bitwiseOR,
            (
                bloom.shift_left(lit(1), pos % _COUNTERS_PER_WORD * 4)
                for pos in bloom.bit_positions(key)
            ),
        )
        repeat_masks = digests.groupBy(self._word.alias("word")).agg(
            _repeated_counter_mask(self._ones).alias("twice")
        )
        self._repeats, metrics = run_with_metrics(
            store, repeat_masks.where(col("twice") != 0), size=count("*")
        )
        self._words = min(metrics["size"] + 1, words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose digest is definitely unique and those that may be duplicates."""
        word_index, bits = self._folded(col("word"), col("twice"))
        bloom_filter = broadcast(
            self._repeats.groupBy(word_index.alias("place")).agg(
                bit_or(bits).alias("bits")
            )
        )
        word_index, mask = self._folded(self._word, self._ones)
        is_hit = (word_index == col("place")) & col("bits").bitwiseAND(mask).eqNullSafe(
            mask
        )
        return df.join(bloom_filter, is_hit, "left_anti"), df.join(
            bloom_filter, is_hit, "left_semi"
        )

    def _folded(self, word_index: Column, mask: Column) -> tuple[Column, Column]:
        return shiftright(word_index, 2) % self._words, bloom.shift_left(
            mask, word_index % 4
        )


def _repeated_counter_mask(increments: Column) -> Column:
    """Aggregate packed counter increments into a mask with a 1 for each counter incremented at least twice.

    If there are enough rows for a counter to overflow, every incremented counter is treated as repeated.
    """
    counters = try_sum(increments)
    nonzero_mask = bit_or(increments)
    above_one = reduce(
        Column.bitwiseOR, (shiftright(counters, shift) for shift in (1, 2, 3))
    )
    return when(count("*") > _MAX_COUNT, nonzero_mask).otherwise(
        above_one.bitwiseAND(nonzero_mask)
    )


def _text_digest() -> Column:
    return sha2(lower_ascii(coalesce("text", lit(""))), 256).alias("digest")
