"""Vectorized 64-bit hashing of words and word n-grams, without allocating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lapforge.llm.arrays import MULTIPLIER, Ragged, slice_by_size, concat_ranges, mix64

# Bytes of text that a task processes at a time. The intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def build_byte_class_table(*patterns: str) -> bytes:
    """Map each byte to the 1-based index of the first character class that matches it, or 0 if none does."""
    matches = (
        [bool(re.match(pattern, chr(byte))) for pattern in patterns]
        for byte in range(256)
    )
    return bytes(flags.index(True) + 1 if any(flags) else 0 for flags in matches)


class TokenizedWords(NamedTuple):
    """The word hashes of each text, with each word's start and end offsets in ``data``."""

    hashes: Ragged
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices of text, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch, which can reach 64 MB by default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 * SLICE_BYTES)


def slice_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def split_words(
    texts: pa.Array, class_table: bytes, lower: bool = True
) -> TokenizedWords:
    """Tokenize texts into runs of UTF-8 bytes of one non-zero class. ``lower`` lowercases ASCII; nulls yield no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return TokenizedWords(
        Ragged(_hash_spans(data, starts, ends), word_counts), data, starts, ends
    )


def hash_ngrams(
    words: Ragged, ngram_size: int, whole_if_shorter: bool = False
) -> Ragged:
    """Hash every n-gram of ``ngram_size`` consecutive values in each row.

    With ``whole_if_shorter``, a shorter non-empty row yields one hash, as if ``ngram_size`` were its length.
    """
    padding = ngram_size - 1
    row_indices = np.arange(len(words.counts))
    starts = words.starts() + padding * row_indices
    size = len(words.values) + padding * len(row_indices)
    padded = np.zeros(size + padding, np.int64)
    padded[concat_ranges(starts, words.counts)] = words.values
    hashes = padded[padding:].copy()
    for offset in reversed(range(padding)):
        hashes *= MULTIPLIER
        hashes += padded[offset : size + offset]
    ngram_counts = np.maximum(
        words.counts - padding, (words.counts > 0) & whole_if_shorter
    )
    return Ragged(hashes[concat_ranges(starts, ngram_counts)], ngram_counts)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. ``data`` must extend at least 7 bytes past the last span."""
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (int64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + remaining_bytes * MULTIPLIER
        )

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += Ragged(
        hash_chunks(offsets, np.repeat(ends[long_spans], extra_chunks) - offsets),
        extra_chunks,
    ).sums(np.int64)
    return hashes
