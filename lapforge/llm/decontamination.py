"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of shingles with their offsets. Any document span that
contains enough of them must include one of the window's rarest shingles, called its prefix. Shingles are
therefore counted across the corpus, documents are joined on prefix shingles only, and a match becomes a
candidate if the aligned window fits within the document. Candidates are then verified word by word.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased; null text has
no words. Texts are never truncated. Documents are deduplicated by id and rows with a null id are dropped,
as in :func:`~lapforge.llm.documents.distinct_documents`. Items with a null id produce matches but aren't
listed, and duplicate item ids are listed once. Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from lapforge.llm import bloom
from lapforge.llm.documents import (
    distinct_documents,
    lower_ascii,
    select_id_and_text,
    exclude_documents,
)
from lapforge.llm.words import (
    Batches,
    TokenizedWords,
    build_byte_class_table,
    slice_batches,
    hash_ngrams,
    split_words,
    use_small_batches,
)
from lapforge.operators.joins import materialize_lookup
from lapforge.operators.lineage import store

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_CLASSES = build_byte_class_table(_WORD_PATTERN)
_FILTER_BITS_PER_SHINGLE = 512


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches
    a document span of the same length that has at least a ``min_containment`` fraction of its shingles at the
    same offsets; 1 requires an exact match. A document is contaminated if matches cover at least
    ``min_hit_share`` of its words, with a minimum of one word.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_share: float = 0.05

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each document's doc_id, n_words and matches against the benchmark's (item_id, text) rows.

    ``spans`` holds the matched ranges as zero-based, end-exclusive (start, end) word offsets, and ``n_hit`` is
    their total length. ``item_ids`` holds the sorted ids of items with a matching window. ``contaminated`` is
    set according to ``rule``.
    """
    return _compute_contamination(
        select_id_and_text(distinct_documents(docs)), benchmark, rule
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents, preserving the input schema."""
    docs = distinct_documents(docs)
    return exclude_documents(
        docs,
        _compute_contamination(select_id_and_text(docs), benchmark, rule).where(
            "contaminated"
        ),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    windows = _build_windows(benchmark, rule)
    prefixes = _build_prefix_table(
        _build_shingle_table(windows.select("window").distinct(), rule), docs, rule
    )
    probes = store(prefixes.find_in(docs, rule.window_words - 1))
    matches = store(
        _verify_candidates(probes.where(col("token").isNotNull()), prefixes.rows)
    )

    matched_items = (
        matches.select("doc_id", "window").distinct().join(windows, "window")
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return (
        probes.where(col("token").isNull())
        .select("doc_id", "n_words")
        .join(_merge_spans(matches), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            col("n_hit")
            >= greatest(_min_count_for_fraction(rule.min_hit_share, "n_words"), lit(1)),
        )
    )


class _ShingleTable:
    """A shingle lookup table with a Bloom filter on ``token``, the hash of a shingle of ``width`` words."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, row_count, metrics = materialize_lookup(
            rows, widths=collect_set("width")
        )
        bits = bloom.build_bloom_filter(
            self.rows,
            "token",
            bloom.filter_size_in_words(row_count, _FILTER_BITS_PER_SHINGLE),
        )
        self._filter = rows.sparkSession.sparkContext.broadcast(bits)
        self._widths = metrics["widths"]

    def count_in(self, docs: DataFrame) -> DataFrame:
        """Count occurrences of each token that passes the filter, pre-aggregating per slice before the shuffle."""
        bloom_filter, widths = self._filter, self._widths

        def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                for _, _, tokens in _filter_shingles(
                    split_words(batch["text"], _BYTE_CLASSES),
                    widths,
                    bloom_filter.value,
                ):
                    yield pa.record_batch(
                        list(np.unique(tokens, return_counts=True)), ["token", "times"]
                    )

        counts = docs.select("text").mapInArrow(count_tokens, "token long, times long")
        return counts.groupBy("token").agg(F.sum("times").alias("times"))

    def find_in(self, docs: DataFrame, context_words: int) -> DataFrame:
        """Return one row per candidate token ``position``, plus one row per document with a null token.

        ``context`` includes up to ``context_words`` words on each side of the position, and ``lead`` is the
        number of context words before it.
        """
        bloom_filter, widths = self._filter, self._widths
        numeric_cols = ("doc_id", "n_words", "token", "position", "lead")
        schema = pa.schema(
            [*((name, pa.int64()) for name in numeric_cols), ("context", pa.string())]
        )

        def find_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words = split_words(batch["text"], _BYTE_CLASSES)
                ids = np.asarray(batch["doc_id"])
                n_words = words.hashes.counts
                yield pa.record_batch([ids, n_words, *[[None] * len(ids)] * 4], schema)
                for rows, positions, tokens in _filter_shingles(
                    words, widths, bloom_filter.value
                ):
                    indices, lead = words.hashes.starts()[rows] + positions, np.minimum(
                        positions, context_words
                    )
                    last = indices + np.minimum(
                        n_words[rows] - 1 - positions, context_words
                    )
                    contexts = [
                        words.data[start:end]
                        for start, end in zip(
                            words.starts[indices - lead], words.ends[last]
                        )
                    ]
                    yield pa.record_batch(
                        [ids[rows], n_words[rows], tokens, positions, lead, contexts],
                        schema,
                    )

        return docs.mapInArrow(
            find_candidates,
            ", ".join(f"{name} long" for name in numeric_cols) + ", context string",
        )


def _filter_shingles(
    words: TokenizedWords, widths: list[int], bits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, yield the row indices, positions and hashes of the shingles that pass the Bloom filter."""
    for width in widths:
        shingles = hash_ngrams(words.hashes, width)
        candidates = bloom.might_contain(bits, shingles.values)
        rows = np.searchsorted(np.cumsum(shingles.counts), candidates, side="right")
        yield rows, candidates - shingles.starts()[rows], shingles.values[candidates]


def _build_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode each benchmark item into (item_id, window) rows, with each window as space-separated words."""
    items = benchmark.select(
        "item_id", _words(lower_ascii(col("text"))).alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - rule.window_words + 1, lit(1)))
    windows = transform(
        starts,
        lambda start: array_join(F.slice("words", start, rule.window_words), " "),
    )
    return items.select("item_id", explode(windows).alias("window"))


def _build_shingle_table(windows: DataFrame, rule: ContaminationRule) -> _ShingleTable:
    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return hash_ngrams(
            split_words(texts, _BYTE_CLASSES).hashes,
            rule.shingle_words,
            whole_if_shorter=True,
        ).to_arrow()

    length = size(split("window", " "))
    sized_windows = windows.withColumns(
        {"length": length, "width": least(length, lit(rule.shingle_words))}
    )
    return _ShingleTable(
        sized_windows.select(
            "*", posexplode(hash_shingles("window")).alias("offset", "token")
        )
    )


def _build_prefix_table(
    shingles: _ShingleTable, docs: DataFrame, rule: ContaminationRule
) -> _ShingleTable:
    """Select each window's ``size - needed + 1`` rarest shingles, so that any match must include one of them.

    Shingles absent from the corpus count towards the prefix but don't need to be searched for.
    """
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("times"), "token", "offset"
    )
    return _ShingleTable(
        shingles.count_in(docs)
        .join(shingles.rows, "token", "right")
        .withColumn("size", col("length") - col("width") + 1)
        .withColumns(
            {
                "rank": row_number().over(rarest_first),
                "needed": _min_count_for_fraction(rule.min_containment, "size"),
            }
        )
        .where(
            (col("rank") <= col("size") - col("needed") + 1) & col("times").isNotNull()
        )
        .drop("rank", "times")
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the matches as (doc_id, window, start, end)."""
    start = col("position") - col("offset")
    end = start + col("length")
    span_words = F.slice(
        _words(col("context")),
        (col("lead") - col("offset") + 1).cast("int"),
        col("length"),
    )

    def is_shingle_match(position: Column) -> Column:
        return F.slice("stretch", position, col("width")) == F.slice(
            "wanted", position, col("width")
        )

    return (
        probes.join(prefixes, "token")
        .where((start >= 0) & (end <= col("n_words")))
        .select(
            "*",
            inline(
                array(
                    struct(
                        span_words.alias("stretch"),
                        split("window", " ").alias("wanted"),
                    )
                )
            ),
        )
        .where(
            size(F.filter(sequence(lit(1), col("size")), is_shingle_match))
            >= col("needed")
        )
        .select("doc_id", "window", start.alias("start"), end.alias("end"))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("follows_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _words(lowercase_text: Column) -> Column:
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)


def _min_count_for_fraction(fraction: float, count_col: str) -> Column:
    """Compute ``ceil(fraction * count_col)`` in decimal arithmetic to avoid floating-point error."""
    return ceil(lit(fraction).cast("decimal(10, 9)") * col(count_col)).cast("long")
