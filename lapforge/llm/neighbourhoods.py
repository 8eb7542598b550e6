"""Initial regions for the Jaccard join: overlapping neighbourhoods such that any two similar documents share one.

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle inequality
cannot separate them. Prefix filtering on rare shingles can: given a global shingle order, two sets with
similarity ``t`` share a shingle within their prefixes, the first ``1 - t`` of each set. Each prefix shingle
selects the most typical document containing it as a representative, and the documents of all shingles
with the same representative form one neighbourhood.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_set,
    count,
    desc,
    explode,
    min_by,
    struct,
)

from lapforge.llm.arrays import Ragged, is_run_start, run_lengths, mix64
from lapforge.llm.packets import Buckets, unpack_columns
from lapforge.llm.words import (
    Batches,
    build_byte_class_table,
    slice_batches,
    hash_ngrams,
    split_words,
    use_small_batches,
)
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import run_with_metrics, release_checkpoints, store

# Maximum number of hot shingles to broadcast. All other shingles are counted with a shuffle.
MAX_HOT_SHINGLES = 1 << 18

_BYTE_CLASSES = build_byte_class_table(r"[^\x20\x09-\x0D]")
# A shingle is a hot candidate if it appears in at least this many documents of one batch slice.
_HOT_SHINGLE_MIN_DOCS = 3


@dataclass(frozen=True)
class Similarity:
    """Documents are similar if the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle counts as one."""
        return hash_ngrams(
            split_words(texts, _BYTE_CLASSES).hashes,
            self.shingle_words,
            whole_if_shorter=True,
        ).tally()[0]

    def least_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that meets the threshold for each union, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return -(-union_sizes * ratio.numerator // ratio.denominator)


def profile_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's ``n_shingles``, shingle set ``fingerprint``, ``oddity``, ``is_loner`` and ``prefix``.

    ``prefix`` lists only shingles that also occur in other documents, so it is empty for most documents.
    ``oddity`` is lower for documents with fewer rare shingles. ``is_loner`` flags documents with too many unique
    shingles to be similar to another flagged document, such as pages that share a template but not their content.
    """
    use_small_batches(docs.sparkSession)
    hot_shingles, num_entries = _find_hot_shingles(docs, similarity)
    buckets = Buckets.for_entries(docs.sparkSession, num_entries)
    profiler = _Profiler(
        similarity, docs.sparkSession.sparkContext.broadcast(hot_shingles), buckets
    )
    postings = docs.mapInArrow(
        profiler.postings, buckets.layout(key="int", doc_id="long")
    )

    def count_doc_frequencies(packets: pa.Table) -> pa.Table:
        return profiler.shared_shingles(packets)

    shared_schema = buckets.layout(doc_id="long", holders="int", token="long")
    shared_shingles = buckets.deliver(postings).applyInArrow(
        count_doc_frequencies, shared_schema
    )
    base_schema = "doc_id long, n_shingles long, fingerprint binary"
    doc_stats = docs.mapInArrow(
        profiler.outlines,
        f"{base_schema}, bucket long, n_rare long, hot_prefix array<long>",
    )
    cogrouped = doc_stats.groupBy("bucket").cogroup(buckets.deliver(shared_shingles))
    output_schema = (
        f"{base_schema}, oddity double, is_loner boolean, prefix array<long>"
    )
    return store(
        cogrouped.applyInArrow(
            lambda stats, packets: profiler.profiles(stats, packets), output_schema
        )
    )


def assign_regions(profiles: DataFrame) -> DataFrame:
    """Return ``regions``, ``oddity`` and ``is_loner`` for each document that belongs to at least one region."""
    postings = profiles.select(
        "doc_id", "oddity", "is_loner", explode("prefix").alias("token")
    )
    token_regions = postings.groupBy("token").agg(
        min_by("doc_id", struct("oddity", "doc_id")).alias("region"),
        ((count("*") > 1) & ~bool_and("is_loner")).alias("may_link"),
    )
    members = join_lookup(postings, token_regions.where("may_link"), ["token"], "inner")
    return members.groupBy("doc_id", "oddity", "is_loner").agg(
        collect_set("region").alias("regions")
    )


def _find_hot_shingles(
    docs: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, int]:
    """Return the shingles most frequent within batch slices, least frequent first, and the total size of all sets.

    Hot shingles come last in the global shingle order and are never shuffled, which avoids skewed buckets.
    The resulting links are the same whichever shingles are treated as hot.
    """

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, doc_freqs = np.unique(
                similarity.sets(batch["text"]).values, return_counts=True
            )
            is_hot = doc_freqs >= _HOT_SHINGLE_MIN_DOCS
            hot_counts = pa.MapArray.from_arrays(
                [0, is_hot.sum()], shingles[is_hot], doc_freqs[is_hot]
            )
            yield pa.record_batch({"entries": [doc_freqs.sum()], "hot": hot_counts})

    slice_counts = docs.select("text").mapInArrow(
        count_shingles, "entries long, hot map<long, long>"
    )
    stored_counts, metrics = run_with_metrics(
        store, slice_counts, entries=F.sum("entries")
    )
    totals = (
        stored_counts.select(explode("hot"))
        .groupBy("key")
        .agg(F.sum("value").alias("holders"))
    )
    top_shingles = (
        totals.orderBy(desc("holders"), "key").limit(MAX_HOT_SHINGLES).toArrow()
    )
    release_checkpoints(stored_counts)
    return np.asarray(top_shingles["key"])[::-1], metrics["entries"] or 0


class _HotShingleIndex:
    """Lookup index for hot shingles. A bitmap of their low bits rejects most other shingles before a binary search."""

    def __init__(self, ranked_shingles: np.ndarray) -> None:
        self._ranks = np.argsort(ranked_shingles)
        self._sorted = ranked_shingles[self._ranks]
        self._is_used = np.zeros(
            32 << math.ceil(math.log2(len(ranked_shingles) + 1)), bool
        )
        self._is_used[ranked_shingles & (len(self._is_used) - 1)] = True

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        """Return the rank of each shingle, or -1 if it is not hot."""
        candidates = np.flatnonzero(self._is_used[shingles & (len(self._is_used) - 1)])
        positions = np.searchsorted(self._sorted[:-1], shingles[candidates])
        ranks = np.full(len(shingles), -1, np.int32)
        ranks[candidates] = np.where(
            self._sorted[positions] == shingles[candidates], self._ranks[positions], -1
        )
        return ranks


@dataclass(frozen=True)
class _Profiler:
    """Executor-side steps of :func:`profile_documents`.

    Rare shingles are shuffled as a bucket id and a 32-bit key. Shingles that collide on both are counted
    together, which can only add members to a neighbourhood.
    """

    similarity: Similarity
    hot: Broadcast
    buckets: Buckets

    def postings(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit a posting for each rare shingle of each document, packed by the shingle's bucket."""
        hot_index = _HotShingleIndex(self.hot.value)
        for batch in slice_batches(batches):
            shingles = self.similarity.sets(batch["text"])
            rare = shingles.where(hot_index.ranks(shingles.values) < 0)
            doc_ids = np.repeat(np.asarray(batch["doc_id"]), rare.counts)
            yield self.buckets.pack(
                self.buckets.of(rare.values),
                key=rare.values.astype(np.int32),
                doc_id=doc_ids,
            )

    def shared_shingles(self, packets: pa.Table) -> pa.Table:
        """Return the postings of shingles that occur in multiple documents, repacked by document bucket."""
        keys, doc_ids = unpack_columns(packets, "key", "doc_id")
        order = np.argsort(keys)
        lengths = run_lengths(is_run_start(keys[order]))
        doc_freqs = np.empty(len(keys), np.int32)
        doc_freqs[order] = np.repeat(lengths, lengths)
        shared_indices = np.flatnonzero(doc_freqs > 1)
        tokens = (packets["bucket"][0].as_py() << 32) + keys[shared_indices].astype(
            np.int64
        )
        doc_ids = doc_ids[shared_indices]
        doc_freqs = doc_freqs[shared_indices]
        return pa.table(
            self.buckets.pack(
                self._home(doc_ids), doc_id=doc_ids, holders=doc_freqs, token=tokens
            )
        )

    def outlines(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute the per-document statistics that need no shuffle, including the hot shingles in the prefix."""
        hot_index = _HotShingleIndex(self.hot.value)
        for batch in slice_batches(batches):
            shingles = self.similarity.sets(batch["text"])
            ranks = hot_index.ranks(shingles.values)
            hot_ranks = Ragged(ranks, shingles.counts).where(ranks >= 0).tally()[0]
            n_rare = shingles.counts - hot_ranks.counts
            prefix_ranks = _take_prefixes(
                hot_ranks, self._prefix_length(shingles.counts) - n_rare
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingles.counts,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes)
                        for hashes in np.split(shingles.values, shingles.starts()[1:])
                    ],
                    "bucket": self._home(np.asarray(batch["doc_id"])),
                    "n_rare": n_rare,
                    "hot_prefix": Ragged(
                        self.hot.value[prefix_ranks.values], prefix_ranks.counts
                    ).to_arrow(),
                }
            )

    def profiles(self, doc_stats: pa.Table, packets: pa.Table) -> pa.Table:
        """Build each document's profile, ordering its unique shingles first and its shared ones by rising frequency."""
        doc_stats = doc_stats.sort_by("doc_id")
        doc_ids, sizes, n_rare = (
            np.asarray(doc_stats[name]) for name in ("doc_id", "n_shingles", "n_rare")
        )
        posting_doc_ids, doc_freqs, tokens = unpack_columns(
            packets, "doc_id", "holders", "token"
        )
        row_indices = np.searchsorted(doc_ids, posting_doc_ids)
        shared = Ragged(
            tokens[np.lexsort((tokens, doc_freqs, row_indices))],
            np.bincount(row_indices, minlength=len(doc_ids)),
        )
        n_unique = n_rare - shared.counts
        rare = _take_prefixes(shared, self._prefix_length(sizes) - n_unique)
        hot = Ragged.from_arrow(doc_stats["hot_prefix"])
        row_order = np.argsort(np.append(rare.owners(), hot.owners()), kind="stable")
        prefix = Ragged(
            np.append(rare.values, hot.values)[row_order], rare.counts + hot.counts
        )
        return (
            doc_stats.select(["doc_id", "n_shingles", "fingerprint"])
            .append_column(
                "oddity", pa.array((n_unique + n_rare) / np.maximum(sizes, 1))
            )
            .append_column(
                "is_loner",
                pa.array(
                    sizes - n_unique < self.similarity.least_overlap(sizes + n_unique)
                ),
            )
            .append_column("prefix", prefix.to_arrow())
        )

    def _prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.similarity.least_overlap(sizes) + 1

    def _home(self, doc_ids: np.ndarray) -> np.ndarray:
        return self.buckets.of(mix64(doc_ids))


def _take_prefixes(lists: Ragged, lengths: np.ndarray) -> Ragged:
    return lists.where(lists.places() < np.repeat(lengths, lists.counts))
