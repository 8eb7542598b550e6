"""Edit-distance similarity self-join over the lines of a corpus, using segment partitioning (Pass-Join).

If a line is split into ``edits + 1`` segments, any line within ``edits`` of it contains at least one segment
unchanged. Segments are indexed by line length and segment number, and each line probes the index with the
few substrings that could match. A first shuffle of short hashes finds the probes that match another line.
Only those candidate lines are shuffled with their text and verified.

Lines generated from the same template share its segments, which causes key skew. The guarantee above holds for
any segmentation, so the lines of a skewed key are split again based on the positions where they differ.

Short lines are allowed fewer edits. Each edit threshold runs as a separate join to keep its segments selective.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    element_at,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    substr,
    xxhash64,
)

from lapforge.llm.arrays import (
    Ragged,
    is_run_start,
    slice_by_size,
    concat_ranges,
    run_lengths,
    union_components,
)
from lapforge.llm.edit_distance import (
    MAX_EDITS,
    Probes,
    code_points,
    bigram_signatures,
    within_edit_distance,
)
from lapforge.llm.packets import Buckets, unpack_columns
from lapforge.llm.tiles import with_tile
from lapforge.llm.words import Batches, slice_batches, use_small_batches
from lapforge.operators.joins import excluding, matching, materialize_lookup
from lapforge.operators.lineage import store

_PAIR_BATCH_SIZE = 1 << 19
# Estimated overhead of an index entry in bytes, excluding its text.
_ENTRY_WEIGHT = 256
_SAMPLE_LINES = 16


@dataclass(frozen=True)
class EditJoin:
    """Links two lines within a Levenshtein distance of ``edits`` if the longer has at least ``min_chars`` characters.

    The same distance is a larger relative change in shorter lines, so their threshold scales with length, rounded
    down: by default, one edit from 15 characters. Lines sharing a segment are compared in tiles of about ``tile_bytes``.
    """

    edits: int = 2
    min_chars: int = 30
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edits <= MAX_EDITS or self.min_chars <= 2 * self.edits:
            raise ValueError(
                f"edits must be from 0 to {MAX_EDITS}, and min_chars more than twice that."
            )

    def steps(self) -> list["EditJoin"]:
        """Return one config per ``edits`` threshold, in ascending order, with the ``min_chars`` it requires."""
        min_lengths = {
            edits: math.ceil(self.min_chars * edits / self.edits)
            for edits in range(1, self.edits)
        }
        return [
            *(
                replace(self, edits=edits, min_chars=length)
                for edits, length in min_lengths.items()
            ),
            self,
        ]


def link_lines(join: EditJoin, lines: DataFrame, line_count: int) -> DataFrame:
    """Return edges ``(a, b)`` that connect all similar lines, identifying each ``text`` by its first ``place``.

    A retried task must receive its lines in the same order, as it does when reading a materialized table.
    """
    use_small_batches(lines.sparkSession)
    length, links = F.length("text"), []
    for step, next_step in pairwise([*join.steps(), None]):
        in_length_range = length >= step.min_chars - step.edits
        if next_step:
            in_length_range &= length < next_step.min_chars
        links.append(_link_step(step, lines.where(in_length_range), line_count))
    return reduce(DataFrame.unionByName, links)


def _link_step(join: EditJoin, lines: DataFrame, line_count: int) -> DataFrame:
    """Return links between lines within ``edits`` where the longer line has at least ``min_chars`` characters."""
    hashed = lines.withColumn("hash", xxhash64("text"))
    candidates = (
        hashed.join(
            materialize_lookup(_find_matching_probes(join, hashed, line_count)).rows,
            "hash",
        )
        .groupBy("text", "probes")
        .agg(F.min("place").alias("place"))
    )
    place_type = dict(lines.dtypes)["place"]
    schema = f"text string, place {place_type}, key long, is_segment boolean"
    entries = store(candidates.mapInArrow(partial(_generate_entries, join), schema))
    tiles = with_tile(
        split_skewed_keys(join, entries),
        "key",
        "place",
        _entry_weight(),
        join.tile_bytes,
        ~col("is_segment"),
    )
    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(
        partial(_verify_candidates, join), f"a {place_type}, b {place_type}"
    )


def split_skewed_keys(join: EditJoin, entries: DataFrame) -> DataFrame:
    """Split each ``key`` that exceeds the tile size by re-segmenting its lines so variation is spread evenly.

    The new bounds are chosen from a sample of the key's lines. They affect only how many lines are compared.
    """
    key_sizes = entries.groupBy("key").agg(F.sum(_entry_weight()).alias("weight"))
    skewed_keys = materialize_lookup(
        key_sizes.where(col("weight") > join.tile_bytes).select("key")
    )
    if not skewed_keys.size:
        return entries

    @arrow_udf("array<int>")
    def compute_bounds(samples: pa.Array) -> pa.Array:
        return pa.array(
            [
                _choose_segment_bounds(code_points(lines.values), join.edits + 1)
                for lines in samples
            ],
            pa.list_(pa.int32()),
        )

    skewed_entries = matching(entries, skewed_keys.rows)
    sample_buckets = skewed_entries.where("is_segment").groupBy(
        "key", pmod(xxhash64("place"), lit(_SAMPLE_LINES))
    )
    samples = sample_buckets.agg(
        min_by("text", xxhash64("place")).alias("text")
    ).groupBy("key")
    bounds = materialize_lookup(
        samples.agg(collect_list("text").alias("lines")).select(
            "key", compute_bounds("lines").alias("cuts")
        )
    ).rows

    probes = arrays_zip(
        *(
            lit(values.tolist()).alias(name)
            for name, values in Probes.for_edits(join.edits)._asdict().items()
        )
    )
    start, end = (get("cuts", col("segment") + offset) for offset in (0, 1))
    rekeyed = (
        skewed_entries.join(bounds, "key")
        .select("*", inline(probes))
        .where(F.length("text") - col("shorter_by") == element_at("cuts", -1))
        .withColumn(
            "key",
            xxhash64(
                "key", "segment", substr("text", start + col("shift") + 1, end - start)
            ),
        )
        .withColumn("is_segment", col("is_segment") & (col("shift") == 0))
    )
    return excluding(entries, skewed_keys.rows).unionByName(
        rekeyed.select(*entries.columns)
    )


def _choose_segment_bounds(sample: Ragged, num_segments: int) -> list[int]:
    """Return bounds that split a sample of equal-length lines into segments with roughly equal variation."""
    lines = sample.values.reshape(len(sample.counts), -1)
    cum_variation = np.cumsum(
        np.count_nonzero(np.diff(np.sort(lines, axis=0), axis=0), axis=0) + 1e-6
    )
    inner_bounds = np.searchsorted(
        cum_variation,
        cum_variation[-1] * np.arange(1, num_segments) / num_segments,
        side="right",
    )
    return [0, *inner_bounds.tolist(), len(cum_variation)]


def _entry_weight() -> Column:
    return octet_length("text") + _ENTRY_WEIGHT


def _find_matching_probes(
    join: EditJoin, lines: DataFrame, line_count: int
) -> DataFrame:
    """Return, per line ``hash``, the ``probes`` that match another line's segment or are matched as a segment."""
    probes = Probes.for_edits(join.edits)
    is_segment = probes.is_segment()
    buckets = Buckets.for_entries(lines.sparkSession, line_count * len(probes.shift))

    def pack_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, row_indices = np.unique(batch["hash"], return_index=True)
            keys = probes.keys(code_points(batch["text"].take(row_indices))).ravel()
            # Sort by key, with segments first within each key.
            order = np.argsort(keys << 1 | np.tile(~is_segment, len(row_indices)))
            keys, (line_ids, probe_ids) = keys[order], np.divmod(order, len(is_segment))
            is_first = is_run_start(keys)
            # Lines that match within the batch need only one representative in the key's bucket, which avoids hot keys.
            bucket_ids = buckets.of(np.where(is_first, keys, hashes[line_ids]))
            has_local_match = ~(is_first & np.roll(is_first, -1))
            short_keys = keys.astype(np.int32)
            probe_ids = probe_ids.astype(np.int16)
            yield buckets.pack(
                bucket_ids,
                key=short_keys,
                hash=hashes[line_ids],
                probe=probe_ids,
                has_met=has_local_match,
            )

    def match_probes(packets: pa.Table) -> pa.Table:
        keys, hashes, probe_ids, has_local_match = unpack_columns(
            packets, "key", "hash", "probe", "has_met"
        )
        order = np.argsort(keys)
        is_first = is_run_start(keys[order])
        starts = np.flatnonzero(is_first)
        is_indexed = np.logical_or.reduceat(is_segment[probe_ids[order]], starts)
        is_shared = np.logical_or.reduceat(
            is_run_start(hashes[order]) & ~is_first, starts
        )
        matched = np.union1d(
            order[np.repeat(is_indexed & is_shared, run_lengths(is_first))],
            np.flatnonzero(has_local_match),
        )
        return (
            pa.table({"hash": hashes[matched], "probe": probe_ids[matched]})
            .group_by(["hash", "probe"])
            .aggregate([])
        )

    schema = buckets.layout(key="int", hash="long", probe="short", has_met="boolean")
    packets = lines.select("hash", "text").mapInArrow(pack_probes, schema)
    matches = buckets.deliver(packets).applyInArrow(
        match_probes, "hash long, probe short"
    )
    return matches.groupBy("hash").agg(collect_set("probe").alias("probes"))


def _generate_entries(join: EditJoin, batches: Batches) -> Iterator[pa.RecordBatch]:
    probes = Probes.for_edits(join.edits)
    for batch in slice_batches(batches):
        matched_probes = Ragged.from_arrow(batch["probes"])
        keys = probes.keys(code_points(batch["text"]))[
            matched_probes.owners(), matched_probes.values
        ]
        entries = (
            batch.select(["text", "place"])
            .take(matched_probes.owners())
            .append_column("key", pa.array(keys))
        )
        yield entries.append_column(
            "is_segment", pa.array(probes.is_segment()[matched_probes.values])
        )


def _verify_candidates(join: EditJoin, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs within each tile, skipping already connected pairs, and link each line to its root."""
    for entries in _rebatch_by_tile(batches):
        lines = code_points(entries["text"])
        signatures = bigram_signatures(lines)
        roots = np.arange(len(entries))
        for left, right in _probe_pairs(
            np.asarray(entries["tile"]), np.asarray(entries["is_segment"])
        ):
            candidates = np.flatnonzero(
                np.bitwise_count(signatures[left] ^ signatures[right]) <= 4 * join.edits
            )
            candidates = candidates[
                np.maximum(
                    lines.counts[left[candidates]], lines.counts[right[candidates]]
                )
                >= join.min_chars
            ]
            candidates = candidates[roots[left[candidates]] != roots[right[candidates]]]
            verified = candidates[
                within_edit_distance(
                    lines, left[candidates], right[candidates], join.edits
                )
            ]
            roots = union_components(roots, left[verified], right[verified])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        positions = entries["place"].combine_chunks()
        yield pa.record_batch(
            {"a": positions.take(roots[non_roots]), "b": positions.take(non_roots)}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in slice_batches(batches):
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = np.flatnonzero(is_run_start(np.asarray(table["tile"])))[-1]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _probe_pairs(
    tiles: np.ndarray, is_segment: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each entry with the segments in its tile, in bounded batches. Each pair of segments is yielded once."""
    segments = np.flatnonzero(is_segment)
    entries = np.arange(len(tiles))
    starts, ends = (
        np.searchsorted(tiles[segments], tiles, side) for side in ("left", "right")
    )
    counts = np.where(is_segment, np.cumsum(is_segment) - 1, ends) - starts
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(entries[chunk], counts[chunk]), segments[
            concat_ranges(starts[chunk], counts[chunk])
        ]
