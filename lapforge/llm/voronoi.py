"""An exact similarity join in Jaccard space by recursive Voronoi partitioning (Jacox and Samet, 2008).

Each region is partitioned around pivots. Comparing every member with the pivots finds all pairs that involve
a pivot. The remaining members are assigned to the cell of their nearest pivot and replicated to each later
cell whose pivot is at most twice the join radius further away: by the triangle inequality, no member outside
that window can match across the boundary. Each cell then becomes a new region. Regions too large for one
task are partitioned across many tasks, and the recursion continues within a task as soon as they fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from lapforge.llm.arrays import Ragged, union_components
from lapforge.llm.neighbourhoods import Similarity
from lapforge.llm.tiles import with_tile
from lapforge.operators.joins import join_lookup, excluding, materialize_lookup
from lapforge.operators.lineage import store

# Cell 0 belongs to a virtual pivot at this distance from every member, which preserves the metric.
# It holds the outliers that are far from all real pivots and would otherwise be replicated to every cell.
_OUTER_DISTANCE = 0.5
# Widens the boundary windows to absorb floating-point error.
_DISTANCE_TOLERANCE = 1e-9
# A cell that retains more than this fraction of its region is not worth another shuffle.
_MAX_RETAINED_FRACTION = 0.75
# Fixed overhead per member, added to its shingle count.
_MEMBER_WEIGHT = 64


@dataclass(frozen=True)
class VoronoiJoin:
    """Configuration for the similarity self-join within each region.

    With ``every_link`` the join returns all similar pairs. Otherwise it returns a few pairs per member that
    yield the same connected components, and skips comparisons between members known to share a component.
    Each task holds about ``task_shingles`` shingles plus the ``pivots`` of its region.
    """

    similarity: Similarity = Similarity()
    every_link: bool = False
    pivots: int = 16
    task_shingles: int = 500_000


def join_regions(config: VoronoiJoin, members: DataFrame) -> DataFrame:
    """Self-join the stored members of each region and return id pairs ``(a, b)``, possibly with duplicates.

    Each member has a region, a doc_id and sorted ``shingles``. Members with the lowest ``oddity`` are preferred
    as pivots, and two members that are both flagged ``is_loner`` are known not to be similar.
    """
    regions = members.withColumns(
        {"is_core": lit(False), "max_weight": lit(float("inf"))}
    )
    pair_dfs, leaf_dfs = [], []
    while True:
        region_stats = regions.groupBy("region", "max_weight").agg(
            F.sum(_member_weight()).alias("weight"),
            bool_and("is_core").alias("is_settled"),
        )
        should_split = ~col("is_settled") & col("weight").between(
            config.task_shingles, col("max_weight")
        )
        large_regions = materialize_lookup(
            region_stats.where(should_split).select("region", "weight")
        )
        leaf_dfs.append(excluding(regions, large_regions.rows.select("region")))
        if not large_regions.size:
            break
        partitioned = store(
            _partition_across_tasks(
                config, join_lookup(regions, large_regions.rows, ["region"], "inner")
            )
        )
        pair_dfs.append(
            partitioned.select(col("doc_id").alias("a"), explode("partners").alias("b"))
        )
        regions = _cells_as_regions(partitioned)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_in_task(config, tile)

    leaf_members = reduce(DataFrame.unionByName, leaf_dfs)
    skip_flags = col("is_core"), col("is_loner")
    tiles = with_tile(
        leaf_members,
        "region",
        "doc_id",
        _member_weight(),
        config.task_shingles,
        *skip_flags,
    )
    pair_dfs.append(tiles.groupBy("tile").applyInArrow(join_tile, "a long, b long"))
    return reduce(DataFrame.unionByName, pair_dfs).where(col("a") != col("b"))


def _partition_across_tasks(config: VoronoiJoin, members: DataFrame) -> DataFrame:
    """Hash each region into chunks and replicate its pivots (the lowest ``oddity`` per hash bucket) to every chunk."""
    num_chunks = ceil(col("weight") / config.task_shingles)
    member_hash = xxhash64("doc_id", "region")
    pivots = (
        members.groupBy("region", pmod(member_hash, lit(config.pivots)))
        .agg(
            min_by(struct(*members.columns), struct("oddity", member_hash)).alias(
                "pivot"
            )
        )
        .select("pivot.*")
        .withColumns(
            {"is_pivot": lit(True), "chunk": explode(sequence(lit(0), num_chunks - 1))}
        )
    )
    chunked = members.withColumns(
        {"is_pivot": lit(False), "chunk": pmod(member_hash, num_chunks)}
    )

    def partition_chunk(chunk: pa.Table) -> pa.Table:
        return _partition_chunk(config, chunk)

    passthrough_schema = "region long, weight long, doc_id long, oddity double, is_loner boolean, shingles array<long>"
    output_schema = f"{passthrough_schema}, partners array<long>, cells array<struct<cell long, is_core boolean>>"
    return (
        chunked.unionByName(pivots)
        .groupBy("region", "chunk")
        .applyInArrow(partition_chunk, output_schema)
    )


def _partition_chunk(config: VoronoiJoin, chunk: pa.Table) -> pa.Table:
    """Find each member's linked pivots and cells. ``is_core`` means it is known to be in the cell pivot's component."""
    chunk = chunk.sort_by(
        [("is_pivot", "descending"), ("oddity", "ascending"), ("doc_id", "ascending")]
    )
    doc_ids = np.asarray(chunk["doc_id"])
    num_pivots = np.count_nonzero(chunk["is_pivot"])
    distances, is_linked = _compute_pivot_distances(
        config, Ragged.from_arrow(chunk["shingles"]), num_pivots
    )
    roots = np.arange(len(doc_ids))
    if not config.every_link:
        roots = union_components(roots, *np.nonzero(is_linked))
        is_linked = roots[:, None] == np.arange(num_pivots)
    centres, in_cell = _assign_cells(config, distances)
    in_cell[np.isin(doc_ids, doc_ids[:num_pivots])] = False
    rows, cells = np.nonzero(in_cell)
    is_core = roots[rows] == np.append(-1, roots[centres])[cells]
    assignments = pa.StructArray.from_arrays([cells, is_core], ["cell", "is_core"])
    return (
        chunk.select(["region", "weight", "doc_id", "oddity", "is_loner", "shingles"])
        .append_column(
            "partners",
            Ragged(doc_ids[np.nonzero(is_linked)[1]], is_linked.sum(axis=1)).to_arrow(),
        )
        .append_column("cells", Ragged(assignments, in_cell.sum(axis=1)).to_arrow())
    )


def _join_in_task(config: VoronoiJoin, members: pa.Table) -> pa.Table:
    members = members.sort_by("doc_id")
    doc_ids, outlier_scores, is_core, is_isolated = map(
        np.asarray, members.select(["doc_id", "oddity", "is_core", "is_loner"])
    )
    shingle_sets = Ragged.from_arrow(members["shingles"])
    roots = np.where(is_core, is_core.argmax(), np.arange(len(doc_ids)))
    pairs = []
    pending_regions = [np.arange(len(doc_ids))]
    while pending_regions:
        region = pending_regions.pop()
        if len(set(roots[region].tolist())) < 2 or is_isolated[region].all():
            continue
        # Pivots are removed from the region, so choosing them from the smallest components converges fastest.
        region = region[
            np.lexsort((outlier_scores[region], np.bincount(roots)[roots[region]]))
        ]
        distances, is_linked = _compute_pivot_distances(
            config, shingle_sets.take(region), min(config.pivots, len(region) // 2)
        )
        matched_pairs = region[np.argwhere(is_linked)]
        if config.every_link:
            pairs.append(matched_pairs)
        else:
            roots = union_components(roots, *matched_pairs.T)
        pending_regions.extend(_split_into_subregions(config, region, distances))
    a, b = doc_ids[
        np.concatenate([*pairs, np.stack([roots, np.arange(len(doc_ids))], axis=1)])
    ].T
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _split_into_subregions(
    config: VoronoiJoin, region: np.ndarray, distances: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the non-pivot members by cell, or as one region if the cells overlap too much to save comparisons."""
    num_pivots = distances.shape[1]
    non_pivots = region[num_pivots:]
    in_cell = _assign_cells(config, distances)[1][num_pivots:]
    if (in_cell.sum(axis=0) ** 2).sum() > len(non_pivots) ** 2:
        yield non_pivots
    else:
        yield from (non_pivots[cell_mask] for cell_mask in in_cell.T)


def _compute_pivot_distances(
    config: VoronoiJoin, shingle_sets: Ragged, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distances from every set to the first ``num_pivots`` sets, and a mask of similar pairs."""
    pivot_sets = shingle_sets.take(np.arange(num_pivots))
    vocabulary, shingle_ids = np.unique(pivot_sets.values, return_inverse=True)
    pivot_masks = np.zeros((num_pivots, len(vocabulary)), bool)
    pivot_masks[pivot_sets.owners(), shingle_ids] = True
    vocab_indices = np.searchsorted(vocabulary[:-1], shingle_sets.values)
    matched = Ragged(vocab_indices, shingle_sets.counts).where(
        vocabulary[vocab_indices] == shingle_sets.values
    )
    intersection_sizes = np.stack(
        [
            Ragged(mask[matched.values], matched.counts).sums(np.int64)
            for mask in pivot_masks
        ],
        axis=1,
    )
    union_sizes = shingle_sets.counts[:, None] + pivot_sets.counts - intersection_sizes
    return (
        1 - intersection_sizes / union_sizes,
        intersection_sizes >= config.similarity.least_overlap(union_sizes),
    )


def _assign_cells(
    config: VoronoiJoin, distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the pivots chosen as cell centres, and a mask of the members in each cell or its boundary window."""
    radius = 1 - config.similarity.threshold + _DISTANCE_TOLERANCE
    centres = []
    for pivot in range(distances.shape[1]):
        # Skip pivots within the window of an earlier centre, as the two cells would share all their members.
        if (distances[pivot, centres] > 2 * radius).all():
            centres.append(pivot)
    centre_distances = np.column_stack(
        [np.full(len(distances), _OUTER_DISTANCE), distances[:, centres]]
    )
    nearest_cell = centre_distances.argmin(axis=1, keepdims=True)
    max_distance = np.minimum(
        centre_distances.min(axis=1, keepdims=True) + 2 * radius,
        _OUTER_DISTANCE + radius,
    )
    return centres, (centre_distances <= max_distance) & (
        np.arange(len(centres) + 1) >= nearest_cell
    )


def _member_weight() -> Column:
    return size("shingles") + _MEMBER_WEIGHT


def _cells_as_regions(partitioned: DataFrame) -> DataFrame:
    return partitioned.select("*", inline("cells")).select(
        xxhash64("region", "cell").alias("region"),
        "doc_id",
        "oddity",
        "is_loner",
        "shingles",
        "is_core",
        (col("weight") * _MAX_RETAINED_FRACTION).alias("max_weight"),
    )
