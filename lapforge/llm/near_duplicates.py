"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Texts are split on ASCII whitespace and ASCII-lowercased. Shingles are compared as 64-bit hashes. Documents
with identical shingle sets share one representative in the join, so exact duplicates add only read cost.

Null texts and texts without words have an empty set and match nothing. Texts are never truncated.
Rows are deduplicated by id and rows with a null id are dropped, as in
:func:`~lapforge.llm.documents.distinct_documents`. Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, least, size

from lapforge.llm.documents import (
    distinct_documents,
    select_id_and_text,
    exclude_documents,
)
from lapforge.llm.neighbourhoods import Similarity, assign_regions, profile_documents
from lapforge.llm.voronoi import VoronoiJoin, join_regions
from lapforge.llm.words import Batches, slice_batches
from lapforge.operators.components import connected_components
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.operators.lineage import store


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join.

    ``documents`` has doc_id, n_shingles and ``representative``, the smallest id with the same shingle set.
    ``links`` has pairs ``(a, b)`` of representatives.
    """

    documents: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, join: VoronoiJoin = VoronoiJoin()
) -> SimilarityJoinResult:
    """Return each similar pair of distinct sets once, with ``a < b``. n near duplicates yield up to n ** 2 / 2 pairs."""
    documents, links = _run_similarity_join(
        select_id_and_text(distinct_documents(docs)), replace(join, every_link=True)
    )
    return SimilarityJoinResult(
        documents,
        links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
    )


def near_duplicate_classes(
    docs: DataFrame, join: VoronoiJoin = VoronoiJoin()
) -> DataFrame:
    """Return each document's doc_id, n_shingles and ``component_id``, the smallest id in its connected component."""
    return _cluster_documents(distinct_documents(docs), join)


def drop_near_duplicates(
    docs: DataFrame, join: VoronoiJoin = VoronoiJoin()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with its original columns."""
    docs = distinct_documents(docs)
    return exclude_documents(
        docs, _cluster_documents(docs, join).where(col("doc_id") != col("component_id"))
    )


def _cluster_documents(docs: DataFrame, join: VoronoiJoin) -> DataFrame:
    documents, links = _run_similarity_join(select_id_and_text(docs), join)
    components = connected_components(links).toDF("representative", "component_id")
    component_id = coalesce("component_id", "representative").alias("component_id")
    return join_lookup(documents, components, ["representative"]).select(
        "doc_id", "n_shingles", component_id
    )


def _run_similarity_join(texts: DataFrame, join: VoronoiJoin) -> SimilarityJoinResult:
    profiles = profile_documents(texts, join.similarity)
    candidates = profiles.where(size("prefix") > 0)
    fingerprint_groups = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    representatives = materialize_lookup(
        fingerprint_groups.where(col("copies") > 1).drop("copies")
    ).rows
    documents = join_lookup(profiles, representatives, ["fingerprint"]).withColumn(
        "representative", coalesce("first", "doc_id")
    )

    region_assignments = materialize_lookup(
        assign_regions(documents.where(col("doc_id") == col("representative")))
    ).rows
    members = store(
        _with_shingles(texts.join(region_assignments, "doc_id"), join.similarity)
    )
    links = join_regions(
        join, members.withColumn("region", explode("regions")).drop("regions")
    )
    return SimilarityJoinResult(
        documents.select("doc_id", "n_shingles", "representative"), links
    )


def _with_shingles(members: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", similarity.sets(batch["text"]).to_arrow()
            )

    schema = "doc_id long, oddity double, is_loner boolean, regions array<long>, shingles array<long>"
    return members.mapInArrow(compute_shingles, schema)
