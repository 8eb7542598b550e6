"""Remove exact and near-duplicate lines across a corpus.

Text is split on ``\\n``. Identical lines, and lines that :class:`~lapforge.llm.edit_join.EditJoin` links
directly or transitively, form a cluster. The first line of each cluster, by ``doc_id`` then line number, is kept.

Blank lines are never clustered and are always kept. A null text has no lines and remains null. Lines and texts
are never truncated. Rows with the same id are treated as one document and rows with a null id are dropped, as
in :func:`~lapforge.llm.documents.distinct_documents`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lapforge.llm.documents import distinct_documents
from lapforge.llm.edit_join import EditJoin, link_lines
from lapforge.operators.components import connected_components
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.operators.lineage import run_with_metrics, store


def find_line_clusters(docs: DataFrame, join: EditJoin = EditJoin()) -> DataFrame:
    """Return one row per line in a cluster of two or more lines.

    ``place`` is the line's position and ``first`` is the position of the cluster's first line. Both are
    (doc_id, line_no) structs with zero-based line numbers.
    """
    return _cluster_lines(distinct_documents(docs), join)


def drop_repeated_lines(docs: DataFrame, join: EditJoin = EditJoin()) -> DataFrame:
    """Return every document with duplicate lines removed from its ``text``.

    Adds or replaces ``removed_lines``, the zero-based numbers of the removed lines. Other columns are unchanged.
    """
    docs = distinct_documents(docs)
    duplicates = (
        _cluster_lines(docs, join).where(col("place") != col("first")).select("place.*")
    )
    removals = materialize_lookup(
        duplicates.groupBy("doc_id").agg(
            sort_array(collect_list("line_no")).alias("removed_lines")
        )
    ).rows
    docs_with_removals = docs.drop("removed_lines").join(removals, "doc_id", "left")
    removed_lines = col("removed_lines")
    return docs_with_removals.withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), removed_lines)
            ),
            "removed_lines": coalesce(removed_lines, array()),
        }
    )


def _cluster_lines(docs: DataFrame, join: EditJoin) -> DataFrame:
    lines = (
        docs.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "text"))
        .where(btrim("text", lit(" \t\r\f\v")) != "")
        .select(struct("doc_id", "line_no").alias("place"), "text")
    )
    # Use a 128-bit digest, because 64-bit hashes would collide in a large corpus.
    digest = {"low": xxhash64("text"), "high": xxhash64(lit("high"), "text")}
    hashed_lines, metrics = run_with_metrics(
        store, lines.withColumns(digest).drop("text"), lines=count("*")
    )
    components = connected_components(link_lines(join, lines, metrics["lines"])).toDF(
        "first_equal", "first_linked"
    )

    distinct_lines = hashed_lines.groupBy(*digest).agg(
        F.min("place").alias("first_equal"), count("*").alias("copies")
    )
    duplicates = (
        join_lookup(
            distinct_lines, materialize_lookup(components).rows, ["first_equal"]
        )
        .where((col("copies") > 1) | col("first_linked").isNotNull())
        .select(*digest, coalesce("first_linked", "first_equal").alias("first"))
    )
    return join_lookup(hashed_lines, duplicates, list(digest), "inner").select(
        "place", "first"
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    """Remove lines in linear time, building a keep mask from the gaps between the sorted ``removed_lines``."""
    gaps = transform(
        removed_lines,
        lambda line_no, i: line_no - coalesce(get(removed_lines, i - 1), lit(-1)) - 1,
    )
    keep_mask = flatten(
        transform(gaps, lambda gap: array_append(array_repeat(lit(True), gap), False))
    )
    retained_lines = zip_with(
        split(text, "\n"),
        keep_mask,
        lambda line, keep: when(coalesce(keep, lit(True)), line),
    )
    return array_join(retained_lines, "\n")
