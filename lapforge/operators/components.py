"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import run_with_metrics, release_checkpoints, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` of the undirected edges ``(a, b)`` to ``component``, its lowest reachable node.

    Each iteration merges every node into its first neighbour, until no edges remain. Iterations alternate between
    ordering nodes by value, which collapses a star centred on its lowest node in one step, and by a reseeded hash,
    which shrinks any graph by a constant factor on average. Even a long chain takes O(log n) iterations.
    """
    graph, edge_count = _checkpoint_edges(edges)
    mappings = []
    while edge_count or not mappings:
        mappings.append(store(_find_first_neighbours(graph, len(mappings))))
        relabelled = graph
        for endpoint in ("a", "b"):
            relabelled = join_lookup(
                relabelled,
                mappings[-1].toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
                "inner",
            )
        contracted, edge_count = _checkpoint_edges(
            relabelled.select("merged_a", "merged_b").toDF("a", "b")
        )
        release_checkpoints(graph)
        graph = contracted

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = join_lookup(mapping, labels.toDF("label", "final"), ["label"])
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    labels = store(labels)
    release_checkpoints(graph, *mappings)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup(labels, component_ids, ["label"]).drop("label")


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = (
        edges.where(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    checkpointed, metrics = run_with_metrics(
        store, normalized.distinct(), edges=count("*")
    )
    return checkpointed, metrics["edges"]


def _find_first_neighbours(graph: DataFrame, iteration: int) -> DataFrame:
    """Label each node with its first neighbour in this iteration's ordering, counting the node itself."""
    endpoint = explode(array("a", "b"))
    sort_key = (
        xxhash64("neighbour", lit(iteration)) if iteration % 2 else col("neighbour")
    )
    return (
        graph.withColumn("node", endpoint)
        .withColumn("neighbour", endpoint)
        .groupBy("node")
        .agg(min_by("neighbour", sort_key).alias("label"))
    )
