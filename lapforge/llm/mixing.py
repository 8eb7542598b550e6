"""Mix sources to target weights with Sainte-Lague apportionment, using only Spark expressions.

The mix is a sequence of shards, each with the same number of equal-sized blocks. Blocks are allocated to sources
by highest quotient, which gives every source an integer quota per shard and keeps any prefix of the shards
close to the targets. Each source's documents are then concatenated in seeded order, repeated per epoch, and
split into its allocated number of blocks. A seeded permutation assigns those blocks to the source's quota slots.

Block size is capped, so a larger corpus produces more blocks. A source whose target is only a few blocks gets
its exact word count, possibly with a partial last block, so every source with a positive target is included.

Sizes are measured in words, split on ASCII whitespace. Null and empty texts have size 0 and are never sampled;
long texts span blocks. A null source is treated like any other. Rows are deduplicated by id and rows with a
null id are dropped, as in :func:`~lapforge.llm.documents.distinct_documents`. A source may be of any size,
but the list of sources, at a few rows each, is sorted in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapforge.llm.documents import distinct_documents
from lapforge.llm.offsets import with_offset
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.operators.lineage import store
from lapforge.session import SHUFFLE_PARTITIONS

# Below this many blocks, rounding to whole blocks could miss a target by over 5% or drop the source entirely.
_SMALL_TARGET_BLOCKS = 10
_SLOT_BATCH_SIZE = 1 << 12

# Builds the weight expression for ``source``, evaluated on a DataFrame with one row per source.
Weights = Callable[[], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded."""

    def build_weight() -> Column:
        cases = (
            when(col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))

    return build_weight


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def build_weight() -> Column:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(lit([float(value) for value in cycle]), source_index % len(cycle))

    return build_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, using each word at most ``max_repeats`` times.

    A source's shortfall is redistributed by weight among sources with spare capacity. Blocks are sized so that a
    shard holds about ``blocks_per_shard``; if that size would exceed ``max_block_words``, it holds more blocks.
    """

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 3
    shards: int = 40
    blocks_per_shard: int = 1024
    seed: int = 0
    max_block_words: int = 64


class MixPlan(NamedTuple):
    """The sampling and shard assignment plan for a mix.

    ``documents`` has doc_id, source and size, and ``sources`` has source, source_size, weight and target.
    ``quotas`` has the number of ``blocks`` per source and shard. ``pieces`` lists the document spans that fill them:
    doc_id, size, epoch, source, shard, block, and the number of ``words`` starting at the zero-based ``first_word``.
    """

    documents: DataFrame
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Assign document spans to blocks and shards. Texts are read once and never shuffled."""
    return _build_plan(distinct_documents(docs), config)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole documents with their original columns, one row per sampled copy.

    A document truncated by its source's last block is included if at least half of it is sampled.
    """
    docs = distinct_documents(docs)
    sampled_words = (
        _build_plan(docs, config)
        .pieces.groupBy("doc_id", "size")
        .agg(F.sum("words").alias("taken"))
    )
    copy_counts = materialize_lookup(
        sampled_words.select(
            "doc_id", F.round(col("taken") / col("size")).cast("int").alias("copies")
        )
    ).rows
    sampled_docs = docs.select("doc_id", struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    return sampled_docs.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to rows of source, source_size and weight.

    Sources reach their cap in ascending order of size per weight. Assuming that only a prefix of them is capped
    gives a lower bound on the words per unit weight for the rest, and the correct prefix gives the highest bound.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, max_repeats * col("source_size")).otherwise(0)
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    bound = try_divide(
        budget * F.sum("source_size").over(global_window) - capped_words,
        uncapped_weight,
    )
    target = least(cap, weight * F.max("bound").over(global_window))
    return sources.withColumn("bound", bound).withColumn("target", target).drop("bound")


def apportion(sources: DataFrame, num_blocks: int, num_shards: int) -> DataFrame:
    """Allocate ``blocks`` per source and ``shard`` by target, with the total from preceding shards as ``earlier``.

    A source's next block has the quotient ``target / (2 * allocated blocks + 1)``, with ties broken by source
    name, nulls last. The highest quotients fill shard 0, the next fill shard 1, and so on. The total rounding
    error is at most half a block per source, so only the few quotients within that margin are enumerated
    and ranked, regardless of the number of blocks.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    share = col("share")
    margin = col("doubt")
    cumulative_blocks = col("house")
    bounded = (
        sources.where(col("target") > 0)
        .withColumn("share", col("target") / F.sum("target").over(global_window))
        .withColumn("doubt", count("*").over(global_window) / 2)
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
        .withColumn(
            "house", _div((col("shard") + 1).cast("long") * num_blocks, num_shards)
        )
        .withColumn(
            "sure", greatest(floor(share * (cumulative_blocks - margin)) - 1, lit(0))
        )
        .withColumn("open", cumulative_blocks - F.sum("sure").over(shard_window))
    )
    candidate_blocks = explode(
        sequence(col("sure"), ceil(share * (cumulative_blocks + margin)))
    )
    quotient_window = shard_window.orderBy(
        (col("target") / (2 * col("seat") + 1)).desc(), asc_nulls_last("source")
    )
    cumulative_quotas = (
        bounded.withColumn("seat", candidate_blocks)
        .withColumn("is_won", row_number().over(quotient_window) <= col("open"))
        .groupBy("shard", "source")
        .agg((F.min("sure") + count_if("is_won")).alias("so_far"))
    )
    previous_total = lag("so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_quotas.select(
        "source",
        "shard",
        (col("so_far") - previous_total).alias("blocks"),
        previous_total.alias("earlier"),
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> MixPlan:
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    documents = store(docs.select("doc_id", "source", word_count.alias("size")))
    weighted_sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", config.weights())
    )
    sources, _, metrics = materialize_lookup(
        compute_capped_targets(weighted_sources, config.budget, config.max_repeats),
        words=F.sum("target"),
    )

    total_words = round(metrics["words"] or 0)
    block_words = max(
        min(
            math.ceil(total_words / (config.shards * config.blocks_per_shard)),
            config.max_block_words,
        ),
        1,
    )
    adjusted_targets, _, adjusted_metrics = materialize_lookup(
        _round_up_small_targets(sources, block_words), words=F.sum("target")
    )
    quotas = store(
        apportion(
            adjusted_targets,
            round((adjusted_metrics["words"] or 0) / block_words),
            config.shards,
        )
    )
    spans = _split_into_blocks(documents, adjusted_targets, quotas, block_words, config)
    # Force a sort-merge join: Spark estimates exploded rows from their small input and would broadcast every block.
    shard_assignments = _assign_blocks_to_shards(quotas, config.seed).hint("merge")
    pieces = join_lookup(spans, shard_assignments, ["source", "block"], "inner")
    return MixPlan(documents, sources, quotas, pieces, block_words)


def _round_up_small_targets(sources: DataFrame, block_words: int) -> DataFrame:
    """Round each small ``target`` up to whole blocks, keeping the original word count as ``exact_words``.

    Such a source is allocated exactly those blocks: a divisor that gave it one more or one fewer would round all
    other sources in the same direction, and the block total would not match.
    """
    target = col("target")
    exact_words = when(
        (target > 0) & (target < _SMALL_TARGET_BLOCKS * block_words),
        greatest(F.round(target), lit(1)),
    )
    rounded_target = ceil(exact_words / block_words) * block_words
    return sources.withColumns(
        {
            "exact_words": exact_words.cast("long"),
            "target": coalesce(rounded_target, target),
        }
    )


def _split_into_blocks(
    documents: DataFrame,
    targets: DataFrame,
    quotas: DataFrame,
    block_words: int,
    config: MixConfig,
) -> DataFrame:
    """Return the overlap of each document, per epoch, with each block allocated to its source."""
    capacity = quotas.groupBy("source").agg(
        (F.sum("blocks") * block_words).alias("room")
    )
    allocated_words = least("room", "exact_words").alias("won")
    limits = materialize_lookup(
        join_lookup(capacity, targets, ["source"]).select(
            "source", "source_size", allocated_words
        )
    ).rows
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), col("doc_id")]
    doc_offsets = with_offset(
        documents.where(col("size") > 0), "source", sort_keys, col("size")
    )

    start = col("epoch") * col("source_size") + col("offset")
    end = least(start + col("size"), col("won"))
    span_start = greatest(start, col("block") * block_words)
    span_words = least(end, (col("block") + 1) * block_words) - span_start
    return (
        join_lookup(doc_offsets, limits, ["source"], "inner")
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_repeats - 1))))
        .where(start < col("won"))
        .withColumn(
            "block",
            explode(sequence(_div(start, block_words), _div(end - 1, block_words))),
        )
        .select(
            "doc_id",
            "size",
            "epoch",
            "source",
            "block",
            (span_start - start).alias("first_word"),
            span_words.alias("words"),
        )
    )


def _assign_blocks_to_shards(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign each block to a shard by matching a source's blocks to its quota slots in seeded order.

    Quotas grow with the corpus, so slots are generated in bounded batches distributed across tasks.
    """
    first_slot = col("first")
    last_slot = col("earlier") + col("blocks") - 1
    # Fix the partition count, because AQE would coalesce the few rows that later explode into all the slots.
    num_partitions = int(quotas.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    slots = (
        quotas.where(col("blocks") > 0)
        .withColumn(
            "first", explode(sequence(col("earlier"), last_slot, lit(_SLOT_BATCH_SIZE)))
        )
        .repartition(num_partitions, "source", "first")
        .withColumn(
            "place",
            explode(
                sequence(
                    first_slot, least(first_slot + _SLOT_BATCH_SIZE - 1, last_slot)
                )
            ),
        )
        .select("source", "shard", "place")
    )
    sort_keys = [xxhash64(lit(seed), "source", "place"), col("place")]
    return with_offset(slots, "source", sort_keys, lit(1)).select(
        "source", "shard", col("offset").alias("block")
    )


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
