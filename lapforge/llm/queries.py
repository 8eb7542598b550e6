"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    map_entries,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lapforge.llm import chat
from lapforge.llm.decontamination import find_contamination
from lapforge.llm.exact_duplicates import find_exact_duplicates
from lapforge.llm.languages import identify_languages, train_language_model
from lapforge.llm.mixing import MixConfig, cycling_weights, plan_mix
from lapforge.llm.near_duplicates import near_duplicate_classes
from lapforge.llm.neighbourhoods import Similarity
from lapforge.llm.quality import QualityModel, score_quality, train_quality_model
from lapforge.llm.repeated_lines import drop_repeated_lines
from lapforge.llm.sharding import assign_shards, shard_for_key
from lapforge.llm.token_counts import Vocabulary
from lapforge.llm.voronoi import VoronoiJoin
from lapforge.operators.joins import join_lookup

MIN_QUALITY = 0.7
SHARDS = 40
MIX_CONFIG = MixConfig(
    cycling_weights([1, 2, 3]), budget=1.0, max_repeats=3, shards=SHARDS
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Per-record overhead in a shard, in addition to the text.
_RECORD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the vocabulary for token counting from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set, which is excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it meets ``MIN_QUALITY``."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(docs, quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose four-word shingles have a Jaccard index of at least 0.85."""
    join = VoronoiJoin(Similarity(shingle_words=4, threshold=0.85))
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), join)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, the fraction of words in that language, and all detected languages."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    language_shares = transform(
        map_entries("languages"),
        lambda entry: concat_ws(":", entry.key, F.round(entry.value, 3)),
    )
    mixture = array_join(language_shares, ",").alias("mixture")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", mixture
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, matching within two edits, and return each document's remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after one more shard is added."""
    text = coalesce("text", lit(""))
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + _RECORD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with the size and target of its source."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    # Force a sort-merge join: these totals have a row per document but compress so well that Spark would broadcast them.
    sampled_words = (
        mix.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken")).hint("merge")
    )
    docs = (
        join_lookup(mix.documents, mix.sources, ["source"])
        .join(sampled_words, "doc_id", "left")
        .fillna({"taken": 0})
    )
    return docs.select("doc_id", "size", "source_size", "target", "taken", "source")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and hash the parsed turns and the text covered by the loss mask.

    Partial SHA-256 digests cannot be combined, so split conversations are reassembled just for this check.
    """
    parsed_turns = chat.parse_turns(col("text"), col("continued_role"))
    lines = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = chat.format_conversations(turns).withColumns(
        {
            "lines": lines,
            "trained": chat.extract_trained_texts(col("text"), col("loss_spans")),
            "formatted_chars": length("text").cast("long"),
        }
    )
    concat_exprs = (
        flatten(sort_array(collect_list(struct("part", name)))[name])
        for name in ("lines", "trained")
    )
    reassembled = (
        parts.where("is_split")
        .groupBy("conv_id")
        .agg(*concat_exprs, F.sum("formatted_chars"))
    )
    unsplit = parts.where(~col("is_split")).select(
        "conv_id", "lines", "trained", "formatted_chars"
    )
    return unsplit.union(reassembled).select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        length(array_join("trained", "")).cast("long").alias("loss_chars"),
        sha2(array_join("trained", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )
