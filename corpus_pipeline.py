"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Every stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapforge.llm.decontamination import drop_contaminated
from lapforge.llm.mixing import mix_documents
from lapforge.llm.near_duplicates import drop_near_duplicates
from lapforge.llm.quality import drop_low_quality
from lapforge.llm.queries import (
    MIN_QUALITY,
    MIX_CONFIG,
    SHARDS,
    quality_model,
    read_table,
)
from lapforge.llm.sharding import assign_shards
from lapforge.operators.lineage import release_checkpoints, checkpoint_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text covered by word 13-grams from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of the word count matches its weight."""
    return mix_documents(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output as Parquet in the shared directory.

    Once a stage's output is written, its intermediate data and the previous stage's checkpoint are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
        release_checkpoints(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
