"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Training is distributed using iterative parameter mixing (McDonald, Hall and Mann, 2010): each learner
runs FTRL on its own shard of the examples, and the learners' states are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, octet_length, pmod, xxhash64

from lapforge.llm.arrays import Ragged, is_run_start, mix64
from lapforge.llm.words import (
    TokenizedWords,
    build_byte_class_table,
    slice_batches,
    hash_ngrams,
    split_words,
    use_small_batches,
)
from lapforge.operators.joins import materialize_lookup
from lapforge.operators.lineage import run_with_metrics, release_checkpoints, store

# Runs of symbols and newlines count as words, and case is preserved, because these distinguish junk from prose.
_BYTE_CLASSES = build_byte_class_table(r"[0-9A-Za-z\x80-\xFF]", r"[\x21-\x7E]", r"\n")
_SHAPE_CLASSES = build_byte_class_table("[0-9]", "[A-Z]", r"[a-z\x80-\xFF]")
_MARKER_VALUE = 0.5
_BYTES_PER_LEARNER = 1 << 23


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled documents; if there are more, those with the lowest id hashes
    are used. ``alpha`` and ``beta`` set the learning rates, and ``l1`` and ``l2`` the regularisation. Training
    runs ``mixes`` rounds of parameter averaging, with ``passes`` epochs per learner in each round.
    """

    max_examples: int = 20_000
    feature_bits: int = 18
    max_ngram: int = 2
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.03
    l2: float = 0.001
    passes: int = 3
    mixes: int = 2


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature."""

    weights: np.ndarray
    training: TrainingConfig


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``quality`` (0 or 1) from text, joining ``labels`` to ``docs`` on ``doc_id``.

    Labels with a null id or any other value are ignored, and multiple labels for one document are averaged.
    Every row of a labelled document is a training example. With no examples, all scores are 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = materialize_lookup(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    ).rows
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples, metrics = run_with_metrics(
        store,
        labelled_docs.select("text", "label", xxhash64("text", "doc_id").alias("draw")),
        bytes=F.sum(octet_length("text")),
    )
    num_learners = math.ceil((metrics["bytes"] or 1) / _BYTES_PER_LEARNER)
    state = np.zeros((2, 1 << config.feature_bits))
    for _ in range(config.mixes):
        state = (
            state
            + _sum_learner_updates(examples, num_learners, state, config) / num_learners
        )
    release_checkpoints(examples)
    return QualityModel(_solve_ftrl_weights(*state, config), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the row's full text is of good quality.

    Requires no shuffle. Null text is scored as an empty string.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs.where(_score(docs, model) >= min_score)


def hashed_features(
    texts: pa.Array, config: TrainingConfig
) -> tuple[Ragged, np.ndarray]:
    """Return each text's sparse feature vector as distinct feature indices and their values.

    N-grams are built from both words and word shapes; shapes generalise to words not seen in training. Each
    n-gram is weighted by the square root of its relative frequency, which normalises for text length. Marker
    features restore what that discards: a bias term, the log of the length, and the fraction of repeated phrases.
    """
    words = split_words(texts, _BYTE_CLASSES, lower=False)
    bits = config.feature_bits
    phrases = hash_ngrams(words.hashes, 4)
    repeat_ratio = 1 - phrases.tally()[0].counts / np.maximum(phrases.counts, 1)
    marker_bins = np.stack(
        [np.zeros(len(texts)), np.log2(words.hashes.counts + 1), 8 * repeat_ratio]
    ).astype(np.int64)
    keys = [
        (
            np.arange(len(texts)) << bits | 3 * marker_bins + np.arange(3)[:, None]
        ).ravel()
    ]
    values = [np.full(marker_bins.size, _MARKER_VALUE)]

    for sequence, ngram_size in product(
        (words.hashes, _word_shapes(words)), range(1, config.max_ngram + 1)
    ):
        ngrams = hash_ngrams(sequence, ngram_size)
        features, term_freqs = Ragged(
            mix64(ngrams.values) & ((1 << bits) - 1), ngrams.counts
        ).tally()
        keys.append(features.owners() << bits | features.values)
        values.append(
            np.sqrt(
                term_freqs
                / np.repeat(ngrams.counts * config.max_ngram, features.counts)
            )
        )

    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return Ragged(
        unique_keys & ((1 << bits) - 1), np.bincount(unique_keys >> bits)
    ), np.bincount(inverse, np.concatenate(values))


def _word_shapes(words: TokenizedWords) -> Ragged:
    """Encode each word's first and last byte classes, whether it is long, and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    shape_classes = np.frombuffer(_SHAPE_CLASSES, np.uint8)
    is_repeat = ~is_run_start(words.hashes.values) & (words.hashes.places() > 0)
    is_long = words.ends - words.starts > 4
    shapes = (
        16 * shape_classes[data[words.starts]]
        + 4 * shape_classes[data[words.ends - 1]]
        + 2 * is_long
        + is_repeat
    )
    return Ragged(shapes + 1, words.hashes.counts)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    use_small_batches(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    config = model.training

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [
            Ragged(weights.value[features.values] * values, features.counts).sums()
            for features, values in _features_in_slices(
                pa.table({"text": texts}), config
            )
        ]
        return pa.array(_sigmoid(np.concatenate([[], *margins])))

    return score("text")


def _sum_learner_updates(
    examples: DataFrame, num_learners: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train all learners and sum their state updates. At most one row per feature is collected to the driver."""
    initial_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = (
            _run_ftrl_updates(shard.sort_by("draw"), initial_state.value, config)
            - initial_state.value
        )
        updated_features = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {
                "feature": updated_features,
                "z": delta[0, updated_features],
                "n": delta[1, updated_features],
            }
        )

    shards = examples.groupBy(pmod("draw", lit(num_learners)).alias("learner"))
    updates = shards.applyInArrow(train_shard, "feature long, z double, n double")
    features, *sums = map(
        np.asarray, updates.groupBy("feature").sum("z", "n").toArrow().columns
    )
    total = np.zeros_like(state)
    total[:, features] = sums
    return total


def _run_ftrl_updates(
    examples: pa.Table, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Update each feature's adjusted gradient sum ``z`` and squared gradient sum ``n``, one example at a time."""
    vectors = []
    for features, values in _features_in_slices(examples, config):
        split_points = features.starts()[1:]
        vectors += zip(
            np.split(features.values, split_points), np.split(values, split_points)
        )
    z, n = state.copy()
    for (features, values), label in config.passes * list(
        zip(vectors, examples["label"].to_pylist())
    ):
        old_n = n[features]
        weights = _solve_ftrl_weights(z[features], old_n, config)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
        )
    return np.stack([z, n])


def _solve_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss, including regularisation."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _features_in_slices(
    rows: pa.Table, config: TrainingConfig
) -> Iterator[tuple[Ragged, np.ndarray]]:
    return (
        hashed_features(batch["text"], config)
        for batch in slice_batches(rows.to_batches())
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
