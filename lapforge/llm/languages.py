"""Language identification with a mixture model, based on Lui, Lau and Baldwin (2014).

Each word of a document is modelled as drawn from one of several languages, with a likelihood computed from
its byte n-grams. Expectation-maximisation (EM) estimates each document's language proportions. Languages are
then selected in descending order of proportion while they improve the likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    get,
    lit,
    map_entries,
)

from lapforge.llm.arrays import Ragged, mix64
from lapforge.llm.words import (
    SLICE_BYTES,
    Batches,
    slice_batches,
    hash_ngrams,
    use_small_batches,
)
from lapforge.operators.lineage import release_checkpoints, store

UNDETERMINED = "und"
# Together with the feature count, this limits the size of the collected and broadcast model: 512 KiB per language.
MAX_LANGUAGES = 256

_FEATURES = 1 << 17
_NGRAM_BYTES = (2, 3, 4)
_SMOOTHING = 0.01
_MAX_STEPS = 100
# EM has converged for a document when none of its proportions changes by more than this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages and the log probability of each hashed n-gram per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. Rows missing either value are ignored."""
    use_small_batches(docs.sparkSession)
    labelled = docs.where(col("lang").isNotNull()).select("lang", "text")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, feature long, times double"
    )
    totals = store(
        partial_counts.groupBy("lang", "feature").agg(F.sum("times").alias("times"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    table = totals.toArrow()
    release_checkpoints(totals)

    counts = np.zeros((len(languages), _FEATURES), np.float32)
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[np.asarray(lang_indices), np.asarray(table["feature"])] = np.asarray(
        table["times"]
    )
    # Smooth with a uniform distribution so an unseen n-gram costs the same in every language, regardless of training size.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _FEATURES)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add or replace language prediction columns based on each row's full text, without a shuffle.

    ``languages`` maps the selected languages to their proportions of the words, ``lang_pred`` is the top
    language (ties broken by name) and ``score`` is its proportion. Each additional language must improve the
    log likelihood by ``penalty * log(1 + word count)``. Null texts and texts without letters get ``und``
    with score 0, as does every text if the model has no languages.
    """
    use_small_batches(docs.sparkSession)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    slice_bytes = 4 * SLICE_BYTES // max(len(languages), 4)

    @arrow_udf("map<string, double>")
    def infer_mixture(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        proportions = np.hstack(
            [
                select_languages(
                    _compute_word_likelihoods(batch["text"], broadcast_log_probs.value),
                    penalty,
                )
                for batch in batches
            ]
        )
        rows, lang_indices = np.nonzero(proportions.T)
        lang_indices = lang_indices[
            np.lexsort((-proportions[lang_indices, rows], rows))
        ]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.MapArray.from_arrays(
            offsets,
            pa.array(languages).take(lang_indices),
            proportions[lang_indices, rows],
        )

    mixture = (
        infer_mixture("text") if languages else create_map().cast("map<string, double>")
    )
    top_language = get(map_entries("languages"), 0)
    return docs.withColumn("languages", mixture).withColumns(
        {
            "lang_pred": coalesce(top_language.key, lit(UNDETERMINED)),
            "score": coalesce(top_language.value, lit(0.0)),
        }
    )


def select_languages(likelihoods: Ragged, penalty: float) -> np.ndarray:
    """Return (language, document) proportions from (language, word) likelihoods. Unselected languages get 0."""
    num_languages = len(likelihoods.values)
    num_docs = len(likelihoods.counts)
    language_cost = penalty * np.log1p(likelihoods.counts)
    full_mixture, upper_bound = estimate_proportions(
        likelihoods, np.ones((num_languages, num_docs))
    )
    rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)

    best_proportions = np.zeros_like(full_mixture)
    best_score = np.where(likelihoods.counts > 0, -np.inf, np.inf)
    for k in range(1, num_languages + 1):
        # The full mixture bounds the likelihood of every subset, which prunes larger subsets for most documents.
        rows = np.flatnonzero(upper_bound - k * language_cost > best_score)
        if not len(rows):
            break
        proportions, score = estimate_proportions(
            _take_documents(likelihoods, rows), (full_mixture * (rank < k))[:, rows]
        )
        score -= k * language_cost[rows]
        is_better = score > best_score[rows]
        best_proportions[:, rows[is_better]], best_score[rows[is_better]] = (
            proportions[:, is_better],
            score[is_better],
        )
    return best_proportions


def estimate_proportions(
    likelihoods: Ragged, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages with ``start`` above 0 and return each document's proportions and log likelihood."""

    def compute_joint(word_likelihoods: Ragged, priors: np.ndarray) -> np.ndarray:
        return word_likelihoods.values * np.repeat(
            priors.astype(np.float32), word_likelihoods.counts, axis=1
        )

    proportions = start / start.sum(axis=0)
    active_docs = np.flatnonzero(
        (likelihoods.counts > 0) & (np.count_nonzero(proportions, axis=0) > 1)
    )
    for _ in range(_MAX_STEPS):
        if not len(active_docs):
            break
        active_likelihoods = _take_documents(likelihoods, active_docs)
        previous = proportions[:, active_docs]
        responsibilities = compute_joint(active_likelihoods, previous)
        responsibilities /= responsibilities.sum(axis=0)
        expected_counts = Ragged(responsibilities, active_likelihoods.counts).sums()
        proportions[:, active_docs] = expected_counts / expected_counts.sum(axis=0)
        active_docs = active_docs[
            np.abs(proportions[:, active_docs] - previous).max(axis=0) > _TOLERANCE
        ]
    return (
        proportions,
        Ragged(
            np.log(compute_joint(likelihoods, proportions).sum(axis=0)),
            likelihoods.counts,
        ).sums(),
    )


def _take_documents(likelihoods: Ragged, rows: np.ndarray) -> Ragged:
    return (
        likelihoods if len(rows) == len(likelihoods.counts) else likelihoods.take(rows)
    )


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per language over a whole partition before the shuffle."""
    counts = defaultdict(lambda: np.zeros(_FEATURES))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                word_ids, vocab = _words(chunk["text"])
                word_counts = np.bincount(word_ids.values, minlength=len(vocab.counts))
                for ngrams in _hash_ngram_features(vocab):
                    counts[language.as_py()] += np.bincount(
                        ngrams.values, np.repeat(word_counts, ngrams.counts), _FEATURES
                    )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "times": feature_counts[features],
            }
        )


def _compute_word_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> Ragged:
    """Return (language, word) likelihoods relative to each word's most likely language, grouped by text."""
    word_ids, vocab = _words(texts)
    log_likelihoods = np.zeros((len(log_probabilities), len(vocab.counts)), np.float32)
    for ngrams, (lang_index, feature_log_probs) in product(
        _hash_ngram_features(vocab), enumerate(log_probabilities)
    ):
        log_likelihoods[lang_index] += Ragged(
            feature_log_probs[ngrams.values], ngrams.counts
        ).sums(np.float32)
    # Each byte appears in several overlapping n-grams, so scale down to avoid overcounting the evidence.
    log_likelihoods = (log_likelihoods - log_likelihoods.max(axis=0)) / sum(
        _NGRAM_BYTES
    )
    return Ragged(
        np.exp(np.maximum(log_likelihoods, -30)).take(word_ids.values, axis=1),
        word_ids.counts,
    )


def _words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the ids of each text's words that contain a letter, and the vocabulary as lowercase, space-padded bytes."""
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = pc.dictionary_encode(tokens.flatten())
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
    )
    has_letter = np.asarray(pc.match_substring_regex(letters, r"\pL"))
    padded = (
        pc.binary_join_element_wise(" ", letters, " ", "").cast(pa.binary()).to_pylist()
    )
    word_ids = Ragged(
        np.asarray(encoded.indices), np.asarray(tokens.value_lengths(), np.int64)
    )
    vocab = Ragged(
        np.frombuffer(b"".join(padded), np.uint8),
        np.asarray(pc.binary_length(letters), np.int64) + 2,
    )
    return word_ids.where(has_letter[word_ids.values]), vocab


def _hash_ngram_features(vocab: Ragged) -> Iterator[Ragged]:
    for width in _NGRAM_BYTES:
        ngrams = hash_ngrams(vocab, width)
        yield Ragged(mix64(ngrams.values) & (_FEATURES - 1), ngrams.counts)
