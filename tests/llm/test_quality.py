import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from lapforge.llm import quality, queries
from lapforge.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.comparing import get_physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_conflicting_columns,
    make_documents_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_word_order_texts(count, seed):
    """Generate synthetic texts whose label depends only on the order of two words. Even rows are high quality."""
    rng = random.Random(seed)
    return [
        " ".join(
            [
                *random_words(rng, 4),
                ("dog bites", "bites dog")[i % 2],
                *random_words(rng, 4),
            ]
        )
        for i in range(count)
    ]


def fit(spark, config=TrainingConfig()):
    labels = table(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    return train_quality_model(
        documents(spark, make_word_order_texts(400, seed=1)), labels, config
    )


@pytest.mark.parametrize("bytes_per_learner", [1 << 23, 6000])
def test_learns_bigrams_with_single_or_multiple_learners(
    spark, monkeypatch, bytes_per_learner
):
    monkeypatch.setattr(quality, "_BYTES_PER_LEARNER", bytes_per_learner)
    filtered_df = drop_low_quality(
        documents(spark, make_word_order_texts(100, seed=2)), fit(spark), 0.5
    )
    assert collect_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 100, 2)
    ]


def test_l1_penalty_produces_sparse_deterministic_weights(spark):
    dense = fit(spark, TrainingConfig(l1=0))
    sparse = fit(spark, TrainingConfig(l1=0.5))
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 20
    assert np.array_equal(sparse.weights, fit(spark, TrainingConfig(l1=0.5)).weights)


def test_scores_long_text_without_truncation(spark):
    prefix = "dog bites x " * 100_000
    scores = dict(
        collect_tuples(
            score_quality(
                documents(spark, [prefix, prefix + "bites dog x " * 900_000]),
                fit(spark),
            ),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > 0.5 > scores[1]


def test_scores_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")])
    )
    labels = table(
        spark,
        [(0, 0), (0, 0), (3, 1), (3, 0), (4, 1), (5, None), (6, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        docs.withColumn("score", lit("old")), train_quality_model(docs, labels)
    )
    assert collect_tuples(scored_df.drop("score")) == collect_tuples(docs)
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert all(0 < score < 1 for score in scores.values())
    assert scores[0] == scores[1] < scores[3] == scores[None] < scores[4]


def test_empty_labels_or_documents(spark):
    docs = documents(spark, ["a", None])
    empty_df = documents(spark, [])
    assert collect_tuples(
        score_quality(docs, train_quality_model(docs, table(spark, [], LABELS_SCHEMA))),
        "score",
    ) == [(0.5,), (0.5,)]
    assert score_quality(
        empty_df, train_quality_model(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()


def test_query_has_high_held_out_recall_and_no_shuffle(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = queries.quality_scores(spark, folder)
    held_out_df = scores.where("held_out").join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    recall = dict(
        collect_tuples(
            held_out_df.groupBy("quality").agg(
                avg((col("predicted") == col("quality")).cast("int"))
            )
        )
    )
    assert recall[1] > 0.99
    assert recall[0] > 0.95
    assert "Exchange" not in get_physical_plan(scores)


def test_held_out_labels_do_not_affect_training(spark, corpus, corpus_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    queries.read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    original_weights, retrained_weights = (
        queries.quality_model(corpus, folder).weights
        for folder in (corpus_dir, str(tmp_path))
    )
    assert np.array_equal(original_weights, retrained_weights)
