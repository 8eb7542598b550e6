import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from lapforge.llm import languages, queries
from lapforge.llm.arrays import Ragged
from lapforge.llm.languages import (
    estimate_proportions,
    identify_languages,
    train_language_model,
)
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_conflicting_columns,
    make_documents_df,
)

# Three synthetic languages; the first two have overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aouprst", "cc": "абвгдеж"}


def make_multilingual_text(seed, **word_counts):
    rng = random.Random(seed)
    return " ".join(
        word
        for lang, count in word_counts.items()
        for word in random_words(rng, count, ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", make_multilingual_text(0, aa=20_000)),
        ("bb", make_multilingual_text(0, bb=2000)),
        ("cc", make_multilingual_text(0, cc=2000)),
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, "xyz"), ("dd", None), ("ee", "12")],
            "lang string, text string",
        )
    )


def test_proportions_maximise_the_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 500)).astype(np.float32) ** [
        [4],
        [8],
    ]
    proportions, log_likelihood = estimate_proportions(
        Ragged(likelihoods, np.array([500])), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax(), 0], abs=0.005
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_detects_mixed_languages_and_their_proportions(spark, model):
    texts = [
        make_multilingual_text(1, bb=50),
        make_multilingual_text(2, aa=30, bb=70),
        make_multilingual_text(3, aa=50, bb=20, cc=30).upper(),
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["bb", "bb", "aa"]
    for row, expected in zip(
        predictions,
        [{"bb": 1}, {"aa": 0.3, "bb": 0.7}, {"aa": 0.5, "bb": 0.2, "cc": 0.3}],
    ):
        assert row.languages == pytest.approx(expected, abs=0.03)
        assert row.score == max(row.languages.values())


def test_penalty_controls_detection_of_single_foreign_word(spark, model):
    docs = documents(spark, [make_multilingual_text(4, aa=200) + " prost"])
    assert identify_languages(docs, model).first().languages == {"aa": 1.0}
    assert identify_languages(docs, model, penalty=0.1).first().languages.keys() == {
        "aa",
        "bb",
    }


def test_long_text_is_not_truncated(spark, model):
    prediction = identify_languages(
        documents(spark, [make_multilingual_text(5, aa=200_000, bb=300_000)]), model
    ).first()
    assert (prediction.lang_pred, round(prediction.score, 2)) == ("bb", 0.6)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15", "́", "😀"]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, "x"), (None, "x")])
    )
    predictions_df = identify_languages(docs.withColumn("score", lit("old")), model)
    assert model.languages == ["aa", "bb", "cc"]
    assert collect_tuples(predictions_df, *docs.columns) == collect_tuples(docs)
    for text, language, score in collect_tuples(
        predictions_df, "text", "lang_pred", "score"
    ):
        assert (
            (language in ALPHABETS and 0 < score <= 1)
            if any(map(str.isalpha, text or ""))
            else (language, score) == ("und", 0)
        )


def test_handles_empty_model_or_corpus(spark, model):
    empty_model = train_language_model(table(spark, [], "lang string, text string"))
    assert collect_tuples(
        identify_languages(documents(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            table(spark, [("aa", "a"), ("bb", "b")], "lang string, text string")
        )


def test_query_is_accurate_on_held_out_documents(spark, corpus, corpus_dir):
    eval_df = (
        queries.document_languages(spark, corpus_dir)
        .where("held_out AND lang_pred != 'und'")
        .join(corpus, "doc_id")
    )
    assert (
        eval_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.98
    )
