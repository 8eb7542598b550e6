import base64
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from lapforge.llm.token_counts import (
    TokenLedger,
    Vocabulary,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "source string, lang string, text string"


def make_toy_vocabulary(*merged_tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    return Vocabulary(
        "toy.tiktoken",
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        ),
    )


BYTES = make_toy_vocabulary()
PAIRS = make_toy_vocabulary(b"ab")


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def collect_totals(ledger):
    return collect_tuples(
        ledger.totals(), "source", "lang", "n_docs", "n_bytes", "n_tokens"
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    docs = table(
        spark,
        [
            ("web", "en", "abab"),
            ("web", "en", "abab"),
            ("web", None, "abc"),
            (None, "fr", None),
        ],
        DOCUMENTS_SCHEMA,
    )
    ledger.commit(
        1,
        insert_deltas(
            with_conflicting_columns(docs).withColumn("n_tokens", lit(99)), PAIRS
        ),
    )
    assert collect_totals(ledger) == [
        (None, "fr", 1, 0, 0),
        ("web", None, 1, 3, 2),
        ("web", "en", 2, 8, 4),
    ]

    updates = update_deltas(
        docs.where("lang IS NULL"),
        table(spark, [("web", "en", "é")], DOCUMENTS_SCHEMA),
        PAIRS,
    )
    ledger.commit(2, updates, delete_deltas(docs.where("source IS NULL"), PAIRS))
    assert collect_totals(ledger) == [("web", "en", 3, 10, 6)]


def test_totals_are_grouped_by_tokenizer_version(spark, ledger):
    docs = table(spark, [("web", "en", "abab")], DOCUMENTS_SCHEMA)
    ledger.commit("both", insert_deltas(docs, BYTES), insert_deltas(docs, PAIRS))
    assert dict(collect_tuples(ledger.totals(), "tokenizer", "n_tokens")) == {
        BYTES.version: 4,
        PAIRS.version: 2,
    }


def test_batch_commits_exactly_once_after_failure_and_restart(spark, ledger):
    deltas = insert_deltas(table(spark, [("web", "en", "ab")], DOCUMENTS_SCHEMA), BYTES)
    assert ledger.commit("2031/01/01", deltas)
    with pytest.raises(PySparkException):
        ledger.commit(
            "2031/01/02",
            deltas.withColumn("n_docs", raise_error("made-up failure").cast("long")),
        )
    assert collect_totals(ledger) == [("web", "en", 1, 2, 2)]

    restarted = TokenLedger(spark, ledger.folder)
    assert [
        restarted.commit(batch_id, deltas)
        for batch_id in ("2031/01/02", "2031/01/01", "2031/01/02")
    ] == [True, False, False]
    assert collect_totals(ledger) == [("web", "en", 2, 4, 4)]


def test_delete_can_arrive_before_insert(spark, ledger):
    docs = table(spark, [("web", "en", "ab")], DOCUMENTS_SCHEMA)
    ledger.commit(1, delete_deltas(docs, BYTES))
    assert collect_totals(ledger) == [("web", "en", -1, -2, -2)]
    ledger.commit(2, insert_deltas(docs, BYTES))
    assert collect_totals(ledger) == []


def test_commits_empty_batch(spark, ledger):
    assert collect_totals(ledger) == []
    assert ledger.commit(1, insert_deltas(table(spark, [], DOCUMENTS_SCHEMA), BYTES))
    assert not ledger.commit(1)
    assert collect_totals(ledger) == []


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_each_tokenizer_counts_edge_case_texts_without_truncation(
    spark, ledger, file_name
):
    vocabulary = Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], file_name))
    encode = vocabulary.encoder()
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000]
    assert len(encode("Hello world")) == 2
    assert min(len(encode("<|endoftext|>")), len(encode("</s>"))) > 1
    ledger.commit(
        1,
        insert_deltas(
            table(spark, [("web", "en", text) for text in texts], DOCUMENTS_SCHEMA),
            vocabulary,
        ),
    )
    assert collect_tuples(ledger.totals(), "n_docs", "n_tokens") == [
        (len(texts), sum(len(encode(text or "")) for text in texts))
    ]


def test_counts_long_character_runs_without_truncation(spark):
    texts = [
        character * 1_200_000 + suffix for character in " \nw7^" for suffix in ("", "x")
    ]
    deltas = insert_deltas(
        table(spark, [("web", "en", text) for text in texts], DOCUMENTS_SCHEMA), BYTES
    )
    assert collect_tuples(deltas, "n_tokens") == sorted((len(text),) for text in texts)


def test_long_whitespace_tokenization_matches_tokenizers_library():
    files = (
        Path(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{extension}")
        for extension in ("tiktoken", "json")
    )
    tiktoken_encode, tokenizers_encode = (
        Vocabulary.read(file).encoder() for file in files
    )
    for length in (1, 2, 999, 1000, 1001, 1002, 2000, 2001, 1_100_000):
        for text in ("a" + "\n" * length, "a" + "\n" * length + " word"):
            assert tiktoken_encode(text) == tokenizers_encode(text).ids
