import hashlib
import random
import re

import pytest

from lapforge.llm import queries
from lapforge.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_words,
    table,
    with_conflicting_columns,
    make_documents_df,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
# A synthetic 13-word benchmark item.
ITEM_TEXT = " ".join(f"q{i}" for i in range(13))


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, words in sorted(
        (doc_id, tokenize_words(text)) for doc_id, text in docs
    ):
        hits, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hits), sorted(item_ids), bool(hits) and 20 * len(
            hits
        ) >= len(words)


@pytest.mark.parametrize("plans", ["configure", "as_if_huge"])
def test_contamination_matches_brute_force(spark, request, plans):
    request.getfixturevalue(plans)
    rng = random.Random(1)
    vocabulary = ["a", "B", "é", "É", "c7", "日本"]
    items = [
        rng.choices(vocabulary, k=length) for length in (2, 3, 4, 5, 12, 13, 14, 30, 30)
    ] + [["lone"]]
    texts = []
    for _ in range(150):
        excerpts = (
            item[rng.randint(0, 1) : rng.randint(12, 30)]
            for item in rng.choices(items, k=2)
        )
        words = [
            word
            for excerpt in excerpts
            for word in (*rng.choices(vocabulary, k=rng.randint(0, 3)), *excerpt)
        ]
        texts.append(
            "".join(
                word + rng.choice([" ", ", ", "_", "\n"])
                for word in words + random_words(rng, rng.choice([0, 300]))
            )
        )
    item_rows = [
        *enumerate(map(" ".join, items)),
        (7, "lone"),
        (20, " ".join(items[7])),
        (21, None),
        (22, "?!"),
    ]
    result_df = find_contamination(
        documents(spark, texts + EDGE_CASE_TEXTS), table(spark, item_rows, ITEMS_SCHEMA)
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == list(
        brute_force_contamination(enumerate(texts + EDGE_CASE_TEXTS), item_rows)
    )


def test_five_percent_threshold_is_inclusive_and_adjacent_spans_merge(spark):
    texts = [
        "x " * 247 + ITEM_TEXT,
        "x " * 248 + ITEM_TEXT,
        f"{ITEM_TEXT} {ITEM_TEXT} x {ITEM_TEXT}",
        "x " * 1_500_000 + ITEM_TEXT,
    ]
    actual = collect_dicts(
        find_contamination(
            documents(spark, texts), table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA)
        ).orderBy("doc_id")
    )
    assert [(row["n_hit"], row["contaminated"]) for row in actual] == [
        (13, True),
        (13, False),
        (39, True),
        (13, False),
    ]
    assert actual[2]["spans"] == [{"start": 0, "end": 26}, {"start": 27, "end": 40}]


def test_lower_containment_threshold_matches_windows_with_changed_word(spark):
    # A match needs 8 of 11 shingles. Changing a middle word affects three; changing the first or last affects one.
    edits = [[i] for i in range(13)] + [[0, 12], [0, 6]]
    texts = [
        " ".join(
            "x" if i in positions else word for i, word in enumerate(ITEM_TEXT.split())
        )
        for positions in edits
    ]
    result_df = find_contamination(
        documents(spark, texts),
        table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA),
        ContaminationRule(min_containment=0.7),
    )
    assert collect_tuples(result_df.where("NOT contaminated"), "doc_id") == [(14,)]


def test_drop_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (1, ITEM_TEXT),
                (1, ITEM_TEXT),
                (2, "clean"),
                (2, "clean"),
                (3, None),
                (None, "x"),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(table(spark, [(None, ITEM_TEXT)], ITEMS_SCHEMA))
    )
    assert collect_tuples(clean_df) == collect_tuples(
        docs.where("doc_id > 1").distinct()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_tuples(
        find_contamination(
            documents(spark, [ITEM_TEXT]), table(spark, [], ITEMS_SCHEMA)
        ),
        *RESULT_COLUMNS,
    ) == [(0, 13, 0, [], False)]
    assert find_contamination(
        documents(spark, []), table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA)
    ).isEmpty()


def test_query_matches_brute_force(spark, corpus, corpus_dir):
    items = collect_tuples(queries.read_table(spark, corpus_dir, "benchmark"))
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force_contamination(
            collect_tuples(corpus, "doc_id", "text"), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_tuples(queries.benchmark_contamination(spark, corpus_dir)) == expected
    )
