import hashlib
import random

import pytest
from pyspark.sql.functions import array_repeat, col, explode

from lapforge.llm.exact_duplicates import (
    DuplicateFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import get_physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    lower_ascii,
    with_conflicting_columns,
    make_documents_df,
)


@pytest.mark.parametrize("max_filter_words", [1, 1 << 20])
def test_groups_match_brute_force_regardless_of_filter_saturation(
    spark, max_filter_words
):
    rng = random.Random(1)
    texts = (
        ["".join(rng.choices("aAbBéÉ", k=5)) for _ in range(600)]
        + ["Hot"] * 300
        + EDGE_CASE_TEXTS
    )
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_tuples(
        find_exact_duplicates(documents(spark, texts), max_filter_words)
    ) == sorted(expected)


def test_most_unique_rows_bypass_deduplication(spark):
    digests = spark.range(21_000).select(
        (col("id") % 20_000).cast("string").alias("digest")
    )
    unique_df, candidates_df = DuplicateFilter(digests, words=21_000 // 4).split(
        digests
    )
    assert 2000 <= candidates_df.count() < 2200
    assert unique_df.count() + candidates_df.count() == 21_000
    assert "SortMergeJoin" not in get_physical_plan(unique_df)


def test_unique_rows_do_not_saturate_broadcast_filter(spark):
    digests = spark.range(1_001_000).select(
        (col("id") % 1_000_000).cast("string").alias("digest")
    )
    assert (
        2000 <= DuplicateFilter(digests, words=1000).split(digests)[1].count() < 10_000
    )


def test_counter_overflow_causes_no_false_negatives(spark):
    sizes = spark.range(2, 600).select(
        col("id").cast("string").alias("digest"), col("id").cast("int")
    )
    digests = sizes.select("digest", explode(array_repeat("id", "id"))).repartition(5)
    assert DuplicateFilter(digests, words=1000).split(digests)[0].isEmpty()


def test_counts_duplicate_rows_and_ranks_null_ids_lowest(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "A"), (None, "b")])
    assert collect_tuples(find_exact_duplicates(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]


def test_drop_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (5, "b")]
        )
    )
    assert collect_tuples(drop_exact_duplicates(docs)) == collect_tuples(
        docs.where("doc_id IN (2, 4, 5)").distinct()
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_uses_native_plan(corpus):
    assert_native_plan(drop_exact_duplicates(corpus))
