import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, lit

from lapforge.llm import neighbourhoods, queries
from lapforge.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from lapforge.llm.neighbourhoods import Similarity, profile_documents
from lapforge.llm.tiles import with_tile
from lapforge.llm.voronoi import VoronoiJoin, join_regions
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    brute_force_components,
    random_words,
    table,
    with_conflicting_columns,
    make_documents_df,
)

MEMBERS_SCHEMA = (
    "region long, doc_id long, oddity double, is_loner boolean, shingles array<long>"
)


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2)
        if 0
        < numerator * max(len(left), len(right))
        <= denominator * min(len(left), len(right))
        and denominator * len(left & right) >= numerator * len(left | right)
    ]


def brute_force_clusters(docs, similarity):
    shingle_sets = {
        doc_id: shingle_set(text, similarity.shingle_words) for doc_id, text in docs
    }
    component_ids = brute_force_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, similarity.threshold)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicates(seed):
    """Generate synthetic texts through successive small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    shared_prefix = random_words(rng, 60)
    texts = [random_words(rng, rng.randint(1, 120)) for _ in range(12)]
    texts += [shared_prefix + random_words(rng, rng.randint(0, 14)) for _ in range(40)]
    for _ in range(260):
        variant = list(rng.choice(texts))
        start = rng.randrange(len(variant) + 1)
        variant[start : start + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2), "aB"
        )
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "join",
    [VoronoiJoin(), VoronoiJoin(Similarity(4, 0.85), pivots=3, task_shingles=1500)],
)
def test_clusters_match_brute_force(spark, join):
    texts = [*make_near_duplicates(1), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = brute_force_clusters(enumerate(texts), join.similarity)
    assert (
        collect_tuples(near_duplicate_classes(documents(spark, texts), join))
        == expected
    )


@pytest.mark.parametrize(
    "threshold, task_shingles, hot",
    [(0.85, 1500, 20), (0.5, 4000, 0), (1, 500_000, 1000)],
)
def test_pairs_match_brute_force_regardless_of_hot_shingle_limit(
    spark, monkeypatch, threshold, task_shingles, hot
):
    monkeypatch.setattr(neighbourhoods, "MAX_HOT_SHINGLES", hot)
    texts = make_near_duplicates(2)
    sets = [shingle_set(text, 3) for text in texts]
    join = VoronoiJoin(Similarity(3, threshold), pivots=4, task_shingles=task_shingles)
    members, edges = find_similar_pairs(documents(spark, texts), join)
    assert collect_tuples(members, "doc_id", "representative") == [
        (i, sets.index(shingles)) for i, shingles in enumerate(sets)
    ]
    assert collect_tuples(edges) == brute_force_similar_pairs(
        {sets.index(shingles): shingles for shingles in sets}, threshold
    )


@pytest.mark.parametrize("task_shingles", [3000, 500_000])
def test_windows_preserve_connectivity_across_cell_boundaries(spark, task_shingles):
    # Each set is similar only to its two neighbours, so any missing edge would split the component.
    rows = [
        (0, i, i * 37 % 101 / 100, False, list(range(4 * i, 4 * i + 50)))
        for i in range(200)
    ]
    members = table(spark, rows, MEMBERS_SCHEMA)
    edges = join_regions(
        VoronoiJoin(Similarity(1, 0.85), task_shingles=task_shingles), members
    )
    assert set(brute_force_components(range(200), collect_tuples(edges)).values()) == {
        0
    }


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark):
    rows = [(0, i, 0.0, False, [-i - 1, *range(60)]) for i in range(3000)]
    members = table(spark, rows, MEMBERS_SCHEMA)
    edges = join_regions(VoronoiJoin(task_shingles=20_000), members)
    assert edges.distinct().count() == 2999


def test_templated_pages_are_compared_only_if_a_mostly_boilerplate_page_exists(spark):
    rng = random.Random(4)
    similarity = Similarity(1, 0.85)
    template = [f"w{i}" for i in range(100)]
    pages = [
        " ".join(template + [f"own{page}-{i}" for i in range(rng.randint(10, 16))])
        for page in range(200)
    ]
    assert neighbourhoods.assign_regions(
        profile_documents(documents(spark, pages), similarity)
    ).isEmpty()

    pages += [" ".join(template + random_words(rng, 5)) for _ in range(8)]
    clusters = near_duplicate_classes(
        documents(spark, pages), VoronoiJoin(similarity, pivots=2, task_shingles=3000)
    )
    assert collect_tuples(clusters) == brute_force_clusters(
        enumerate(pages), similarity
    )


def test_tiles_are_bounded_and_cover_all_pairs_with_a_non_core_row(spark):
    df = spark.range(300).select(
        "id", (col("id") < 10).alias("group"), (col("id") >= 100).alias("is_core")
    )
    tiles = (
        with_tile(df, "group", "id", lit(1), 40, col("is_core"))
        .groupBy("tile")
        .agg(collect_list("id"))
    )
    members = [sorted(ids) for _, ids in tiles.collect()]
    pairs = {pair for ids in members for pair in combinations(ids, 2)}
    assert pairs >= {
        *combinations(range(10), 2),
        *((a, b) for a, b in combinations(range(10, 300), 2) if a < 100),
    }
    assert max(map(len, members)) < 80


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(21)]
    texts = [
        " ".join(words[:17]),
        " ".join(words[:20]),
        " ".join(words[4:]),
        " ".join(words[4:]).upper(),
    ]
    clusters = near_duplicate_classes(
        documents(spark, texts), VoronoiJoin(Similarity(1, 0.85))
    )
    assert collect_tuples(clusters) == [(0, 17, 0), (1, 20, 0), (2, 17, 2), (3, 17, 2)]


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(3)
    head = random_words(rng, 200_000)
    tail = random_words(rng, 200_000)
    texts = [
        " ".join(words)
        for words in (head + tail, head + random_words(rng, 200_000), head[9:] + tail)
    ]
    assert collect_tuples(
        near_duplicate_classes(documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 1), (2, 0)]


def test_drop_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "A  B"),
        (3, "a b"),
        (3, "z"),
        (None, "c"),
        (4, None),
        (6, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).select("text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text", "row") == [
        (-5, "a b", "row"),
        (3, "z", "row"),
        (4, None, "row"),
        (6, None, "row"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus, corpus_dir):
    expected = brute_force_clusters(
        collect_tuples(corpus, "doc_id", "text"), Similarity(4, 0.85)
    )
    assert collect_tuples(queries.similar_documents(spark, corpus_dir)) == expected
