import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapforge.llm import queries
from lapforge.llm.edit_distance import (
    Probes,
    code_points,
    bigram_signatures,
    within_edit_distance,
)
from lapforge.llm.edit_join import EditJoin, split_skewed_keys
from lapforge.llm.repeated_lines import drop_repeated_lines, find_line_clusters
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    random_words,
    with_conflicting_columns,
    make_documents_df,
)

LETTERS = "abé😀"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for b, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (a != b), up + 1, row[-1] + 1))
    return row[-1]


def allowed_edits(left, right, edits=2, min_chars=30):
    return min(edits, max(len(left), len(right)) * edits // min_chars)


def apply_random_edits(rng, line, edits):
    """Add synthetic typos by randomly inserting, deleting or substituting characters."""
    for _ in range(edits):
        offset = rng.randrange(len(line) + 1)
        line = (
            line[:offset]
            + rng.choice(["", *LETTERS])
            + line[offset + rng.randint(0, 1) :]
        )
    return line


def find_first_occurrences(texts, find_similar_pairs):
    """Map the (doc_id, line_no) position of each non-blank line to the first position in its cluster."""
    lines = {
        (doc_id, line_no): line
        for doc_id, text in sorted(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r\f\v")
    }
    first_positions = {line: position for position, line in reversed(lines.items())}
    roots = brute_force_components(
        first_positions.values(),
        [
            (first_positions[a], first_positions[b])
            for a, b in find_similar_pairs(list(first_positions))
        ],
    )
    return {position: roots[first_positions[line]] for position, line in lines.items()}


@settings(deadline=None)
@given(
    st.lists(st.text(LETTERS, max_size=9), min_size=2, max_size=12),
    st.integers(0, 4) | st.just(31),
)
def test_banded_edit_distance_matches_full_levenshtein(lines, edits):
    left, right = np.array(list(combinations(range(len(lines)), 2))).T
    expected = [levenshtein(lines[a], lines[b]) <= edits for a, b in zip(left, right)]
    assert (
        within_edit_distance(code_points(pa.array(lines)), left, right, edits).tolist()
        == expected
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 31])
def test_skipping_matching_runs_preserves_distance_on_repetitive_lines(edits):
    rng, lines = random.Random(edits), []
    for _ in range(300):
        runs = (
            "".join(rng.choices("ab", k=rng.randint(1, 4))) * rng.randint(1, 20)
            for _ in range(3)
        )
        line = "".join(runs)
        lines += [
            line,
            apply_random_edits(rng, line, rng.randint(edits, 3 * edits + 1)),
        ]
    left = np.arange(0, len(lines), 2)
    expected = [levenshtein(lines[i], lines[i + 1]) <= edits for i in left]
    assert 0 < sum(expected) < len(expected)
    assert (
        within_edit_distance(
            code_points(pa.array(lines)), left, left + 1, edits
        ).tolist()
        == expected
    )


def test_edit_distance_does_not_truncate_long_lines():
    half = "abcde" * 200_000
    lines = code_points(pa.array([half + half, f"x{half}{half}x", f"x{half}x{half}x"]))
    assert within_edit_distance(
        lines, np.array([0, 0, 1]), np.array([1, 2, 2]), 2
    ).tolist() == [True, False, True]


@settings(deadline=None)
@given(
    st.text(LETTERS, min_size=14, max_size=150),
    st.integers(0, 4),
    st.randoms(use_true_random=True),
)
def test_candidate_filters_have_no_false_negatives(line, edits, rng):
    lines = code_points(
        pa.array(sorted([line, apply_random_edits(rng, line, edits)], key=len))
    )
    probes = Probes.for_edits(edits)
    shorter_line_keys, longer_line_keys = probes.keys(lines)
    assert set(shorter_line_keys[probes.is_segment()]) & set(longer_line_keys)
    assert np.bitwise_count(np.bitwise_xor(*bigram_signatures(lines))) <= 4 * edits
    assert within_edit_distance(lines, np.array([0]), np.array([1]), edits).all()


@pytest.mark.parametrize(
    "join", [EditJoin(2, 12), EditJoin(3, 7, tile_bytes=3000), EditJoin(0, 1)]
)
def test_clusters_match_brute_force(spark, join):
    rng = random.Random(join.edits)
    lines = [
        "".join(rng.choices(LETTERS + "cdef ", k=rng.randint(0, 30))) for _ in range(15)
    ]
    for _ in range(200):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randint(0, 5)))
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(70)
    ] + EDGE_CASE_TEXTS

    def find_similar_pairs(distinct_lines):
        pairs = (
            (a, b, allowed_edits(a, b, join.edits, join.min_chars))
            for a, b in combinations(distinct_lines, 2)
        )
        return [
            (a, b)
            for a, b, edits in pairs
            if abs(len(a) - len(b)) <= edits >= levenshtein(a, b)
        ]

    first_occurrences = find_first_occurrences(enumerate(texts), find_similar_pairs)
    cluster_sizes = Counter(first_occurrences.values())
    expected = {
        position: first
        for position, first in first_occurrences.items()
        if cluster_sizes[first] > 1
    }
    assert sorted(
        find_line_clusters(documents(spark, texts), join).collect()
    ) == sorted(expected.items())


def test_splits_skewed_key_for_templated_lines_without_losing_matches(spark):
    rng = random.Random(5)
    join = EditJoin(tile_bytes=30_000)
    template = "This made-up comment was posted by the visitor {} and has not been checked by any of our editors"
    lines = [
        template.format("".join(rng.choices("cdefghijklmnopqrstuvwxyz", k=15)))
        for _ in range(5000)
    ]
    entries = (
        documents(spark, lines)
        .toDF("place", "text")
        .withColumns({"key": lit(0), "is_segment": lit(True)})
    )
    segments = split_skewed_keys(join, entries).where("is_segment")
    assert segments.groupBy("key").count().agg(F.max("count")).first()[0] < 10

    near_duplicates = [apply_random_edits(rng, line, 2) for line in lines[:500]]
    deduplicated_df = drop_repeated_lines(
        documents(spark, lines + near_duplicates), join
    )
    assert collect_tuples(deduplicated_df.where("text = ''"), "doc_id") == list(
        zip(range(5000, 5500))
    )


def test_removes_only_duplicate_lines(spark):
    notice = "All rights reserved by the made-up publisher"
    rows = [
        (1, f"{notice}\n\nmenu\nfirst\n\nmenu\n"),
        (2, f"menus\n{notice}!!\nsecond\n{notice} 2031"),
        (3, notice),
        (3, notice),
        (4, None),
        (5, ""),
        (None, "unnamed"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumnRenamed(
        "count", "removed_lines"
    )
    assert collect_tuples(
        drop_repeated_lines(docs), "doc_id", "text", "removed_lines", "row"
    ) == [
        (1, f"{notice}\n\nmenu\nfirst\n\n", [5], "row"),
        (2, f"menus\nsecond\n{notice} 2031", [1], "row"),
        (3, "", [0], "row"),
        (4, None, [], "row"),
        (5, "", [], "row"),
    ]


def test_edit_threshold_depends_on_longer_line(spark):
    # The lines and their typos are synthetic.
    pairs = [
        ("Yes, see you at ten.", "Yes see you at ten.", True),
        ("a" * 28, "a" * 30, True),
        ("b" * 30, "b" * 29, True),
        ("c" * 29, "c" * 27, False),
        ("d" * 14, "d" * 15, True),
        ("e" * 14, "e" * 13 + "f", False),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(spark, [f"{first}\n{second}" for first, second, _ in pairs])
    )
    expected = [
        (doc_id, [1] if is_duplicate else [])
        for doc_id, (*_, is_duplicate) in enumerate(pairs)
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "removed_lines") == expected


def test_deduplication_does_not_truncate_long_lines(spark):
    line = " ".join(random_words(random.Random(1), 5000))
    docs = documents(spark, [line, f"#{line}#", f"{line}%%%%"])
    assert collect_tuples(drop_repeated_lines(docs), "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
    ]


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = collect_tuples(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )

    def find_similar_pairs(distinct_lines):
        char_counts = {line: Counter(line) for line in distinct_lines}
        pairs = (
            (a, b, allowed_edits(a, b))
            for a, b in combinations(char_counts, 2)
            if abs(len(a) - len(b)) <= 2
        )
        return [
            (a, b)
            for a, b, edits in pairs
            if (char_counts[a] - char_counts[b]).total() <= edits >= levenshtein(a, b)
        ]

    removed_positions = {
        position
        for position, first in find_first_occurrences(texts, find_similar_pairs).items()
        if position != first
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in removed_positions
            ),
        )
        for doc_id, text in texts
    ]
    assert removed_positions
    assert (
        collect_tuples(queries.deduplicated_lines(spark, folder), "doc_id", "text")
        == expected
    )
