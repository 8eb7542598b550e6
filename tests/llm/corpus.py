"""Helpers for building small synthetic corpora and verifying results."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import get_physical_plan

# Tokenizer edge cases: null, blank, non-Latin scripts, non-BMP and combining characters, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é İ ß",
    "日本語のテキスト",
    "😀 é   \x00  ",
    "w" * 70_000,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "count",
    "offset",
    "slice",
    "size",
    "digest",
    "word",
    "copies",
    "_other_doc_id",
    "a.b",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def random_words(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words of 2 to 11 characters from the alphabet."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def redistribute_capped_shares(
    sizes: dict, weights: dict, total: float, max_repeats: int
) -> dict:
    """Allocate the total by weight, redistributing the excess until no source exceeds its cap."""
    targets, remaining = {}, {source for source in sizes if weights[source]}
    while remaining:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_repeats * sizes[source])
            for source in capped or remaining
        }
        remaining -= targets.keys()
    return {source: targets.get(source, 0) for source in sizes}


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python execution, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if name in plan
    ]
