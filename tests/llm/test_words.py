import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lapforge.llm.arrays import Ragged, union_components
from lapforge.llm.words import (
    build_byte_class_table,
    slice_batches,
    hash_ngrams,
    split_words,
)
from tests.llm.corpus import lower_ascii, brute_force_components

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\x00😀", max_size=40) | st.text("ab", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
def test_hashes_match_if_and_only_if_ngrams_match(texts, ngram_size):
    words = split_words(pa.array(texts, pa.string()), build_byte_class_table(r"[^ \n]"))
    hashes_per_text = (
        hash_ngrams(words.hashes, ngram_size, whole_if_shorter=True)
        .to_arrow()
        .to_pylist()
    )
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        tokens = re.findall(r"[^ \n]+", lower_ascii(text))
        ngrams = [
            tuple(tokens[i : i + ngram_size])
            for i in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
        ]
        pairs.update(zip(ngrams, hashes, strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({ngram_hash for _, ngram_hash in pairs})
    )


@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6))
def test_tally_returns_value_counts_per_row(rows):
    distinct, counts = Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64()))).tally()
    assert distinct.to_arrow().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_union_components_uses_smallest_node_as_root(edges):
    roots = union_components(np.arange(12), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == brute_force_components(range(12), edges)


def test_slice_batches_does_not_split_texts():
    texts = ["aaaa", None, "b" * 50, "cc", "dd"]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], limit=10)
    ]
    assert batches == [texts[:3], texts[3:]]
