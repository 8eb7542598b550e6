import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lapforge.llm import queries
from lapforge.llm.mixing import (
    MixConfig,
    apportion,
    compute_capped_targets,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.comparing import get_physical_plan, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    redistribute_capped_shares,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def make_sized_documents(spark, **sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )


@pytest.mark.parametrize("blocks, shards", [(7, 1), (3, 5), (1000, 7)])
def test_quotas_match_sequential_block_allocation(spark, blocks, shards):
    rng = random.Random(blocks)
    targets = {
        f"s{i:02}": float(rng.choice([1, 3, 5, 100, rng.randint(1, 999)]))
        for i in range(25)
    }
    allocated, expected = Counter(), Counter()
    for shard in range(shards):
        while allocated.total() < blocks * (shard + 1) // shards:
            next_source = max(
                targets,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[next_source, shard] += 1
    quotas = apportion(
        table(spark, targets.items(), "source string, target double"), blocks, shards
    )
    assert (
        Counter({(row.source, row.shard): row.blocks for row in quotas.collect()})
        == expected
    )


@pytest.mark.parametrize("budget", [0.3, 1, 2.5, 4])
def test_capped_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(1)
    sizes = {f"s{i}": rng.choice([0, 10, 10, rng.randint(1, 3000)]) for i in range(30)}
    weights = {source: float(rng.randint(0, 3)) for source in sizes}
    sources = table(
        spark,
        zip(sizes, sizes.values(), weights.values()),
        "source string, source_size long, weight double",
    )
    targets = dict(
        collect_tuples(compute_capped_targets(sources, budget, 3), "source", "target")
    )
    assert targets == pytest.approx(
        redistribute_capped_shares(sizes, weights, budget * sum(sizes.values()), 3)
    )


def test_pieces_fill_equal_sized_blocks_according_to_quotas(spark, as_if_huge):
    docs = make_sized_documents(
        spark, hot=[7] * 100 + [200], small=[13, 27, 10], other=[25, 25]
    )
    mix = plan_mix(
        docs,
        MixConfig(
            named_weights({"hot": 7, "small": 2, "other": 1}),
            shards=4,
            blocks_per_shard=25,
        ),
    )
    assert mix.block_words == 10
    assert collect_tuples(mix.sources, "source", "target") == [
        ("hot", 743.75),
        ("other", 106.25),
        ("small", 150),
    ]
    blocks = mix.pieces.groupBy("source", "shard", "block").agg(
        F.sum("words").alias("words")
    )
    assert collect_tuples(blocks.groupBy("source", "words").count()) == [
        ("hot", 10, 74),
        ("other", 10, 11),
        ("small", 10, 15),
    ]
    assert collect_tuples(blocks.groupBy("source", "shard").count()) == collect_tuples(
        mix.quotas, "source", "shard", "blocks"
    )
    assert collect_tuples(blocks.groupBy("shard").count()) == [
        (shard, 25) for shard in range(4)
    ]

    pieces = collect_dicts(mix.pieces)
    sample_counts = Counter(
        (piece["doc_id"], piece["epoch"], piece["first_word"] + i)
        for piece in pieces
        for i in range(piece["words"])
    )
    assert set(sample_counts.values()) == {1}
    assert all(
        0 <= piece["first_word"] <= piece["size"] - piece["words"] for piece in pieces
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = make_sized_documents(spark, a=[5] * 200, unnamed=[5] * 200)
    config = MixConfig(named_weights({"a": 1}), budget=0.25)
    sampled = collect_tuples(mix_documents(docs, config))
    assert Counter(source for _, source, _ in set(sampled)) == {"a": 100}
    assert collect_tuples(mix_documents(docs, replace(config, seed=1))) != sampled
    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_tuples(mix_documents(docs.repartition(5), config)) == sampled


def test_preserves_columns_for_edge_cases_and_orders_null_source_last(spark):
    rows = [
        (1, "é", "a b"),
        (1, "é", "a b"),
        (2, "Z", "c " * 8),
        (3, None, "d\te"),
        (None, "x", "f"),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*rows, *((i, "Z", text) for i, text in enumerate(EDGE_CASE_TEXTS[:3], 4))],
            DOCUMENTS_SCHEMA,
        )
    )
    config = MixConfig(cycling_weights([1, 2, 3]))
    assert collect_tuples(plan_mix(docs, config).sources) == [
        (None, 2, 3, 6),
        ("Z", 8, 1, 2),
        ("é", 2, 2, 4),
    ]
    mixed_df = mix_documents(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_tuples(mixed_df, "doc_id", "copies")
        == [(1, "copies")] * 2 + [(3, "copies")] * 3
    )


def test_long_document_is_partially_sampled(spark):
    mix = plan_mix(
        make_sized_documents(spark, a=[900_000], b=[100_000]),
        MixConfig(cycling_weights([1])),
    )
    assert collect_tuples(mix.pieces.groupBy("doc_id").sum("words")) == [
        (0, 700_000),
        (1, 300_000),
    ]


def test_small_sources_meet_targets_under_extreme_skew(spark):
    docs = make_sized_documents(
        spark, huge=[100_000] * 40, word=[1], tiny=[5, 7], small=[20, 29]
    )
    config = MixConfig(cycling_weights([1]))
    word_counts = dict(
        collect_tuples(plan_mix(docs, config).pieces.groupBy("source").sum("words"))
    )
    assert word_counts == {
        "huge": pytest.approx(3_999_876, abs=32),
        "word": 3,
        "tiny": 36,
        "small": 147,
    }
    copies = (
        mix_documents(docs, config).where("source != 'huge'").groupBy("doc_id").count()
    )
    assert collect_tuples(copies) == [(doc_id, 3) for doc_id in range(40, 45)]


def test_large_corpus_increases_block_count_not_block_size(spark):
    docs = make_sized_documents(spark, a=[64_000] * 10)
    mix = plan_mix(docs, MixConfig(cycling_weights([1]), shards=2, blocks_per_shard=4))
    assert mix.block_words == 64
    blocks = mix.pieces.groupBy("shard", "block").agg(F.sum("words").alias("words"))
    assert collect_tuples(blocks.groupBy("shard", "words").count()) == [
        (0, 64, 5000),
        (1, 64, 5000),
    ]


def test_many_small_targets_are_met_exactly(spark):
    targets = {f"s{i}": 1 + 7 * i for i in range(120)}
    docs = make_sized_documents(
        spark, **{source: [target] for source, target in targets.items()}
    )
    mix = plan_mix(
        docs, MixConfig(named_weights(targets), shards=3, blocks_per_shard=4)
    )
    actual = dict(collect_tuples(mix.pieces.groupBy("source").sum("words")))
    assert actual == {
        name: words if words < 640 else pytest.approx(words, abs=64)
        for name, words in targets.items()
    }


def test_handles_empty_corpus_or_text(spark):
    assert mix_documents(make_sized_documents(spark), queries.MIX_CONFIG).isEmpty()
    assert mix_documents(
        make_sized_documents(spark, a=[0]), queries.MIX_CONFIG
    ).isEmpty()


def test_query_meets_all_targets_with_native_plan(spark, corpus_dir):
    mix = queries.source_mix(spark, corpus_dir)
    assert_native_plan(mix)
    assert mix.where("taken > 3 * size").isEmpty()
    sources = collect_tuples(
        mix.groupBy("source", "source_size", "target").agg(
            F.sum("size"), F.sum("taken")
        )
    )
    sizes = {source: size for source, _, _, size, _ in sources}
    targets = redistribute_capped_shares(
        sizes,
        {source: i % 3 + 1 for i, source in enumerate(sizes)},
        sum(sizes.values()),
        3,
    )
    for source, source_size, target, size, sampled_words in sources:
        assert (source_size, target) == (size, pytest.approx(targets[source]))
        assert sampled_words == pytest.approx(target, rel=0.002)


def test_mix_blocks_are_not_broadcast(spark):
    pieces = plan_mix(
        make_sized_documents(spark, a=[500] * 4), queries.MIX_CONFIG
    ).pieces
    assert sum(piece.words for piece in pieces.collect()) == 2000
    assert set(
        re.findall(r"(\w+Join) .*\bblock#", get_physical_plan(pieces, "simple"))
    ) == {"SortMergeJoin"}


def test_sampled_word_counts_per_document_are_not_broadcast(spark, tmp_path):
    make_sized_documents(spark, a=[500] * 4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mix = queries.source_mix(spark, str(tmp_path))
    assert [row.taken for row in mix.collect()] == [500] * 4
    assert set(
        re.findall(r"(\w+Join) .*\b(?:doc_id|block)#", get_physical_plan(mix, "simple"))
    ) == {"SortMergeJoin"}
