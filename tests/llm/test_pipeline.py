import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

import corpus_pipeline
from lapforge.llm.queries import read_table
from lapforge.operators.lineage import store
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    redistribute_capped_shares,
    table,
    with_conflicting_columns,
)

COPY, NEAR_COPY, LEAK, JUNK, ODD = range(10_000, 10_005)


def write_folder(spark, source_dir, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, source_dir, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, corpus, corpus_dir, tmp_path_factory):
    """Write the corpus with synthetic duplicates, benchmark leaks, low-quality text, edge cases and extra columns."""
    high_quality_df = corpus.join(
        read_table(spark, corpus_dir, "labels").where("quality = 1"), "doc_id"
    )
    text = high_quality_df.where("length(text) > 3000").orderBy("doc_id").first().text
    benchmark_text = " ".join(
        item
        for _, item in collect_tuples(read_table(spark, corpus_dir, "benchmark"))[:4]
    )
    noisy_text = " ".join(
        word + random.Random(word).choice(["###", "$$$", "&&&"])
        for word in text.split()
    )
    injected_rows = [
        (COPY, text),
        (COPY, text),
        (NEAR_COPY, text + " And so."),
        (LEAK, benchmark_text),
        (JUNK, noisy_text),
        (None, text),
    ]
    injected_df = table(
        spark,
        [*injected_rows, *enumerate(EDGE_CASE_TEXTS, ODD)],
        "doc_id long, text string",
    )
    docs = with_conflicting_columns(
        corpus.unionByName(injected_df, allowMissingColumns=True)
    )
    return write_folder(spark, corpus_dir, tmp_path_factory.mktemp("planted"), docs)


@pytest.fixture(scope="module")
def results(spark, planted_dir):
    """Return the input DataFrame followed by the output of each stage."""
    results = [read_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], planted_dir)))
    return results


def test_each_filter_drops_its_target_documents(results):
    input_ids, high_quality_ids, deduplicated_ids, decontaminated_ids = (
        {doc_id for doc_id, in collect_tuples(docs, "doc_id")} for docs in results[:4]
    )
    assert JUNK in input_ids - high_quality_ids
    assert {COPY, NEAR_COPY} <= high_quality_ids - deduplicated_ids
    assert LEAK in deduplicated_ids - decontaminated_ids
    assert len(decontaminated_ids) > 0.6 * len(input_ids)


def test_stages_preserve_schema_and_row_values(results):
    for input_df, output_df in zip(results, results[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(collect_tuples(output_df)) <= set(collect_tuples(input_df))
    assert collect_tuples(results[-1].drop("shard", "slot")) == collect_tuples(
        results[-2]
    )


def test_mixing_applies_source_weights(results):
    word_count = F.sum(regexp_count("text", lit(r"\S+")))
    before, after = (
        dict(collect_tuples(docs.groupBy("source").agg(word_count)))
        for docs in results[3:5]
    )
    weights = {
        source: i % 3 + 1
        for i, source in enumerate([*sorted(before.keys() - {None}), None])
    }
    assert after == pytest.approx(
        redistribute_capped_shares(before, weights, sum(before.values()), 3), rel=0.15
    )
    assert max(Counter(collect_tuples(results[4], "doc_id")).values()) in (2, 3)


def test_run_matches_stage_by_stage_output(spark, planted_dir, results):
    assert collect_tuples(corpus_pipeline.run(spark, planted_dir)) == collect_tuples(
        results[-1]
    )


def test_empty_input(spark, corpus, corpus_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_folder(spark, corpus_dir, tmp_path, corpus.limit(0))
    ).isEmpty()
