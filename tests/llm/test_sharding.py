import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from lapforge.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    table,
    with_conflicting_columns,
    make_documents_df,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    assignments = collect_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = sorted(
        [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
        ]
    )
    hashed_df = table(spark, zip(keys), "key long").withColumn(
        "shard", jump_hash(col("key"), shards)
    )
    assert collect_tuples(hashed_df) == [
        (key, reference_jump_hash(key, shards)) for key in keys
    ]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments = collect_tuples(
        spark.range(41_000).select(
            shard_for_key("id", 40).alias("old"), shard_for_key("id", 41).alias("new")
        )
    )
    assert {new for old, new in assignments if new != old} == {40}
    assert all(
        880 < size < 1120 for size in Counter(new for _, new in assignments).values()
    )


def test_slots_do_not_depend_on_partitioning(spark, corpus, configure):
    expected = collect_tuples(assign_shards(corpus, 3), "doc_id", "shard", "slot")
    configure(
        {"spark.sql.shuffle.partitions": 13, "spark.lapforge.maxBroadcastBytes": 0}
    )
    sharded_df = assign_shards(corpus.repartition(5), 3)
    assert collect_tuples(sharded_df, "doc_id", "shard", "slot") == expected
    assert_contiguous_slots(sharded_df)


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, corpus, as_if_huge):
    sharded_df = assign_shards(corpus.withColumn("host", lit("one")), 40, key="host")
    assert_contiguous_slots(sharded_df)
    rows_per_task = Counter(
        collect_tuples(
            sharded_df.select("shard", "slot", spark_partition_id().alias("task")),
            "shard",
            "task",
        )
    )
    assert len({shard for shard, _ in rows_per_task}) == 1
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "a"), (None, None)]
        )
    )
    written_df = write_shards(
        docs.withColumn("slot", lit("old")), f"{tmp_path}/shards", 3
    )
    assert collect_tuples(written_df, *docs.columns) == collect_tuples(docs)
    assert_contiguous_slots(written_df)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(tmp_path).glob("shards/shard=*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards", 40).isEmpty()


def test_plan_has_no_python_udfs(corpus):
    assert_native_plan(assign_shards(corpus, 40))
