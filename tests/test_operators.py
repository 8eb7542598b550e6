"""Tests comparing the operators with brute-force results on small datasets with nulls, ties and one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from lapforge.operators import increments
from lapforge.operators.components import connected_components
from lapforge.operators.groups import MAX_GROUP_ROWS
from lapforge.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    excluding,
    matching,
    materialize_lookup,
)
from lapforge.operators.lineage import (
    CHECKPOINT_DIR,
    materialize,
    get_shared_dir,
    store,
)
from lapforge.operators.medians import aggregate_with_medians
from lapforge.operators.ordered import (
    max_aggregate,
    min_aggregate,
    sum_aggregate,
    with_preceding_aggregates,
    with_rank,
    with_row_number,
)
from lapforge.operators.pairs import generate_pairs_within_groups
from lapforge.operators.solver import minimise
from lapforge.schemas import LAP_KEY, RACE_KEY, get_staged_schema
from tests.comparing import (
    assert_results_equal,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.rows import make_df

GROUPED_SCHEMA = {"id": "int", "key": "string", "value": "int"}
LAP_KEY_COLUMNS = get_staged_schema(*LAP_KEY)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 40 + ["even"] * 20 + list("aabbbc")
    return [
        (row_id, key, rng.choice([None, *range(-5, 25)]))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(params=["ordinary", "oversized"])
def either_plan(request):
    if request.param == "oversized":
        request.getfixturevalue("as_if_huge")


def test_running_aggregates_cover_exactly_the_preceding_rows(skewed, either_plan):
    value_col = col("value")
    aggregates = {
        "total": sum_aggregate(value_col),
        "low": min_aggregate(value_col),
        "high": max_aggregate(value_col),
    }
    result_df = with_preceding_aggregates(
        make_df(GROUPED_SCHEMA, skewed), ["key"], [desc("id")], **aggregates
    )
    expected = []
    for row_id, key, _ in skewed:
        preceding = [
            value
            for other_id, other_key, value in skewed
            if other_key == key and other_id > row_id and value is not None
        ]
        expected.append(
            (
                row_id,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    assert collect_tuples(result_df, "id", "total", "low", "high") == expected


def test_duplicate_rows_get_consecutive_row_numbers(skewed, either_plan):
    numbered_df = with_row_number(
        make_df(GROUPED_SCHEMA, skewed).drop("id"), ["key"], ["value"], "nth"
    )
    expected = Counter()
    for key in {key for _, key, _ in skewed}:
        values = [value for _, row_key, value in skewed if row_key == key]
        values.sort(key=lambda value: (value is not None, value or 0))
        expected.update(
            (key, value, row_number) for row_number, value in enumerate(values, start=1)
        )
    assert Counter(collect_tuples(numbered_df)) == expected


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_a_rank(skewed, either_plan, descending):
    rows = [row for row in skewed if row[2] is not None]
    sign = -1 if descending else 1
    expected = [
        (
            row_id,
            1
            + sum(
                other_key == key and sign * other_value < sign * value
                for _, other_key, other_value in rows
            ),
        )
        for row_id, key, value in rows
    ]
    assert (
        collect_tuples(
            with_rank(
                make_df(GROUPED_SCHEMA, rows), ["key"], "value", "rank", descending
            ),
            "id",
            "rank",
        )
        == expected
    )


def test_oversized_group_of_duplicates_is_spread_across_partitions(configure):
    configure({MAX_GROUP_ROWS: 100})
    duplicates_df = make_df(GROUPED_SCHEMA, [(0, "hot", 1)] * 1000)
    partition_sizes = Counter(
        collect_tuples(
            with_row_number(duplicates_df, ["key"], ["value"], "nth").select(
                spark_partition_id()
            )
        )
    )
    assert max(partition_sizes.values()) < 200


def test_medians_are_exact(skewed, either_plan):
    rows = [*skewed, *((-1, "unknown", None) for _ in range(20))]
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        values_by_key[key] += [] if value is None else [value]
    result_df = aggregate_with_medians(
        make_df(GROUPED_SCHEMA, rows),
        ["key"],
        count("value").alias("known"),
        middle="value",
    )
    assert {
        row["key"]: (row["known"], row["middle"]) for row in collect_dicts(result_df)
    } == {
        key: (len(values), statistics.median(values) if values else None)
        for key, values in values_by_key.items()
    }


def test_generates_each_pair_within_group_once(skewed):
    pairs_df = generate_pairs_within_groups(
        make_df(GROUPED_SCHEMA, [row for row in skewed if row[1]]), ["key"], "id"
    )
    expected = [
        (a[0], b[0]) for a, b in combinations(skewed, 2) if a[1] and a[1] == b[1]
    ]
    assert (
        collect_tuples(pairs_df.select("a.id", "b.id").toDF("first", "second"))
        == expected
    )


def test_joins_are_null_safe():
    df = make_df(GROUPED_SCHEMA, [(1, "a", 0), (2, None, 0), (3, "b", 0)])
    lookup_df = make_df(
        {"key": "string", "label": "string"}, [("a", "first"), (None, "none")]
    )
    assert collect_tuples(join_lookup(df, lookup_df, ["key"]), "id", "label") == [
        (1, "first"),
        (2, "none"),
        (3, None),
    ]
    assert collect_tuples(matching(df, lookup_df.select("key")), "id") == [(1,), (2,)]
    assert collect_tuples(excluding(df, lookup_df.select("key")), "id") == [(3,)]


def test_materialized_lookup_is_broadcast_only_below_size_threshold(configure):
    configure({MAX_BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = make_df(GROUPED_SCHEMA, [(1, "a", 0)])
    small_lookup, large_lookup = (
        materialize_lookup(make_df({"key": "string"}, [("a" * length,)]))
        for length in (1, 2000)
    )
    assert (small_lookup.size, large_lookup.size) == (1, 1)
    assert "Broadcast" in get_physical_plan(matching(df, small_lookup.rows))
    assert "Broadcast" not in get_physical_plan(matching(df, large_lookup.rows))


@pytest.mark.parametrize("named_races", [0, 500])
def test_filter_new_rows_matches_sql_not_in(spark, monkeypatch, named_races):
    """Each race has a different set of up to two existing keys and receives every possible key twice."""
    monkeypatch.setattr(increments, "MAX_NAMED_RACES", named_races)
    all_keys = list(product(["A", "B", None], [1, 2, None]))
    key_sets = [(), *combinations(all_keys, 1), *combinations(all_keys, 2)]
    existing_df = make_df(
        LAP_KEY_COLUMNS,
        [(2025, race, *key) for race, keys in enumerate(key_sets) for key in keys],
    )
    incoming_df = make_df(
        LAP_KEY_COLUMNS,
        [(2025, race, *key) for race in range(len(key_sets)) for key in all_keys * 2],
    )
    expected_df = spark.sql(
        f"SELECT * FROM {{arrived}} WHERE ({', '.join(LAP_KEY)}) NOT IN (SELECT * FROM {{stored}})",
        arrived=incoming_df,
        stored=existing_df,
    )
    assert_results_equal(
        increments.filter_new_rows(incoming_df, existing_df, LAP_KEY), expected_df
    )


def test_incoming_race_filter_is_pushed_down_to_scan(spark, tmp_path):
    make_df(LAP_KEY_COLUMNS, [(2025, race, "A", 1) for race in range(5)]).write.parquet(
        str(tmp_path / "stored")
    )
    incoming_df = make_df(LAP_KEY_COLUMNS, [(2025, 3, "B", 1), (2026, 1, "B", 1)])
    filtered_df = increments.filter_to_incoming_races(
        spark.read.parquet(str(tmp_path / "stored")), incoming_df
    )
    assert collect_tuples(filtered_df, *RACE_KEY) == [(2025, 3)]
    assert "EqualTo(round_number,3)" in get_physical_plan(filtered_df)


def test_finds_connected_components_of_chain_star_and_ring_graphs():
    chain = list(range(60))
    star = list(range(100, 130))
    ring = [200, 201, 202]
    random.Random(2).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, [*ring[1:], ring[0]]),
        (300, 300),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df({"a": "int", "b": "int"}, edges * 2))
    ):
        nodes_by_component[component].add(node)
    assert nodes_by_component == {
        min(nodes): set(nodes) for nodes in (chain, star, ring)
    }


def test_solver_finds_regularised_mean_per_key(skewed):
    rows = [row for row in skewed if row[1] and row[2] is not None]
    observed_df = make_df(GROUPED_SCHEMA, rows).withColumnRenamed("value", "seen")

    def compute_squared_error_derivatives(estimates_df):
        gradient = col("value") - col("seen")
        return observed_df.join(estimates_df, "key").select(
            "key", gradient.alias("slope"), lit(1.0).alias("curvature")
        )

    for key, value in collect_tuples(
        minimise(
            observed_df.select("key").distinct(), compute_squared_error_derivatives
        )
    ):
        observations = [row[2] for row in rows if row[1] == key]
        assert np.isclose(value, sum(observations) / (len(observations) + 1))


def test_writes_intermediate_results_to_configured_checkpoint_dir(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            CHECKPOINT_DIR: tmp_path,
        }
    )
    assert [collect_tuples(save(spark.range(2))) for save in (materialize, store)] == [
        [(0,), (1,)]
    ] * 2
    assert list(tmp_path.glob("*/rdd-*")) and list(tmp_path.glob("*/scratch-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(session)
