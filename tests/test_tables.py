"""Test that warehouse table writes are atomic and survive the loss of catalog metadata."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from lapforge.glossary import COLUMN_DESCRIPTIONS
from lapforge.models.tables import MODELS, RACE_SUMMARY
from lapforge.sources import tables
from lapforge.sources.tables import Progress, TableSpec
from tests.comparing import collect_tuples
from tests.failures import reopen_warehouse
from tests.rows import make_df

SCORES_SCHEMA = {"name": "string", "score": "int"}
SCORES = TableSpec("mart", "scores", "It's a table for tests.", SCORES_SCHEMA)
LATEST_SCORES = TableSpec(
    "mart", "latest_scores", "Scores by name.", SCORES_SCHEMA, upsert_key=("name",)
)


def make_scores_df(*rows):
    return make_df(SCORES_SCHEMA, rows)


def make_partially_failing_df(spark):
    score = (
        when(col("id") < 3, col("id"))
        .otherwise(raise_error("lost on the way"))
        .cast("int")
    )
    return spark.range(4, numPartitions=4).select(
        lit("x").alias("name"), score.alias("score")
    )


def test_append_matches_columns_by_name(warehouse):
    table = warehouse.table(SCORES)
    assert not table.exists()
    assert table.append(make_scores_df(("a", 1))) == (1, 1)
    assert table.append(
        make_scores_df(("b", 2), ("b", 2)).select(
            lit(0).alias("extra"), "SCORE", "name"
        )
    ) == (2, 2)
    assert table.read().dtypes == list(SCORES_SCHEMA.items())
    assert collect_tuples(table.read(numbered=True)) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("b", 2, 2),
    ]
    assert warehouse.spark.table(table.name).count() == 3


def test_append_rejects_missing_column(warehouse):
    with pytest.raises(ValueError, match="score"):
        warehouse.table(SCORES).append(make_scores_df(("a", 1)).drop("score"))


def test_missing_table_raises_on_read_but_not_on_read_or_empty(warehouse):
    table = warehouse.table(SCORES)
    assert table.read_or_empty().dtypes == list(SCORES_SCHEMA.items())
    assert table.read_or_empty().count() == 0
    with pytest.raises(LookupError, match="scores"):
        table.read()


def test_read_snapshot_excludes_later_appends(warehouse):
    table = warehouse.table(SCORES)
    table.append(make_scores_df(("a", 1)))
    snapshot_df = table.read()
    table.append(make_scores_df(("b", 2)))
    assert collect_tuples(snapshot_df) == [("a", 1)]


def test_failed_append_commits_no_rows_or_progress(spark, warehouse):
    warehouse.table(SCORES).append(make_scores_df(("a", 1)), Progress("feed", 4))
    with pytest.raises(Exception, match="lost on the way"):
        warehouse.table(SCORES).append(
            make_partially_failing_df(spark), Progress("feed", 5)
        )
    assert collect_tuples(warehouse.table(SCORES).read()) == [("a", 1)]

    table = reopen_warehouse(warehouse).table(SCORES)
    assert table.consumed("feed") == 4
    table.append(make_scores_df(("b", 2)), Progress("feed", 5))
    assert collect_tuples(table.read(numbered=True)) == [("a", 1, 1), ("b", 2, 2)]


def test_empty_append_records_progress(warehouse):
    warehouse.table(SCORES).append(make_scores_df(), Progress("feed", 0))
    table = reopen_warehouse(warehouse).table(SCORES)
    assert (table.consumed("feed"), table.consumed("other"), table.read().count()) == (
        0,
        -1,
        0,
    )


def test_replace_is_atomic(spark, warehouse):
    table = warehouse.table(SCORES)
    table.replace(make_scores_df(("a", 1)))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(make_scores_df(("b", 2)))
    with pytest.raises(Exception, match="lost on the way"):
        table.replace(make_partially_failing_df(spark))
    assert collect_tuples(table.read()) == [("b", 2)]
    assert collect_tuples(reopen_warehouse(warehouse).table(SCORES).read()) == [
        ("b", 2)
    ]


def test_seed_data_is_read_as_run_zero(warehouse):
    table = replace(warehouse, seeds={SCORES: make_scores_df(("old", 0))}).table(SCORES)
    table.append(make_scores_df(("new", 1)))
    assert collect_tuples(table.read(numbered=True)) == [("new", 1, 1), ("old", 0, 0)]
    assert collect_tuples(table.read(first_run=1)) == [("new", 1)]


def test_upsert_replaces_all_rows_with_matching_key(warehouse):
    table = warehouse.table(LATEST_SCORES)
    table.upsert(make_scores_df(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(
        make_scores_df(("a", 3), (None, 2)),
        clear=make_scores_df(("c", 0)).select("name"),
    )
    expected = [(None, 2), ("a", 3), ("b", 1)]
    assert collect_tuples(table.read()) == expected
    assert collect_tuples(warehouse.spark.table(table.name), *SCORES_SCHEMA) == expected


def test_compaction_preserves_rows_and_adds_no_changed_keys(warehouse):
    table = warehouse.table(LATEST_SCORES)
    table.upsert(make_scores_df(("a", 1), ("b", 1)))
    table.upsert(make_scores_df(("a", 2)))
    assert table.compact() == (3, 2)
    table.upsert(make_scores_df(("b", 3)))

    table = reopen_warehouse(warehouse).table(LATEST_SCORES)
    assert collect_tuples(table.read()) == [("a", 2), ("b", 3)]
    assert collect_tuples(warehouse.spark.table(table.name), *SCORES_SCHEMA) == [
        ("a", 2),
        ("b", 3),
    ]
    assert collect_tuples(table.changed_keys(3, 4)) == [("b",)]


def test_compacting_newest_runs_preserves_rows_deletes_and_progress(
    warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table, rng, expected = warehouse.table(LATEST_SCORES), random.Random(1), {}
    for batch_id in range(14):
        upserted_key, deleted_key = rng.sample("abcde", 2)
        table.compact_newest()
        table.upsert(
            make_scores_df((upserted_key, batch_id)),
            Progress("feed", batch_id),
            clear=make_scores_df((deleted_key, 0)).select("name"),
        )
        expected = {
            name: score for name, score in expected.items() if name != deleted_key
        } | {upserted_key: batch_id}
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert len(table.runs()) < 10
    assert {
        name for name, in collect_tuples(table.changed_keys(1, table.last_run()))
    } >= expected.keys()

    table = reopen_warehouse(warehouse).table(LATEST_SCORES)
    assert table.consumed("feed") == 13
    assert len(table.runs()) < 6
    assert (
        collect_tuples(warehouse.spark.table(table.name), *SCORES_SCHEMA)
        == collect_tuples(table.read())
        == sorted(expected.items())
    )


def test_catalog_stores_table_and_column_descriptions(spark, warehouse):
    table = warehouse.table(RACE_SUMMARY)
    table.create()
    column_comments = {
        row.col_name: row.comment
        for row in spark.sql(f"DESCRIBE {table.name}").collect()
    }
    assert column_comments["start_position"] == COLUMN_DESCRIPTIONS["start_position"]
    assert spark.catalog.getTable(table.name).description == RACE_SUMMARY.description
    assert COLUMN_DESCRIPTIONS.keys() <= {
        *column_comments,
        *(name for model in MODELS for name in model.layout),
    }


def test_schema_name_defaults_to_layer_unless_overridden(warehouse):
    custom_warehouse = replace(
        warehouse,
        prefix="",
        schemas={"stg": " staging ", "int": None},
        default_schema="common",
    )
    schema_names = [
        custom_warehouse.schema_name(layer) for layer in ("mart", "stg", "int", None)
    ]
    assert schema_names == ["mart", "staging", "common", "common"]


def test_supports_named_catalog_and_special_characters_in_location(warehouse, tmp_path):
    custom_warehouse = replace(
        warehouse, location=str(tmp_path / "the team's laps"), catalog="spark_catalog"
    )
    custom_warehouse.table(SCORES).append(make_scores_df(("a", 1)))
    assert collect_tuples(reopen_warehouse(custom_warehouse).table(SCORES).read()) == [
        ("a", 1)
    ]
