"""Test deploying the warehouse to a catalog as managed tables."""

from dataclasses import replace

import pytest

from lapforge.models.tables import ENRICHED, RACE_SUMMARY, RAW, STAGING, TYRE_STRATEGY
from lapforge.plans.deploy import DEPLOYED_TABLES, deploy, describe_deployment
from lapforge.sources.inputs import Inputs
from lapforge.sources.managed import ManagedWarehouse, UnsupportedTargetError
from lapforge.sources.warehouse import SchemaNames
from tests.comparing import assert_results_equal, defined, collect_tuples
from tests.rows import raw_laps


@pytest.fixture
def managed(spark, warehouse) -> ManagedWarehouse:
    return ManagedWarehouse(
        spark, names=SchemaNames(prefix=warehouse.prefix), location=warehouse.location
    )


def test_orc_deployment_matches_incremental_builds_and_is_idempotent(
    spark, managed, rough_data
):
    managed = replace(managed, catalog="spark_catalog", table_format="ORC")
    inputs = Inputs(spark, rough_data)
    for batch in (
        inputs.raw_laps(),
        inputs.raw_laps_next().select(*reversed(RAW.layout)),
        None,
    ):
        deploy(managed, batch)
    append_queries = {
        STAGING: "stg_laps_append",
        ENRICHED: "int_laps_append",
        TYRE_STRATEGY: "mart_tyre_strategy_append",
        RACE_SUMMARY: "mart_race_summary_append",
    }
    for spec, name in append_queries.items():
        assert_results_equal(
            spark.table(managed.table(spec).name),
            defined(name, rough_data).drop_columns("run_number"),
        )


def test_deploy_uses_catalog_default_format_and_rejects_format_change(managed):
    deploy(managed)
    table_summaries = collect_tuples(
        describe_deployment(managed),
        "table_format",
        "is_managed",
        "row_count",
        "drivers",
    )
    assert table_summaries == [("parquet", True, 0, 0)] * len(DEPLOYED_TABLES)
    with pytest.raises(UnsupportedTargetError, match="is in the format parquet"):
        deploy(replace(managed, table_format="orc"), raw_laps({}))
    assert managed.table(RAW).read().isEmpty()


@pytest.mark.parametrize(
    "target",
    [
        {"catalog": "nowhere"},
        *({"table_format": name} for name in ("papyrus", "csv", "json", "text")),
    ],
    ids=str,
)
def test_unsupported_target_fails_before_creating_tables(
    spark, managed, tmp_path, target
):
    with pytest.raises(UnsupportedTargetError, match=next(iter(target.values()))):
        deploy(replace(managed, **target), raw_laps({}))
    assert not spark.catalog.tableExists(managed.table(RAW).name)
    assert not list(tmp_path.rglob("part-*"))


def test_unmanaged_warehouse_rejects_non_session_catalog(warehouse):
    with pytest.raises(ValueError, match="deploy it there"):
        replace(warehouse, catalog="elsewhere")
