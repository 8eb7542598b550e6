"""Test that incremental and streaming reads scale with new data and that scratch data is cleaned up."""

import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from lapforge.models.enriched import enrich_new_laps, enrich_laps
from lapforge.models.tables import RACE_SUMMARY, RAW, STAGING
from lapforge.models.views import build_model_views
from lapforge.operators.lineage import (
    release_checkpoints,
    scratch_scope,
    get_shared_dir,
    store,
    checkpoint_result,
)
from lapforge.plans import queries
from lapforge.plans.corrections import merge_delivery
from lapforge.schemas import FEED_LAPS
from lapforge.sources import tables
from lapforge.sources.inputs import Inputs
from lapforge.sources.warehouse import create_sandbox
from lapforge.streaming.tables import RUNNING_SPELLS
from lapforge.streaming.timing import start_running_spells
from tests.comparing import assert_results_equal, defined, collect_tuples
from tests.failures import reopen_warehouse
from tests.rows import add_input_file, make_arrow_table, raw_laps, make_staged_laps


@contextmanager
def parquet_scans(spark):
    """Yield a list that is populated on exit with (description, rows read) for each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    scans, start_id = [], get_latest_execution_id()
    yield scans
    for execution_id in range(start_id, get_latest_execution_id()):
        java_metrics = as_java(status_store.executionMetrics(execution_id))
        metrics_by_id = {
            int(entry.getKey()): entry.getValue() for entry in java_metrics.entrySet()
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                (rows_metric_id,) = (
                    metric.accumulatorId()
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                scans.append(
                    (
                        node.desc(),
                        int(re.sub(r"\D", "", metrics_by_id.get(rows_metric_id, "0"))),
                    )
                )


def count_rows_read(scans, substring: str) -> int:
    return sum(
        row_count for description, row_count in scans if substring in description
    )


def list_scratch_dirs(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_dir(spark)).path).glob("scratch-*"))


@pytest.mark.parametrize("arriving_races", [3, 600])
def test_merge_skips_parquet_pages_of_unaffected_races(
    warehouse, configure, arriving_races
):
    configure({"parquet.page.row.count.limit": 100})

    def make_races(count: int, **overrides: str):
        round_numbers = explode(sequence(lit(1), lit(count)).cast("array<string>"))
        return raw_laps(overrides).withColumn("round_number", round_numbers)

    merge_delivery(warehouse, make_races(8000))
    with parquet_scans(warehouse.spark) as scans:
        assert (
            merge_delivery(
                warehouse, make_races(arriving_races, loaded_at="2025-04-01")
            ).row_count
            == arriving_races
        )
    assert arriving_races <= count_rows_read(scans, "latest_laps_versions") < 8000 / 4


@pytest.mark.parametrize(
    "query, copies",
    [(queries.mart_tyre_strategy_append, 1), (queries.mart_race_summary_append, 0)],
)
def test_mart_appends_cast_each_raw_table_once(spark, data_root, query, copies):
    """Allow for an extra scan when the second batch is also copied into the raw table as strings."""
    data_dir = data_root / "sf0.001"
    with parquet_scans(spark) as scans:
        query(spark, str(data_dir)).collect()
    first_count, second_count = (
        pq.read_metadata(data_dir / f"{name}.parquet").num_rows
        for name in ("raw_laps", "raw_laps_next")
    )
    # The quarantine step also scans the race and load time of every row, but casts no other columns.
    non_quarantine_scans = [scan for scan in scans if "concat_ws" not in scan[0]]
    assert (
        count_rows_read(non_quarantine_scans, "lapnumber#")
        == first_count + second_count + copies * second_count
    )


def test_enrichment_scans_input_twice(spark):
    staged = store(make_staged_laps({}, {"lap_number": 2}, {"driver": "BBB"}))
    with parquet_scans(spark) as scans:
        enrich_laps(staged).collect()
    assert count_rows_read(scans, "") == 2 * 3


def test_incremental_enrichment_scans_existing_laps_twice(spark):
    existing_laps = store(
        make_staged_laps({}, {"lap_number": 2}, {"driver": "BBB", "lap_time_sec": 88.0})
    )
    with parquet_scans(spark) as scans:
        (lap,) = enrich_new_laps(
            make_staged_laps({"lap_number": 3}), existing_laps
        ).collect()
    assert (lap.stint_lap_number, lap.gap_to_fastest_lap_sec) == (3, 2.0)
    assert count_rows_read(scans, "") == 2 * 3


def test_stream_bounds_run_count_and_skips_unaffected_rows(spark, warehouse, tmp_path):
    def run_batches(races: range) -> int:
        """Run one micro-batch per new race of twenty drivers and return the number of stored rows read."""
        for race in races:
            lap = {
                "year": 2025,
                "round_number": race,
                "session_type": "R",
                "lapstartdate": datetime(2025, 3, 1, tzinfo=UTC),
            }
            add_input_file(
                tmp_path,
                "feed_laps",
                make_arrow_table(
                    FEED_LAPS, (lap | {"driver": str(i)} for i in range(20))
                ),
            )
        with parquet_scans(spark) as scans:
            feed = Inputs(spark, str(tmp_path)).stream("feed_laps", files_per_batch=1)
            start_running_spells(warehouse, feed).awaitTermination()
        return count_rows_read(scans, "live_running_spells_versions")

    run_batches(range(34))
    assert run_batches(range(34, 36)) == 0
    for table in (
        replace(warehouse).table(RUNNING_SPELLS),
        reopen_warehouse(warehouse).table(RUNNING_SPELLS),
    ):
        assert len(table.runs()) < 2 * tables.MERGE_FAN_IN + 2
        assert table.consumed(RUNNING_SPELLS.name) == 35
        assert collect_tuples(table.read().groupBy("round_number").sum("laps")) == [
            (race, 20) for race in range(36)
        ]


def test_model_views_return_correct_values_for_requested_columns(spark, rough_data):
    required_columns = {
        STAGING.name: ["position"],
        RACE_SUMMARY.name: ["finish_position"],
    }
    for name, model in build_model_views(spark, rough_data, required_columns).items():
        assert_results_equal(
            model, defined(name, rough_data).select(required_columns[name])
        )


def test_sandbox_cleanup_removes_schemas_and_files(spark):
    initial_dirs = list_scratch_dirs(spark)
    with scratch_scope():
        warehouse = create_sandbox(spark)
        warehouse.table(RAW).append(store(raw_laps({})))
        merge_delivery(warehouse, warehouse.table(RAW).read())
        assert len(spark.catalog.listDatabases(f"{warehouse.prefix}*")) == 2
    assert not spark.catalog.listDatabases(f"{warehouse.prefix}*")
    assert list_scratch_dirs(spark) == initial_dirs


def test_only_result_checkpoint_is_retained_until_released(spark):
    initial_dirs = list_scratch_dirs(spark)
    result = checkpoint_result(spark, lambda: store(spark.range(3)).where("id > 1"))
    assert (len(list_scratch_dirs(spark) - initial_dirs), collect_tuples(result)) == (
        1,
        [(2,)],
    )
    release_checkpoints(result)
    assert list_scratch_dirs(spark) == initial_dirs
    with pytest.raises(KeyError):
        release_checkpoints(spark.range(1))
