"""Shared fixtures for the Spark session, test datasets and warehouse."""

import os
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapforge.operators.groups import MAX_GROUP_ROWS
from lapforge.operators.joins import MAX_BROADCAST_BYTES
from lapforge.session import create_session
from lapforge.sources.inputs import INPUT_SCHEMAS
from lapforge.sources.warehouse import Warehouse
from tests.rows import add_input_file

pytest.register_assert_rewrite("tests.comparing")

NON_NULL_COLUMNS = ("year", "round_number", "session_type", "loaded_at")
FILES_PER_INPUT = 2


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = create_session(
        "lapforge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_data(data_root, tmp_path_factory) -> str:
    """Copy sf0.01 into multiple files per input, shuffling the laps and injecting nulls, duplicates and ties."""
    data_dir = tmp_path_factory.mktemp("rough")
    for name in INPUT_SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        rows = (
            _corrupt_rows(table.to_pylist(), random.Random(name))
            if "laps" in name
            else table.to_pylist()
        )
        for part in range(FILES_PER_INPUT):
            add_input_file(
                data_dir,
                name,
                pa.Table.from_pylist(rows[part::FILES_PER_INPUT], table.schema),
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    """Create a data directory with empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        add_input_file(
            data_dir,
            name,
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet").slice(0, 0),
        )
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse with a unique schema prefix."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-scale query plans on small data: split groups, many slices and no broadcast joins."""
    configure(
        {
            MAX_GROUP_ROWS: 12,
            MAX_BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )


def _corrupt_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    """Inject synthetic nulls, conflicting records and exact duplicates in place, then shuffle the rows."""
    nullable_columns = [name for name in rows[0] if name not in NON_NULL_COLUMNS]
    for row in rng.sample(rows, len(rows) // 10):
        row[rng.choice(nullable_columns)] = None
    # Duplicate laps within the same load, changing only one column.
    for row in rng.sample(rows, len(rows) // 10):
        column = rng.choice(nullable_columns)
        rows.append(row | {column: rng.choice(rows)[column]})
    rows += [rng.choice(rows)] * 300
    rng.shuffle(rows)
    return rows
