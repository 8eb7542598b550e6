"""Inject write failures and simulate process restarts for recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

import pytest

from lapforge.sources.tables import Table, TableSpec
from lapforge.sources.warehouse import Warehouse

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    spec: TableSpec, after_writing: bool = False, nth_write: int = 1
) -> Iterator[None]:
    """Inject a failure just before or after the nth append to the table and assert that the block raises it."""
    original_append, append_calls = Table.append, []

    def failing_append(table: Table, *args):
        if table.spec == spec:
            append_calls.append(args)
        if table.spec != spec or len(append_calls) < nth_write:
            return original_append(table, *args)
        if after_writing:
            original_append(table, *args)
        raise RuntimeError(_FAILURE_MESSAGE)

    with mock.patch.object(Table, "append", failing_append), pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the warehouse's catalog entries and return a new instance. Tables are external, so their files remain."""
    spark = warehouse.spark
    for (schema,) in spark.sql(f"SHOW SCHEMAS LIKE '{warehouse.prefix}*'").collect():
        for view in (
            spark.sql(f"SHOW VIEWS IN {schema}").where("NOT isTemporary").collect()
        ):
            spark.sql(f"DROP VIEW {schema}.{view.viewName}")
        for table in (
            spark.sql(f"SHOW TABLES IN {schema}").where("NOT isTemporary").collect()
        ):
            spark.sql(f"DROP TABLE {schema}.{table.tableName}")
    return replace(warehouse)
