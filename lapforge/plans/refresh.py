"""Incremental refresh pipeline, run after each race weekend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapforge.plans.build import build
from lapforge.plans.load import load_new_rounds
from lapforge.quality.suite import SEASONS, CheckResult, check_warehouse
from lapforge.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    feed: DataFrame,
    calendar: DataFrame,
    seasons: Sequence[int] = SEASONS,
) -> list[CheckResult]:
    """Load new rounds, update every layer and run the data quality checks. Failed checks don't roll back any writes."""
    load_new_rounds(warehouse, feed, calendar)
    build(warehouse)
    return check_warehouse(warehouse, seasons)
