"""The 40 data quality checks for the five model tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from lapforge.functions.laps import COMPOUNDS, RACE_SESSION
from lapforge.models.tables import (
    ENRICHED,
    MODELS,
    RACE_PACE,
    RACE_SUMMARY,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.quality.checks import AcceptedValues, Suite, TableChecks, report
from lapforge.schemas import ENTRY_KEY, LAP_KEY, STINT_KEY
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The seasons that the warehouse is expected to contain.
SEASONS = (2025, 2026)


class CheckResult(NamedTuple):
    """The result of one data quality check."""

    model: str
    check_name: str
    column_name: str
    failures: int
    passed: bool


def staging_checks(seasons: Sequence[int] = SEASONS) -> TableChecks:
    """Return the checks for the staging table."""
    return TableChecks(
        STAGING.name,
        unique_key=LAP_KEY,
        not_null=(*LAP_KEY, "track_status", "event_name", "session_type"),
        accepted_values=(
            AcceptedValues("year", seasons),
            AcceptedValues("session_type", (RACE_SESSION,)),
            AcceptedValues(
                "tyre_compound", COMPOUNDS, where="tyre_compound IS NOT NULL"
            ),
        ),
    )


def standard_suite(seasons: Sequence[int] = SEASONS) -> Suite:
    """Return the checks for all five tables."""
    stint_columns = (
        "tyre_compound",
        "stint_start_lap",
        "stint_end_lap",
        "stint_lap_count",
    )
    return (
        staging_checks(seasons),
        TableChecks(
            ENRICHED.name,
            unique_key=LAP_KEY,
            not_null=(
                *LAP_KEY,
                "is_green_flag_lap",
                "is_pit_lap",
                "is_outlap",
                "stint_lap_number",
            ),
        ),
        TableChecks(
            RACE_PACE.name,
            unique_key=ENTRY_KEY,
            not_null=(*ENTRY_KEY, "team", "total_green_flag_laps", "event_name"),
        ),
        TableChecks(
            TYRE_STRATEGY.name,
            unique_key=STINT_KEY,
            not_null=(*STINT_KEY, "team", *stint_columns, "event_name"),
            accepted_values=(AcceptedValues("tyre_compound", COMPOUNDS),),
        ),
        TableChecks(RACE_SUMMARY.name, unique_key=ENTRY_KEY),
    )


def check_warehouse(
    warehouse: Warehouse, seasons: Sequence[int] = SEASONS
) -> list[CheckResult]:
    """Run every check on the warehouse tables without stopping on failure, and log the results."""
    tables = {model.name: warehouse.table(model).read() for model in MODELS}
    results = sorted(
        CheckResult(*row) for row in report(tables, standard_suite(seasons)).collect()
    )
    for result in results:
        outcome = "passed" if result.passed else f"FAILED {result.failures} times"
        log.info(
            "%s %s(%s) %s", result.model, result.check_name, result.column_name, outcome
        )
    failed_count = sum(not result.passed for result in results)
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "%d of %d data tests failed.",
        failed_count,
        len(results),
    )
    return results
