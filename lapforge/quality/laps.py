"""Lap-level audits for sequence gaps, timing mismatches and inconsistent tyre data."""

from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    min_by,
    pandas_udf,
    struct,
    try_add,
    try_subtract,
)

from lapforge.functions.clock import whole_milliseconds
from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import by_lap, has_team, is_outlap, previous_lap_value
from lapforge.models.tables import SECTOR_TIMES
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.schemas import ENTRY_KEY, LAP_KEY

TIMING_TOLERANCE_MS = 3


def sequence_gaps(laps: DataFrame) -> DataFrame:
    """Return ranges of missing lap numbers between 1 and each driver's last lap of a race. Duplicate laps are allowed."""
    lap = col("lap_number")
    previous_lap = col("previous_lap")
    return (
        laps.where(all_not_null("driver") & (lap >= 1))
        .select(*LAP_KEY)
        .distinct()
        .withColumn("previous_lap", lag(lap, 1, 0).over(by_lap()))
        .where(lap - previous_lap > 1)
        .select(
            *ENTRY_KEY,
            (previous_lap + 1).alias("first_missing_lap"),
            (lap - 1).alias("last_missing_lap"),
            (lap - previous_lap - 1).alias("missing_laps"),
        )
    )


def timing_audit(laps: DataFrame, tolerance_ms: int = TIMING_TOLERANCE_MS) -> DataFrame:
    """Return laps whose sector sum or session clock duration differs from the lap time by more than ``tolerance_ms``."""

    def to_ms(column_name: str) -> Column:
        return whole_milliseconds(col(column_name))

    implied_times = {
        "sector_sum": reduce(try_add, map(to_ms, SECTOR_TIMES)),
        "session_clock": try_subtract(
            to_ms("session_time_sec"), to_ms("lap_start_time_sec")
        ),
    }
    return (
        laps.select("*", _explode_rules(implied_times, "implied_ms"))
        .select(
            *LAP_KEY,
            "rule_name",
            try_subtract("implied_ms", to_ms("lap_time_sec")).alias("error_ms"),
            "is_accurate",
        )
        .where(~col("error_ms").between(-tolerance_ms, tolerance_ms))
    )


def stint_integrity(laps: DataFrame) -> DataFrame:
    """Validate each lap's stint, compound and tyre age against the previous lap, returning one row per violation."""
    previous_lap = col("previous")
    stint_delta = as_bigint("stint") - previous_lap["stint"]
    rules = {
        "stint_jump": ~stint_delta.isin(0, 1),
        "stint_without_stop": (stint_delta != 0)
        & previous_lap["pit_in_time_sec"].isNull()
        & ~is_outlap(),
        "compound_change": (stint_delta == 0)
        & (col("tyre_compound") != previous_lap["tyre_compound"]),
        "tyre_age_jump": (stint_delta == 0)
        & (as_bigint("tyre_life_laps") - previous_lap["tyre_life_laps"] != 1),
    }
    comparison_fields = struct(
        "stint", "pit_in_time_sec", "tyre_compound", "tyre_life_laps"
    )
    return (
        laps.withColumn("previous", previous_lap_value(comparison_fields))
        .select(
            *LAP_KEY,
            _explode_rules(rules, "is_broken"),
            "stint",
            previous_lap["stint"].alias("previous_stint"),
        )
        .where("is_broken")
        .drop("is_broken")
    )


def team_spellings(staged: DataFrame) -> DataFrame:
    """Map each team name to its most frequent spelling among variants that differ only in case, spacing or Unicode form."""

    # Spark has no built-in Unicode normalization. The UDF processes each distinct spelling once, not every lap.
    @pandas_udf("string")
    def normalize_team_names(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFC")
            .str.lower()
            .str.strip(" ")
            .str.replace(" +", " ", regex=True)
        )

    spelling_counts = (
        staged.where(has_team()).groupBy("team").agg(count("*").alias("row_count"))
    )
    spellings = materialize(
        spelling_counts.withColumn("folded", normalize_team_names("team"))
    )
    canonical_teams = spellings.groupBy("folded").agg(
        min_by("team", struct(-col("row_count"), "team")).alias("canonical_team"),
        count("*").alias("spellings"),
    )
    return join_lookup(spellings, canonical_teams, ["folded"]).select(
        "team", "canonical_team", "row_count", "spellings"
    )


def _explode_rules(rules: Mapping[str, Column], value_name: str) -> Column:
    rule_structs = (
        struct(lit(rule).alias("rule_name"), value.alias(value_name))
        for rule, value in rules.items()
    )
    return inline(array(*rule_structs))
