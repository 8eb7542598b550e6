"""Group teammates by roster: the drivers of one team in one race, who can be compared in equal cars.

A roster has two or three drivers, unless a placeholder team name is shared by the whole field. In
these large rosters, equivalent drivers are grouped into cohorts before pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    stack,
    struct,
)

from lapforge.functions.columns import null_as_false
from lapforge.functions.laps import has_team
from lapforge.operators.components import connected_components
from lapforge.operators.groups import split_by_group_size
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize, store
from lapforge.operators.pairs import generate_pairs_within_groups
from lapforge.schemas import RACE_KEY

ROSTER = (*RACE_KEY, "team")
MAX_SMALL_ROSTER = 32


def teammate_groups(laps: DataFrame) -> DataFrame:
    """Return each driver's teammate count, plus the first driver and size of their component in the teammate graph."""
    entries = materialize(laps.select(*ROSTER, "driver").distinct())
    roster_entries = entries.where(has_team())
    driver_components = materialize(
        _with_component(entries.select("driver").distinct(), roster_entries)
    )
    groups = driver_components.groupBy("component").agg(
        F.min("driver").alias("group_driver"), count("*").alias("group_size")
    )
    return (
        join_lookup(driver_components, groups, ["component"])
        .join(_count_teammates(roster_entries), "driver", "left")
        .select("driver", "group_driver", "group_size", "teammates")
        .fillna(0)
    )


def _with_component(drivers: DataFrame, roster_entries: DataFrame) -> DataFrame:
    """Add a ``component`` ID shared by all drivers who are transitively connected through common rosters."""
    # Linking every driver to one representative per roster gives the same components as linking all pairs.
    representatives = roster_entries.groupBy(*ROSTER).agg(F.min("driver").alias("host"))
    components = connected_components(
        join_lookup(roster_entries, representatives, ROSTER)
        .select("driver", "host")
        .toDF("a", "b")
    )
    driver_components = join_lookup(
        drivers, components.toDF("driver", "component"), ["driver"]
    )
    return driver_components.withColumn("component", coalesce("component", "driver"))


def _count_teammates(roster_entries: DataFrame) -> DataFrame:
    """Count the distinct teammates of each driver.

    Drivers in exactly the same large rosters form a cohort and have the same teammates in those rosters,
    so these are counted per cohort. A teammate from a small roster adds one unless already counted.
    """
    small_rosters, large_rosters = split_by_group_size(
        roster_entries, ROSTER, MAX_SMALL_ROSTER
    )
    roster_pairs = small_rosters.join(
        small_rosters.withColumnRenamed("driver", "mate"), list(ROSTER)
    )
    teammate_pairs = (
        roster_pairs.where(col("driver") != col("mate"))
        .select("driver", "mate")
        .distinct()
    )
    if large_rosters is None:
        return teammate_pairs.groupBy("driver").agg(count("*").alias("teammates"))

    driver_rosters = store(
        large_rosters.groupBy("driver").agg(
            sort_array(collect_list(struct(*ROSTER))).alias("rosters")
        )
    )
    cohort_sizes = driver_rosters.groupBy("rosters").agg(count("*").alias("drivers"))
    cohorts = store(cohort_sizes.withColumn("cohort", monotonically_increasing_id()))
    large_roster_counts = join_lookup(
        driver_rosters,
        cohorts.join(_count_cohort_teammates(cohorts), "cohort"),
        ["rosters"],
    )

    pairs_with_rosters = join_lookup(
        join_lookup(teammate_pairs, driver_rosters, ["driver"]),
        driver_rosters.toDF("mate", "mate_rosters"),
        ["mate"],
    )
    uncounted_pairs = pairs_with_rosters.where(
        ~null_as_false(arrays_overlap("rosters", "mate_rosters"))
    )
    return (
        large_roster_counts.select("driver", "teammates")
        .unionByName(uncounted_pairs.select("driver", lit(1).alias("teammates")))
        .groupBy("driver")
        .agg(F.sum("teammates").alias("teammates"))
    )


def _count_cohort_teammates(cohorts: DataFrame) -> DataFrame:
    """Count teammates per cohort: its other drivers, plus the drivers of all cohorts that share a roster with it.

    Cohorts are paired within each roster, using four numbers per pair. There are few cohorts if a large field is
    stable across races, but up to one per driver if every driver enters a different set of races.
    """
    cohort_pairs = generate_pairs_within_groups(
        cohorts.select("cohort", "drivers", inline("rosters")), ROSTER, "cohort"
    )
    symmetric_pairs = stack(
        lit(2), "a.cohort", "b.drivers", "b.cohort", "a.drivers"
    ).alias("cohort", "drivers")
    return (
        cohort_pairs.select("a", "b")
        .distinct()
        .select(symmetric_pairs)
        .unionByName(cohorts.drop("rosters"))
        .groupBy("cohort")
        .agg((F.sum("drivers") - 1).alias("teammates"))
    )
