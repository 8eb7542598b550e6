"""Compare an incoming batch with a stored table at a cost that scales with the batch size."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from lapforge.functions.columns import all_of, any_of, without_codegen
from lapforge.operators.joins import excluding, matching, materialize_lookup
from lapforge.operators.ordered import max_aggregate, with_preceding_aggregates
from lapforge.schemas import RACE_KEY

# Maximum races to list in an IN filter. Above this, use a range filter that skips the widest gaps, then a semi-join.
MAX_NAMED_RACES = 500
MAX_SKIPPED_GAPS = 32


def filter_to_incoming_races(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Filter ``stored`` to the races present in ``arrived``.

    Regardless of the number of races, a predicate is pushed down to the Parquet scan, which uses
    statistics to skip the row groups and pages of other races.
    """
    races = arrived.select(*RACE_KEY).distinct()
    collected_races = races.take(MAX_NAMED_RACES + 1)
    if len(collected_races) > MAX_NAMED_RACES:
        return _filter_by_race_ranges(stored, races)
    rounds_by_year = defaultdict(list)
    for year, round_number in collected_races:
        rounds_by_year[year].append(round_number)
    return stored.where(
        any_of(
            (col("year") == year) & col("round_number").isin(rounds)
            for year, rounds in rounds_by_year.items()
        )
    )


def filter_new_rows(
    arrived: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows that satisfy SQL's ``(key) NOT IN (stored keys)``: a null on either side matches anything.

    The key starts with the race key, which is never null. Incoming rows are not deduplicated against each other.
    """
    matched_keys = _match_keys_with_null_wildcards(
        arrived.select(*key).distinct(),
        filter_to_incoming_races(stored.select(*key), arrived),
    )
    return excluding(arrived, materialize_lookup(matched_keys).rows)


def _filter_by_race_ranges(stored: DataFrame, races: DataFrame) -> DataFrame:
    year = col("year")
    round_number = col("round_number")
    race = struct(*RACE_KEY)
    previous = col("previous")

    def at_or_before(bound: Row) -> Column:
        return (year < bound.year) | (
            (year == bound.year) & (round_number <= bound.round_number)
        )

    def at_or_after(bound: Row) -> Column:
        return (year > bound.year) | (
            (year == bound.year) & (round_number >= bound.round_number)
        )

    races, _, bounds = materialize_lookup(races, first=F.min(race), last=F.max(race))
    widest_first = (
        previous.year == year,
        previous.round_number.cast("double") - round_number,
    )
    with_previous = with_preceding_aggregates(
        races.withColumn("all", lit(0)), ["all"], RACE_KEY, previous=max_aggregate(race)
    )
    follows_gap = (previous.year < year) | (
        previous.round_number.cast("double") + 1 < round_number
    )
    gaps = (
        with_previous.where(follows_gap).orderBy(*widest_first).take(MAX_SKIPPED_GAPS)
    )
    outside_gaps = all_of(at_or_before(gap.previous) | at_or_after(gap) for gap in gaps)
    # With whole-stage codegen, this many comparisons would generate a method too large for the JVM to compile.
    has_year = without_codegen(year).isNotNull()
    return matching(
        stored.where(
            at_or_after(bounds["first"])
            & at_or_before(bounds["last"])
            & outside_gaps
            & has_year
        ),
        races,
    )


def _match_keys_with_null_wildcards(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Match keys with one equi-join, avoiding the broadcast nested loop join Spark uses for multi-column ``NOT IN``.

    Two keys match if they are equal after masking every column that is null in either one. Neither
    side knows the other's null columns before the join, so each emits one join key per possible null mask.
    """
    nullable_columns = [name for name in keys.columns if name not in RACE_KEY]
    null_masks = list(product((False, True), repeat=len(nullable_columns)))

    def build_join_key(
        incoming_nulls: Iterable[Column], mask: Sequence[bool]
    ) -> Column:
        null_bits = sum(
            (
                is_null.cast("int") * (1 << i)
                for i, is_null in enumerate(incoming_nulls)
            ),
            lit(0),
        )
        masked_columns = (
            when(lit(not is_masked), col(name)).alias(f"shown_{name}")
            for name, is_masked in zip(nullable_columns, mask)
        )
        return struct(null_bits.alias("arrived_lacks"), *masked_columns)

    incoming_variants = array(
        *(
            build_join_key(map(isnull, nullable_columns), stored_nulls)
            for stored_nulls in null_masks
        )
    )
    stored_variants = array(
        *(
            build_join_key(map(lit, incoming_nulls), incoming_nulls)
            for incoming_nulls in null_masks
        )
    )
    # Flat columns hash and sort faster than structs. They compress so well that Spark would broadcast them without the hint.
    stored_keys = (
        stored.select(*RACE_KEY, inline(stored_variants)).distinct().hint("merge")
    )
    return (
        matching(keys.select("*", inline(incoming_variants)), stored_keys)
        .select(*keys.columns)
        .distinct()
    )
