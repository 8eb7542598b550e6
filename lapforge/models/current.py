"""Current laps: deduplicate reloaded and corrected laps to one row per lap.

The most recently loaded row takes precedence. Ties within a load go to the greatest row, comparing columns from
left to right. This is a total order, so the result never depends on the input order. Rows are selected
with aggregates rather than windows, so that partial aggregation removes duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    nanvl,
    row_number,
    struct,
    unix_micros,
    when,
)

from lapforge.functions.columns import any_of, all_not_null
from lapforge.models.staging import (
    has_required_values,
    filter_raw_by_keys,
    stage_laps,
    parse_laps,
    typed_value,
)
from lapforge.models.tables import TRACKED_COLUMNS
from lapforge.operators.groups import transform_by_group_size, get_max_group_rows
from lapforge.operators.joins import matching, materialize_lookup, with_key_hash
from lapforge.operators.lineage import materialize, run_with_metrics
from lapforge.operators.partitions import (
    repartition_by_row_count,
    repartition_small_scan,
)
from lapforge.schemas import ENTRY_KEY, LAP_KEY, LAP_COLUMNS, STAGED_LAPS

_PRECEDENCE_COLUMNS = (
    "loaded_at",
    *(name for name in STAGED_LAPS if name not in (*LAP_KEY, "loaded_at")),
)
# Load time, session time and lap time, which are enough to distinguish nearly all versions of a lap.
_LEADING_PRECEDENCE_COLUMNS = _PRECEDENCE_COLUMNS[:3]
_MIN_LOAD_TIME_SENTINEL = -(2**62)
_LAP_ID_COLUMNS = ("driver", "lap_number")


def has_lap_key() -> Column:
    """Return whether a staged row has a non-null driver and lap number."""
    return all_not_null(*_LAP_ID_COLUMNS)


def latest_laps(staged: DataFrame) -> DataFrame:
    """Return the latest row for each lap that has a driver and a lap number."""
    return _get_max_row_per_key(
        staged.where(has_lap_key()), LAP_KEY, _PRECEDENCE_COLUMNS
    ).select(*STAGED_LAPS)


def get_latest_lap_values(raw: DataFrame, *columns: str) -> DataFrame:
    """Materialize the key and the given columns of :func:`latest_laps` without fully parsing every raw row.

    The first pass compares only the leading precedence columns. If rows tie on these but differ in a
    requested column, a second pass compares the full rows of just those laps.
    """
    top_rows = _get_top_values_with_tie_flag(
        parse_laps(
            repartition_small_scan(raw),
            {*LAP_KEY, *_LEADING_PRECEDENCE_COLUMNS, *columns},
        ),
        list(dict.fromkeys(columns)),
    )
    top_rows, metrics = run_with_metrics(
        materialize, top_rows, ties=count_if("is_tied")
    )
    resolved = top_rows.where(~col("is_tied")).drop("is_tied")
    if not metrics["ties"]:
        return resolved
    tied_keys = materialize_lookup(top_rows.where("is_tied").select(*LAP_KEY))
    candidates = stage_laps(filter_raw_by_keys(raw, tied_keys.rows))
    return resolved.union(
        materialize(
            _get_max_row_per_key(
                candidates, LAP_KEY, _get_precedence_prefix(columns)
            ).select(*resolved.columns)
        )
    )


def get_laps_missing_key(raw: DataFrame) -> DataFrame:
    """Stage the raw rows that lack a driver or lap number. Only those two columns are parsed to find them."""
    key_values = (
        typed_value(column) for column in LAP_COLUMNS if column.name in _LAP_ID_COLUMNS
    )
    return stage_laps(raw.where(any_of(value.isNull() for value in key_values)))


def detect_lap_changes(batch: DataFrame, current: DataFrame | None) -> DataFrame:
    """Return the laps to upsert, with ``action`` "inserted" or "updated". Stale rows and duplicates are dropped.

    ``current`` only needs to cover the races in the batch. The batch is counted first, so that its wide rows
    are sorted only once, in tasks of bounded size. Heavily duplicated laps are still deduplicated before any shuffle.
    """
    incoming = batch.where(has_lap_key())
    row_count, max_group_size = (
        incoming.groupBy(*ENTRY_KEY)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_group_size > get_max_group_rows(batch.sparkSession):
        incoming = transform_by_group_size(
            incoming.select(*STAGED_LAPS), ENTRY_KEY, lambda df: df, latest_laps
        )
    if current is None:
        return latest_laps(
            repartition_by_row_count(incoming, ENTRY_KEY, row_count)
        ).withColumn("action", lit("inserted"))
    existing = _get_update_candidates(current, incoming).select(*STAGED_LAPS)
    candidates = incoming.withColumn("is_stored", lit(False)).unionByName(
        existing.withColumn("is_stored", lit(True))
    )
    action = when(bool_or("is_stored"), "updated").otherwise("inserted").alias("action")
    # is_stored is the final tie-breaker, so an existing row takes precedence over an identical incoming row.
    latest = _get_max_row_per_key(
        repartition_by_row_count(candidates, ENTRY_KEY, row_count),
        LAP_KEY,
        (*_PRECEDENCE_COLUMNS, "is_stored"),
        action,
    )
    return latest.where(~col("is_stored")).select(*STAGED_LAPS, "action")


def get_tracked_values_by_load(staged: DataFrame) -> DataFrame:
    """Return one row per lap and load with its number of ``copies``, ``tracked`` values and ``previous`` values."""
    order_columns = _get_precedence_prefix(TRACKED_COLUMNS)[1:]
    copy_count = count("*").alias("copies")
    return (
        _get_max_row_per_key(
            staged.where(has_lap_key()),
            (*LAP_KEY, "loaded_at"),
            order_columns,
            copy_count,
        )
        .select(
            *LAP_KEY, "loaded_at", "copies", struct(*TRACKED_COLUMNS).alias("tracked")
        )
        .withColumn("previous", lag("tracked").over(_load_order_window()))
    )


def build_revision_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each lap's time, position, compound and validity."""
    versions = get_tracked_values_by_load(staged).where(
        ~col("tracked").eqNullSafe(col("previous"))
    )
    return versions.select(
        *LAP_KEY,
        row_number().over(_load_order_window()).alias("version_number"),
        "tracked.*",
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(_load_order_window()).alias("valid_to"),
    )


def _get_update_candidates(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the current laps whose key hash matches an incoming lap. Rare false positives cause no update.

    Most incoming laps are new. Filtering them out first, using only key hashes, avoids shuffling the current rows.
    """
    current = with_key_hash(current, LAP_KEY)
    incoming_hashes = with_key_hash(incoming, LAP_KEY).select("key_hash").distinct()
    return matching(
        current,
        materialize_lookup(matching(current.select("key_hash"), incoming_hashes)).rows,
    )


def _load_order_window() -> WindowSpec:
    """Return a per-lap window ordered by load time. Its input is already deduplicated to one row per lap and load."""
    return Window.partitionBy(*LAP_KEY).orderBy("loaded_at")


def _get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    max_rows = df.groupBy(*key).agg(
        F.max(struct(*order_columns)).alias("winner"), *aggregates
    )
    return max_rows.select("*", "winner.*").drop("winner")


def _get_precedence_prefix(columns: Sequence[str]) -> Sequence[str]:
    """Return the precedence columns up to the last requested one. Later columns can't affect the requested values."""
    return _PRECEDENCE_COLUMNS[: max(map(_PRECEDENCE_COLUMNS.index, columns)) + 1]


def _get_top_values_with_tie_flag(
    parsed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each lap's top row by the leading precedence columns, flagging ties with different values."""
    sort_keys = [
        coalesce(unix_micros("loaded_at"), lit(_MIN_LOAD_TIME_SENTINEL)),
        *map(_double_sort_key, _LEADING_PRECEDENCE_COLUMNS[1:]),
    ]
    values = struct(*columns).alias("values")
    max_values = F.max(struct(*sort_keys, values))["values"]
    min_values = F.min(struct(*(-sort_key for sort_key in sort_keys), values))["values"]
    # Filtering on this condition before the aggregation would make Spark parse the key and load time twice.
    is_valid_lap = bool_or(has_required_values() & has_lap_key())
    return (
        parsed.groupBy(*LAP_KEY)
        .agg(
            max_values.alias("values"),
            (max_values != min_values).alias("is_tied"),
            is_valid_lap.alias("is_lap"),
        )
        .where("is_lap")
        .select(*LAP_KEY, "values.*", "is_tied")
    )


def _double_sort_key(name: str) -> Column:
    """Return a sort key for a staged double, with null lowest and NaN highest. Negating it reverses the order."""
    return coalesce(nanvl(name, lit(float("inf"))), lit(float("-inf")))
