"""Joins between a large, possibly skewed DataFrame and a lookup with one row per key.

All joins use null-safe equality. This lets null keys match, and it gives both inputs a shuffle
that no adjacent aggregate or window reuses. Adaptive query execution (AQE) splits a skewed partition only
in a join of that shape; with plain equality, a join next to an aggregate on the same key keeps the hot
key in one task.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    to_json,
    xxhash64,
)

from lapforge.functions.columns import all_of
from lapforge.operators.lineage import materialize, run_with_metrics

MAX_BROADCAST_BYTES = "spark.lapforge.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Conservative size estimate for a fixed-width value in a hash table.
_BYTES_PER_VALUE = 16


class MaterializedLookup(NamedTuple):
    """The materialized small side of a join, with its row count and observed metrics."""

    rows: DataFrame
    size: int
    measured: dict[str, Any]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``rows`` with a null-safe join."""
    return _null_safe_join(rows, lookup, on, how).drop(*map(_right_key_alias, on))


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, using a null-safe semi-join on all columns of ``keys``."""
    return _null_safe_join(rows, keys, keys.columns, "left_semi")


def excluding(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using a null-safe anti-join on all columns of ``keys``."""
    return _null_safe_join(rows, keys, keys.columns, "left_anti")


def with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``key_hash`` column, which is much cheaper to broadcast than the full key. Collisions are possible."""
    return rows.withColumn("key_hash", xxhash64(*key))


def materialize_lookup(lookup: DataFrame, **metric_exprs: Column) -> MaterializedLookup:
    """Materialize a lookup for joining to a large table, and add a broadcast hint if it is small enough.

    AQE would detect the small side only after it has started shuffling the large one.
    Lookups larger than ``spark.lapforge.maxBroadcastBytes`` use a regular shuffle join.
    """
    max_bytes = int(
        lookup.sparkSession.conf.get(
            MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    rows, metrics = run_with_metrics(
        materialize,
        lookup,
        size=count("*"),
        bytes=F.sum(_estimate_row_bytes(lookup)),
        **metric_exprs,
    )
    can_broadcast = (metrics["bytes"] or 0) <= max_bytes
    return MaterializedLookup(
        broadcast(rows) if can_broadcast else rows, metrics["size"], metrics
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = lit(_BYTES_PER_VALUE * len(rows.columns))
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    return row_bytes


def _null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    renamed = other.withColumnsRenamed({key: _right_key_alias(key) for key in on})
    return rows.join(
        renamed,
        all_of(col(key).eqNullSafe(col(_right_key_alias(key))) for key in on),
        how,
    )


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"
