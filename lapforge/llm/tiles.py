"""Distribute the pairwise comparisons of a group that is too large for one task and cannot be partitioned further."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapforge.operators.joins import join_lookup, materialize_lookup


def with_tile(
    df: DataFrame,
    group_col: str,
    id_col: str,
    weight: Column,
    capacity: int,
    *exemptions: Column
) -> DataFrame:
    """Replicate rows into tiles of at most roughly ``capacity``, so every pair of rows in a group shares a ``tile``.

    A group within capacity is a single tile. A larger group is hashed into chunks, and each pair of chunks
    forms a tile. Two rows that match the same condition in ``exemptions`` need not share a tile. Rows matching
    the condition with the highest total weight in the group go into separate chunks that are not paired with
    each other, so they add only linearly to the work.
    """
    exempt_weights = array(
        *(F.sum(when(condition, weight).otherwise(0)) for condition in exemptions)
    )
    max_exempt_weight = array_max(exempt_weights)
    chunk_counts = df.groupBy(group_col).agg(
        array_position(exempt_weights, max_exempt_weight)
        .cast("int")
        .alias("condition"),
        ceil((F.sum(weight) - max_exempt_weight) * 2 / capacity).alias("open"),
        ceil(max_exempt_weight * 2 / capacity).alias("settled"),
    )
    num_regular_chunks = col("open")
    num_exempt_chunks = col("settled")
    row_hash = xxhash64(id_col, group_col)
    oversized_groups = materialize_lookup(
        chunk_counts.where(num_regular_chunks + num_exempt_chunks > 2)
    ).rows

    is_exempt = element_at(array(*exemptions), col("condition"))
    chunk = when(
        is_exempt, num_regular_chunks + pmod(row_hash, num_exempt_chunks)
    ).otherwise(pmod(row_hash, num_regular_chunks))
    num_partners = coalesce(
        when(is_exempt, num_regular_chunks).otherwise(
            num_regular_chunks + num_exempt_chunks
        ),
        lit(1),
    )
    return (
        join_lookup(df, oversized_groups, [group_col])
        .where(num_partners > 0)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .where(~chunk.eqNullSafe(col("partner")))
        .select(
            *df.columns,
            xxhash64(
                group_col, least(chunk, "partner"), greatest(chunk, "partner")
            ).alias("tile")
        )
    )
