"""Shard assignment by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding a shard
moves an even share of rows into it from every existing shard, and no other rows move.

Every row gets its own slot, including duplicate rows, and null is a valid key. Shard assignment does not
depend on the text or its length, and other columns are preserved regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lapforge.llm.offsets import with_offset

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_HALF = (1 << 32) - 1
# A key jumps about ln(num_shards) times. Even with 2 ** 31 shards, the probability of this many jumps is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key: its last pseudo-random jump target below ``num_shards``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def build_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return struct(
            rng_state.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        stride = float(1 << 31) / (shiftrightunsigned(acc.random, 33) + 1)
        next_state = build_state(
            _next_random(acc.random), acc.target, floor((acc.target + 1) * stride)
        )
        return when(acc.target < num_shards, next_state).otherwise(acc)

    zero = lit(0).cast("long")
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(
        jumps,
        build_state(_next_random(key), zero, zero),
        jump,
        lambda acc: acc.shard.cast("int"),
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an integer key moves no rows."""
    return jump_hash(_key_hash(key), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``. Slots are consecutive from 0 within a shard.

    Slots are ordered by a hash of ``doc_id``, so each shard has the same pseudo-random order on every run.
    Rows with the same id are ordered by text. A shard does not need to fit in one task.
    """
    sharded = docs.select(
        struct("*").alias("row"), shard_for_key(key, num_shards).alias("shard")
    )
    order_by = [xxhash64(lit("slot"), "row.doc_id"), col("row.doc_id"), col("row.text")]
    numbered = with_offset(
        sharded,
        "shard",
        order_by,
        lit(1),
        even_groups=num_shards if key == "doc_id" else 1,
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("offset"))
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory, with each file sorted by slot, and read it back."""
    sharded = assign_shards(docs, num_shards, key)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def _key_hash(key: Column | str) -> Column:
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def _next_random(rng_state: Column) -> Column:
    """Compute ``rng_state * _MULTIPLIER + 1`` modulo 2 ** 64, in 32-bit halves to avoid overflow in ANSI mode."""
    high = shiftright(rng_state, 32)
    low = rng_state.bitwiseAND(_LOW_HALF)
    # Treating the lower half as signed keeps both halves of the multiplier below 2 ** 31 in magnitude.
    factor_high, factor_low = divmod(_MULTIPLIER + (1 << 31), 1 << 32)
    factor_low -= 1 << 31
    lower = low * factor_low + 1
    upper = (high * factor_low).bitwiseAND(_LOW_HALF) + (low * factor_high).bitwiseAND(
        _LOW_HALF
    )
    return shiftleft(upper + shiftright(lower, 32), 32).bitwiseOR(
        lower.bitwiseAND(_LOW_HALF)
    )
