"""Self-join rows within each group, for results that need every pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, struct

from lapforge.operators.joins import join_lookup

BLOCK_SIZE = 256


def generate_pairs_within_groups(
    df: DataFrame, group_by: Sequence[str], member_col: str
) -> DataFrame:
    """Return one row per pair within a group: the grouping columns, and the other columns as structs ``a`` and ``b``.

    ``a`` has the lower ``member_col``. A large group is hashed into blocks of about ``BLOCK_SIZE`` members
    and each pair of blocks gets its own join key, which distributes the group's pairs across all tasks.
    """
    group_sizes = df.groupBy(*group_by).count().where(col("count") > 1)
    members = join_lookup(df, group_sizes, group_by, "inner")
    payload = struct(*(name for name in df.columns if name not in group_by))
    num_blocks = ceil(col("count") / BLOCK_SIZE).cast("int")
    block_id = pmod(F.hash(member_col), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    left = members.select(
        *group_by,
        payload.alias("a"),
        block_id.alias("block_a"),
        all_block_ids.alias("block_b")
    )
    right = members.select(
        *group_by,
        payload.alias("b"),
        all_block_ids.alias("block_a"),
        block_id.alias("block_b")
    )
    return (
        left.join(right.hint("merge"), [*group_by, "block_a", "block_b"])
        .where(col("a")[member_col] < col("b")[member_col])
        .select(*group_by, "a", "b")
    )
