"""Handle skew by choosing an execution plan based on group size.

Nearly every race has a few hundred laps and is best served by a plain window or aggregate, while a
very large race, a venue or a season may hold a large share of the table. Operators count rows first and
use the more expensive plan, which spreads one group over many tasks, only for oversized groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapforge.operators.joins import excluding, matching, materialize_lookup

MAX_GROUP_ROWS = "spark.lapforge.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def split_by_group_size(
    df: DataFrame, group_by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``max_rows`` rows and larger groups (``None`` if there are none).

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    oversized_groups = (
        df.groupBy(*group_by).count().where(col("count") > max_rows).drop("count")
    )
    if oversized_groups.isEmpty():
        return df, None
    oversized_keys = materialize_lookup(oversized_groups).rows
    return excluding(df, oversized_keys), matching(df, oversized_keys)


def transform_by_group_size(
    df: DataFrame, group_by: Sequence[str], ordinary: Transform, oversized: Transform
) -> DataFrame:
    """Apply ``ordinary`` to the groups that fit in one task and ``oversized`` to the rest, then union the results."""
    small_df, large_df = split_by_group_size(
        df, group_by, get_max_group_rows(df.sparkSession)
    )
    return (
        ordinary(small_df)
        if large_df is None
        else ordinary(small_df).unionByName(oversized(large_df))
    )
