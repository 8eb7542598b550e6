"""Repartition to parallelize small single-file inputs and to limit the rows per task for large inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

FEW_SPLITS_THRESHOLD = 4
TASKS_PER_SPLIT = 8

ROWS_PER_TASK = "spark.lapforge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def repartition_small_scan(df: DataFrame, key: str = "driver") -> DataFrame:
    """Repartition a scan with so few input splits that most cores would be idle while its columns are cast.

    A downstream step whose grouping columns include the key reuses this shuffle. A scan with enough splits
    is returned unchanged, so that its data is reduced before it is shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    if not 0 < num_splits <= min(num_cores // 2, FEW_SPLITS_THRESHOLD):
        return df
    return df.repartition(min(num_cores, num_splits * TASKS_PER_SPLIT), key)


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key into partitions of about ``spark.lapforge.rowsPerTask`` rows, given the total ``row_count``.

    AQE sizes partitions by compressed bytes, ignores row fan-out after the shuffle, and never exceeds the
    configured partition count. It chooses the count only when no more partitions than cores are needed.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        df.repartition(num_partitions, *key)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df.repartition(*key)
    )
