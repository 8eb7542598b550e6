"""Running totals in hash order, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.session import SHUFFLE_PARTITIONS

_SLICES_PER_TASK = 4


def with_offset(
    df: DataFrame,
    group_col: str,
    order_by: list[Column],
    weight: Column,
    even_groups: int = 1,
) -> DataFrame:
    """Add ``offset``, the total weight of the preceding rows in the group.

    ``order_by`` must start with a uniform 64-bit hash, which range-partitions each group into slices without
    sampling. Each slice computes its own windowed sum and adds the total of the preceding slices. Fewer slices
    are needed if the rows are known to be spread evenly over ``even_groups`` groups. ``df`` is read twice.
    """
    num_slices = (
        _SLICES_PER_TASK
        * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        // even_groups
        + 1
    )
    sliced = df.withColumn(
        "slice", shiftright((shiftright(order_by[0], 32) + (1 << 31)) * num_slices, 32)
    )
    slice_totals = sliced.groupBy(group_col, "slice").agg(F.sum(weight).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - col("total")
    slice_offsets = materialize_lookup(
        slice_totals.select(group_col, "slice", preceding_total.alias("offset"))
    ).rows

    running_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("offset") + F.sum(weight).over(running_window) - weight
    return (
        join_lookup(sliced, slice_offsets, [group_col, "slice"])
        .withColumn("offset", offset)
        .drop("slice")
    )
