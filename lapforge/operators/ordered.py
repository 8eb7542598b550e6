"""Row numbers, ranks and running aggregates within groups of any size.

An oversized group is range-partitioned into slices. Each slice runs its own window, and the result is
merged with the partial aggregates of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
)

from lapforge.operators.groups import transform_by_group_size, get_max_group_rows
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.operators.lineage import materialize
from lapforge.session import SHUFFLE_PARTITIONS

Order = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate with mergeable partial results: its input, aggregate and merge functions, and empty-input value."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None = None

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate over a window, falling back to ``empty`` for an empty frame."""
        return coalesce(self.aggregate(self.value).over(window), lit(self.empty))


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(value, F.sum, lambda left, right: left + right, empty=0)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum that is null for empty input."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum that is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add each aggregate over the group's rows before the current row. ``order_by`` must be unique within a group."""
    window = _preceding_rows_window(group_by, order_by)
    return transform_by_group_size(
        rows,
        group_by,
        ordinary=lambda subset: subset.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        ),
        oversized=lambda subset: _aggregate_preceding_in_slices(
            subset, group_by, order_by, aggregates
        ),
    )


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    largest_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. Ties are broken arbitrarily.

    Pass ``largest_group_size``, if known, to skip the counting pass when every group fits in one task.
    """

    def number_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )

    def number_in_slices(subset: DataFrame) -> DataFrame:
        # The ID is a tiebreaker that lets many identical rows span slices; checkpointing keeps it stable on retries.
        with_row_id = materialize(
            subset.withColumn("_row", monotonically_increasing_id())
        )
        preceding_counts = _aggregate_preceding_in_slices(
            with_row_id,
            group_by,
            [*order_by, "_row"],
            {output_col: sum_aggregate(lit(1))},
        )
        return preceding_counts.withColumn(
            output_col, (col(output_col) + 1).cast("int")
        ).drop("_row")

    if largest_group_size is not None and largest_group_size <= get_max_group_rows(
        rows.sparkSession
    ):
        return number_with_window(rows)
    return transform_by_group_size(rows, group_by, number_with_window, number_in_slices)


def with_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank by ``value_col`` within its group. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    order_by = desc(value_col) if descending else asc(value_col)

    def rank_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col, rank().over(Window.partitionBy(*group_by).orderBy(order_by))
        )

    def rank_by_value_counts(subset: DataFrame) -> DataFrame:
        value_counts = subset.groupBy(*group_by, value_col).count()
        preceding_counts = _aggregate_preceding_in_slices(
            value_counts,
            group_by,
            [order_by],
            {output_col: sum_aggregate(col("count"))},
        )
        return join_lookup(
            subset,
            preceding_counts.select(
                *group_by,
                value_col,
                (col(output_col) + 1).cast("int").alias(output_col)
            ),
            [*group_by, value_col],
        )

    return transform_by_group_size(
        rows, group_by, rank_with_window, rank_by_value_counts
    )


def _aggregate_preceding_in_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    # Use a fixed partition count, because AQE would coalesce slices of duplicate rows, which compress extremely well.
    spark = rows.sparkSession
    num_slices = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    # Range bounds are sampled, so checkpoint the slice IDs to keep them consistent across both reads.
    sliced = materialize(
        rows.repartitionByRange(num_slices, *group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = [*group_by, "_slice"]

    preceding_slices_window = _preceding_rows_window(group_by, ["_slice"])
    prefix_aggregates = (
        sliced.groupBy(*slice_key)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg._replace(value=col(name)).over(preceding_slices_window)
                for name, agg in aggregates.items()
            }
        )
    )

    within_slice_window = _preceding_rows_window(slice_key, order_by)
    merged_columns = {
        name: agg.merge(col(name), agg.over(within_slice_window))
        for name, agg in aggregates.items()
    }
    joined = join_lookup(
        sliced, materialize_lookup(prefix_aggregates).rows, slice_key
    ).repartitionById(num_slices, "_slice")
    return joined.withColumns(merged_columns).drop("_slice")


def _preceding_rows_window(group_by: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
