"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median

from lapforge.functions.columns import all_not_null
from lapforge.operators.groups import transform_by_group_size
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.operators.ordered import sum_aggregate, with_preceding_aggregates


def aggregate_with_medians(
    df: DataFrame, group_by: Sequence[str], *agg_exprs: Column, **medians: str
) -> DataFrame:
    """Compute ``agg_exprs`` and exact medians per group. ``medians`` maps output names to input columns.

    Spark's ``median`` buffers a group's values in the memory of one task, so it is used only for groups
    that fit. Medians ignore nulls and average the two middle values when the count is even.
    """

    def aggregate_in_memory(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*group_by).agg(
            *agg_exprs,
            *(median(column).alias(name) for name, column in medians.items())
        )

    def aggregate_by_value_counts(subset: DataFrame) -> DataFrame:
        result = (
            subset.groupBy(*group_by).agg(*agg_exprs)
            if agg_exprs
            else subset.select(*group_by).distinct()
        )
        for name, column in medians.items():
            result = join_lookup(
                result,
                _median_from_value_counts(subset, group_by, column, name),
                group_by,
            )
        return result

    return transform_by_group_size(
        df, group_by, aggregate_in_memory, aggregate_by_value_counts
    )


def _median_from_value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count each distinct value, then average the values at which the cumulative count crosses the midpoint."""
    value_counts = materialize(
        df.where(all_not_null(value_col)).groupBy(*group_by, value_col).count()
    )
    midpoints = value_counts.groupBy(*group_by).agg((F.sum("count") / 2).alias("half"))
    cumulative_counts = with_preceding_aggregates(
        value_counts, group_by, [value_col], below=sum_aggregate(col("count"))
    )
    return (
        join_lookup(cumulative_counts, midpoints, group_by)
        .where(col("half").between(col("below"), col("below") + col("count")))
        .groupBy(*group_by)
        .agg(avg(value_col).alias(output_col))
    )
