"""Declarative data quality checks, and reports that count and locate their failures.

Each report takes ``tables``, a mapping of model name to DataFrame, and a suite of checks per model. All
checks of the same type on a table share a single scan.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from lapforge.functions.columns import any_of, null_as_false, all_not_null
from lapforge.schemas import RACE_KEY


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only ``values`` or null, optionally limited to rows matching the SQL predicate ``where``."""

    column: str
    values: Sequence[str | int]
    where: str = "true"

    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows and never evaluates to null."""
        return (
            null_as_false(expr(self.where))
            & all_not_null(self.column)
            & ~col(self.column).isin(list(self.values))
        )


@dataclass(frozen=True)
class TableChecks:
    """Checks for one table: key uniqueness (nulls compare equal) and column-level checks."""

    model: str
    unique_key: Sequence[str]
    not_null: Sequence[str] = ()
    accepted_values: Sequence[AcceptedValues] = ()

    def columns_read(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` that the checks and their reports may read."""
        predicate_tokens = (
            re.findall(r"\w+", f"{check.column} {check.where}".lower())
            for check in self.accepted_values
        )
        referenced_names = {
            *RACE_KEY,
            "loaded_at",
            *self.unique_key,
            *self.not_null,
        }.union(*predicate_tokens)
        return [column for column in columns if column in referenced_names]


Tables = Mapping[str, DataFrame]
Suite = Sequence[TableChecks]


def report(tables: Tables, suite: Suite) -> DataFrame:
    """Return one row per check. ``failures`` counts duplicate keys, rows with nulls, or distinct rejected values."""
    results = [
        _count_key_and_null_failures(tables[checks.model], checks) for checks in suite
    ]
    results += [
        _count_value_failures(tables[checks.model], checks)
        for checks in suite
        if checks.accepted_values
    ]
    return _union_by_name(results).withColumn("passed", col("failures") == 0)


def duplicate_keys(tables: Tables, suite: Suite) -> DataFrame:
    """Return each table's duplicate keys, with their row counts and distinct load counts."""
    key_columns = dict.fromkeys(
        column for checks in suite for column in checks.unique_key
    )
    return (
        _union_by_name(
            tables[checks.model].select(
                _model_name_column(checks), *checks.unique_key, "loaded_at"
            )
            for checks in suite
        )
        .groupBy("model", *key_columns)
        .agg(count("*").alias("row_count"), count_distinct("loaded_at").alias("loads"))
        .where(col("row_count") > 1)
    )


def null_failures(tables: Tables, suite: Suite) -> DataFrame:
    """Return null and total row counts for each table, checked column and race that contains nulls."""

    def count_nulls_by_race(checks: TableChecks) -> DataFrame:
        null_counts = map_from_arrays(
            lit(list(checks.not_null)), array(*map(_null_count, checks.not_null))
        )
        by_race = tables[checks.model].groupBy(*RACE_KEY)
        return by_race.agg(
            _model_name_column(checks),
            null_counts.alias("nulls"),
            count("*").alias("race_rows"),
        )

    return (
        _union_by_name(
            count_nulls_by_race(checks) for checks in suite if checks.not_null
        )
        .select("*", explode("nulls").alias("column_name", "null_rows"))
        .where(col("null_rows") > 0)
        .select("model", "column_name", *RACE_KEY, "null_rows", "race_rows")
    )


def rejected_values(tables: Tables, suite: Suite) -> DataFrame:
    """Return each value that fails an accepted-values check, with the number of affected rows and races."""
    return (
        _union_by_name(
            _find_rejected_values(tables[checks.model], checks)
            for checks in suite
            if checks.accepted_values
        )
        .groupBy("model", "check_index", "column_name", "rejected_value")
        .agg(count("*").alias("row_count"), count_distinct(*RACE_KEY).alias("races"))
        .drop("check_index")
    )


def _count_key_and_null_failures(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Count duplicate keys and nulls in the same per-key aggregation, so the not-null checks need no extra scan."""
    null_counts = (
        _null_count(column).alias(f"nulls_in_{column}") for column in checks.not_null
    )
    counts_by_key = df.groupBy(*checks.unique_key).agg(
        count("*").alias("copies"), *null_counts
    )
    result_structs = [_check_result_struct("unique", "*", count_if(col("copies") > 1))]
    result_structs += [
        _check_result_struct("not_null", column, F.sum(f"nulls_in_{column}"))
        for column in checks.not_null
    ]
    return _aggregate_check_results(counts_by_key, checks, result_structs)


def _count_value_failures(df: DataFrame, checks: TableChecks) -> DataFrame:
    invalid_values = (
        _find_rejected_values(df, checks)
        .select("check_index", "rejected_value")
        .distinct()
    )
    result_structs = [
        _check_result_struct(
            "accepted_values", check.column, count_if(col("check_index") == index)
        )
        for index, check in enumerate(checks.accepted_values)
    ]
    return _aggregate_check_results(invalid_values, checks, result_structs)


def _find_rejected_values(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Return one row per input row and failed accepted-values check."""
    failure_conditions = [check.is_broken() for check in checks.accepted_values]
    check_structs = [
        struct(
            lit(index).alias("check_index"),
            lit(check.column).alias("column_name"),
            when(failure_conditions[index], col(check.column).cast("string")).alias(
                "rejected_value"
            ),
        )
        for index, check in enumerate(checks.accepted_values)
    ]
    failing_rows = df.where(any_of(failure_conditions))
    return failing_rows.select(
        _model_name_column(checks), *RACE_KEY, inline(array(*check_structs))
    ).where(all_not_null("rejected_value"))


def _check_result_struct(check_name: str, column_name: str, failures: Column) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(column_name).alias("column_name"),
        coalesce(failures, lit(0)).alias("failures"),
    )


def _aggregate_check_results(
    df: DataFrame, checks: TableChecks, result_structs: Sequence[Column]
) -> DataFrame:
    return df.agg(array(*result_structs).alias("outcomes")).select(
        _model_name_column(checks), inline("outcomes")
    )


def _null_count(column: str) -> Column:
    return count_if(isnull(column))


def _model_name_column(checks: TableChecks) -> Column:
    return lit(checks.model).alias("model")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
