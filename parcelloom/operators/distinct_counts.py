"""Exact distinct counts over overlapping groups, without shuffling a copy of a row per group."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelloom.functions.periods import shift_months
from parcelloom.operators.records import create_placeholder_groups, union_by_name


def _distinct_occurrences(
    df: DataFrame, group_cols: Sequence[str], count_cols: Mapping[str, str]
) -> DataFrame:
    """Deduplicate counted values within each group. Each row has exactly one non-null counted column."""

    def mask_other_columns(target: str) -> Column:
        return F.struct(
            *[
                F.when(F.lit(n == target), F.col(c)).alias(n)
                for n, c in count_cols.items()
            ]
        )

    exploded = df.select(
        *group_cols, F.inline(F.array(*map(mask_other_columns, count_cols)))
    )
    return exploded.dropna(how="all", subset=list(count_cols)).distinct()


def _cube_cells(dimensions: Sequence[str]) -> Column:
    """Build an array of the cube cells a row belongs to, one per grouping set."""
    bitmasks = {name: 1 << i for i, name in enumerate(reversed(dimensions))}
    cells = [
        F.struct(
            F.lit(grouping_id).alias("totalled"),
            *[
                F.when(F.lit(not grouping_id & bitmasks[d]), F.col(d)).alias(d)
                for d in dimensions
            ],
        )
        for grouping_id in range(2 ** len(dimensions))
    ]
    return F.array(*cells)


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], count_cols: Mapping[str, str]
) -> DataFrame:
    """Count distinct values per subset of `dimensions`; `count_cols` maps output to input columns.

    `totalled` is a bitmask of the rolled-up dimensions, with the first as the highest bit, like
    SQL's `grouping_id`. The grand total is always included. `DataFrame.cube` would shuffle a copy of
    each row per grouping set; repartitioning by counted value first lets each value's cells be
    expanded and deduplicated within one task.
    """
    cells = (
        _distinct_occurrences(df, dimensions, count_cols)
        .repartition(*count_cols)
        .select(*count_cols, F.inline(_cube_cells(dimensions)))
        .distinct()
    )
    grand_total = create_placeholder_groups(
        df.sparkSession, "totalled", [2 ** len(dimensions) - 1]
    )
    return (
        union_by_name(cells, grand_total)
        .groupBy("totalled", *dimensions)
        .agg(*[F.count(name).alias(name) for name in count_cols])
    )


def rolling_distinct(
    df: DataFrame,
    month_col: str,
    count_cols: Mapping[str, str],
    reported: Sequence[date],
    months: int,
) -> DataFrame:
    """Count distinct values over a rolling window of `months` ending with each `reported` month.

    Months, including those in `month_col`, are represented by their first day. Each occurrence is
    counted until it leaves the window or the value occurs again. A value's intervals never overlap,
    so the counts can be summed.
    """
    start_month = shift_months(min(reported), 1 - months)
    in_range_df = df.filter(F.col(month_col).between(start_month, max(reported)))
    next_occurrence = F.lead(month_col).over(
        Window.partitionBy(*count_cols).orderBy(month_col)
    )
    interval_end = F.least(
        F.add_months(month_col, months - 1), F.add_months(next_occurrence, -1)
    )
    intervals = (
        _distinct_occurrences(in_range_df, [month_col], count_cols)
        .withColumn("until", interval_end)
        .groupBy(month_col, "until")
        .agg(*[F.count(name).alias(name) for name in count_cols])
    )
    covered_months = F.sequence(month_col, "until", F.make_ym_interval(months=F.lit(1)))
    month_spine = create_placeholder_groups(df.sparkSession, month_col, reported)
    return (
        union_by_name(
            intervals.withColumn(month_col, F.explode(covered_months)), month_spine
        )
        .filter(F.col(month_col).isin(*reported))
        .groupBy(month_col)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )
