"""Order-dependent calculations over groups that are too large for one task.

A standard window function processes a whole group in one task. These operators split each group
into ordered blocks, such as days. Blocks are processed in parallel, and only one summary row per
block is needed to propagate the result to later blocks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName
from parcelloom.functions.periods import truncate_to_day, epoch_seconds, add_interval
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import union_by_name
from parcelloom.workspace import materialize

# Aggregation type -> (aggregate function, combiner for the prior-block and current-block results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda prior, current: F.zeroifnull(prior) + F.zeroifnull(current)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def day_block(time: ColumnOrName) -> Column:
    """Return a block ID per calendar day, for rows ordered by `time`."""
    return F.unix_date(truncate_to_day(time))


def with_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order_by` into similarly sized blocks and add their ID as `block`.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    values: Mapping[str, Column],
    how: Literal["sum", "max", "min"] = "sum",
    *,
    overall: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add a running aggregate column for each entry in `values`.

    The aggregate includes the current row by default. With `exclusive`, it covers strictly earlier
    rows only, and `order_by` must be a single integer column. With `overall`, the aggregate of the
    whole group is also added as `<name>_overall`. `block` must be non-decreasing along `order_by`.
    Null keys form their own group.
    """
    aggregate, combine = _RUNNING_AGGREGATES[how]
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    keyed_df = df.withColumns(
        {"_slice": F.struct(*keys, block.alias("_block")), **values}
    )

    group_window = Window.partitionBy(*[f"_slice.{key}" for key in keys])
    prior_blocks = group_window.orderBy("_slice._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_aggs = {
        f"_carried_{name}": aggregate(name).over(prior_blocks) for name in values
    }
    totals = {
        f"{name}_overall": aggregate(name).over(group_window)
        for name in values
        if overall
    }
    summaries = (
        keyed_df.groupBy("_slice")
        .agg(*[aggregate(name).alias(name) for name in values])
        .withColumns(prior_aggs | totals)
        .drop(*values)
        .dropna(how="all", subset=[*prior_aggs, *totals])
    )

    block_window = Window.partitionBy("_slice").orderBy(*order_by)
    if exclusive:
        frame = block_window.rangeBetween(Window.unboundedPreceding, -1)
    else:
        frame = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_aggs = {
        name: combine(F.col(f"_carried_{name}"), aggregate(name).over(frame))
        for name in values
    }
    return (
        keyed_df.join(summaries, "_slice", "left")
        .withColumns(running_aggs)
        .drop("_slice", *prior_aggs)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Left-join each row to the nearest right row in time with the same join key.

    `backward` matches the latest right row at or before the left timestamp, breaking ties by the
    greatest values in the other columns. `forward` matches the earliest at or after it, breaking
    ties by the least. The cost is linear in the input sizes, as no candidate pairs are generated.
    """
    backward = direction == "backward"
    payload = [right_time, *[c for c in right.columns if c not in (*keys, right_time)]]
    timeline = union_by_name(
        left.withColumns({"_at": F.col(left_time), "_is_left": F.lit(True)}),
        right.dropna(subset=[*keys, right_time]).select(
            *keys, F.col(right_time).alias("_at"), F.struct(*payload).alias("_right")
        ),
    )
    matched = with_running_aggregates(
        timeline,
        keys,
        [F.asc("_at") if backward else F.desc("_at"), F.asc_nulls_first("_is_left")],
        day_block("_at") if backward else -day_block("_at"),
        {"_nearest": F.col("_right")},
        "max" if backward else "min",
    )
    return matched.filter("_is_left").select(*left.columns, "_nearest.*")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact per-group quantiles of numeric column `value`, named by the keys of `levels`.

    Each quantile is the smallest value whose cumulative share of the non-null values is at least
    the given fraction. The `rows` and `values` columns hold the row count and non-null count.
    """
    value_col = F.col(value)
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("rows"))
    # Log-scale blocks about 1.5% wide: a few thousand cover every magnitude, regardless of unit.
    block = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col.cast("double"))) * 64)
    counts = {"reached": F.when(value_col.isNotNull(), F.col("rows")).otherwise(0)}
    cumulative_df = with_running_aggregates(
        histogram, keys, [value], block, counts, overall=True
    )

    def quantile(level: Fraction) -> Column:
        meets_level = (
            F.col("reached") * level.denominator
            >= F.col("reached_overall") * level.numerator
        )
        return F.min(F.when(meets_level, value_col))

    return cumulative_df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.max("reached_overall").alias("values"),
        *[quantile(level).alias(name) for name, level in levels.items()],
    )


def sessionize(df: DataFrame, key: str, time: str, gap: timedelta) -> DataFrame:
    """Add `session_start`, the earliest timestamp in each row's session.

    A row starts a new session if it is more than `gap` after the key's previous row. Rows are
    grouped into time buckets of length `gap`. A bucket cannot span two sessions, so only buckets
    need sorting, and their number per key is bounded by the time range. `key` and `time` must be
    non-null.
    """
    time_bucket = F.floor(epoch_seconds(time) / int(gap.total_seconds()))
    bucketed_df = df.withColumn("_slot", time_bucket)
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    continues_session = F.col("first") <= add_interval(
        F.lag("last").over(bucket_window), gap
    )
    session_starts = (
        bucketed_df.groupBy(key, "_slot")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .withColumn("opened", F.when(continues_session, None).otherwise(F.col("first")))
        .select(
            key, "_slot", F.max("opened").over(bucket_window).alias("session_start")
        )
    )
    return lookup_join(bucketed_df, session_starts, [key, "_slot"]).drop("_slot")
