"""Helpers for adding keys, unioning, ranking and deduplicating rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column
from parcelloom.functions.contacts import normalize_email
from parcelloom.functions.periods import timestamp_ntz_lit


def with_email_key(
    df: DataFrame, email_col: str, output_col: str = "email_key"
) -> DataFrame:
    """Drop rows with a null or blank email and add the normalized email as `output_col`."""
    return df.filter(F.trim(email_col) != "").withColumn(
        output_col, normalize_email(email_col)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null.

    Grouping the union by a key compares several tables in one shuffle, with map-side aggregation
    of each table. Outer joins would need a shuffle each and fan out on duplicate keys.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_placeholder_groups(
    spark: SparkSession, key: str, values: Sequence
) -> DataFrame:
    """Create one row per `key` value, to union with the data so reports include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `position`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit`), so large groups
    do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by`. Nulls rank lowest."""
    window = Window.partitionBy(*keys).orderBy(*[as_column(c).desc() for c in order_by])
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def first_event(
    df: DataFrame,
    key: str,
    time: str,
    *,
    after: date,
    until: date,
    where: Column | None = None
) -> DataFrame:
    """Return each key's earliest `time` among rows matching `where`, if it is in `(after, until]`.

    The date filter is applied after aggregation, so a matching event before the range excludes
    the key.
    """
    events = df if where is None else df.filter(where)
    earliest = events.groupBy(key).agg(F.min(time).alias(time))
    return earliest.filter(
        (F.col(time) > timestamp_ntz_lit(after))
        & (F.col(time) <= timestamp_ntz_lit(until))
    )
