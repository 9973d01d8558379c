"""Classifying entities and reporting shares of a total."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.functions.measures import percentage, rounded_ratio
from parcelloom.functions.places import department, is_masked

MIXED = "Mixed"
OTHER = "Other"


def with_percentage(counts: DataFrame, count_col: str, scale: int = 2) -> DataFrame:
    """Add each row's `percentage` of the `count_col` total, or null if the total is zero.

    The total is a scalar subquery. It reuses the shuffle that produced `counts`, so the input is
    read once and the groups are never moved to a single partition.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("percentage", percentage(count_col, total, scale))


def ranked_shares(
    counts: DataFrame, count_col: str = "count", scale: int = 2
) -> DataFrame:
    """Add `percentage` and sort by it in descending order, breaking ties by the other columns."""
    tiebreakers = [column for column in counts.columns if column != count_col]
    return with_percentage(counts, count_col, scale).orderBy(
        F.desc("percentage"), *tiebreakers
    )


def share_of_total(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None, scale: int = 2
) -> DataFrame:
    """Return each group's `count` of rows (or non-null `count_col` values) and its `percentage`."""
    counts = df.groupBy(*keys).agg(F.count(count_col or "*").alias("count"))
    return ranked_shares(counts, scale=scale)


def _aggregate_category_bitmasks(
    df: DataFrame, key: str, category: str, known: Sequence[str]
) -> DataFrame:
    """Aggregate each key's categories into the bitmask `seen`.

    The mask has one bit per known value and one for all other values. `several` flags keys with
    multiple distinct values. Fixed-width buffers allow hash aggregation, whereas a minimum or a
    set of strings would fall back to sort-based aggregation.
    """
    value = F.col(category)
    known_bits = [F.when(value == name, 1 << i) for i, name in enumerate(known)]
    bit = F.coalesce(*known_bits, F.when(value.isNotNull(), 1 << len(known)))
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return df.groupBy(key).agg(
        F.bit_or(bit).alias("seen"),
        (F.min(value_hash) != F.max(value_hash)).alias("several"),
    )


def _first_known_category(known: Sequence[str]) -> Column:
    mask = F.col("seen")
    return F.coalesce(
        *[F.when(mask.bitwiseAND(1 << i) > 0, name) for i, name in enumerate(known)]
    )


def dominant_category(
    df: DataFrame,
    key: str,
    category: str,
    known: Sequence[str] | None = None,
    strategy: Literal["alphabetical", "most_frequent"] = "alphabetical",
) -> DataFrame:
    """Select one category per key, or null if the key has none.

    `alphabetical` selects the first in alphabetical order, regardless of frequency.
    `most_frequent` selects the mode, breaking ties alphabetically. Passing a short list of `known`
    categories restricts the selection to those values and speeds up the job.
    """
    if strategy not in ("alphabetical", "most_frequent"):
        raise ValueError(
            f"strategy must be 'alphabetical' or 'most_frequent', not {strategy!r}"
        )
    if known is None:
        if strategy == "alphabetical":
            return df.groupBy(key).agg(F.min(category).alias(category))
        frequencies = df.groupBy(key, category).agg(F.count(category).alias("_rows"))
        most_frequent = F.min_by(category, F.struct(-F.col("_rows"), category))
        return frequencies.groupBy(key).agg(most_frequent.alias(category))
    known = sorted(known)
    if strategy == "alphabetical":
        bitmasks = _aggregate_category_bitmasks(df, key, category, known)
        return bitmasks.select(key, _first_known_category(known).alias(category))
    counts = {name: F.count_if(F.col(category) == name) for name in known}
    max_count = F.greatest(*counts.values(), F.lit(1))
    top_category = F.coalesce(
        *[F.when(count == max_count, name) for name, count in counts.items()]
    )
    return df.groupBy(key).agg(top_category.alias(category))


def category_mix(
    df: DataFrame,
    key: str,
    category: str,
    known: Sequence[str],
    *,
    all_known: bool = False,
) -> DataFrame:
    """Return one row per key with its only category, or `Mixed` if it has several.

    A key with no category, or whose only category is outside `known`, gets `Other`. `all_known`
    assumes every value is in `known`, which lets `dominant_category` reuse the same shuffle.
    """
    known = sorted(known)
    is_mixed = F.bit_count("seen") > 1 if all_known else F.col("several")
    label = F.coalesce(
        F.when(is_mixed, MIXED), _first_known_category(known), F.lit(OTHER)
    )
    return _aggregate_category_bitmasks(df, key, category, known).select(
        key, label.alias(category)
    )


def postal_area_counts(
    df: DataFrame,
    postal_code: str,
    country: str,
    width: int = 2,
    count_col: str | None = None,
) -> DataFrame:
    """Count rows (or non-null `count_col` values) per `department` and `country`.

    Rows with a null or masked postal code are excluded.
    """
    return (
        df.filter(~is_masked(postal_code))
        .groupBy(
            department(postal_code, width).alias("department"),
            F.col(country).alias("country"),
        )
        .agg(F.count(count_col or "*").alias("count"))
    )


def distinct_ratio(
    df: DataFrame, numerator: str, denominator: str, scale: int = 1
) -> DataFrame:
    """Return one row with each column's exact distinct count, under its name, and their `ratio`."""
    counts = df.agg(
        *[F.count_distinct(name).alias(name) for name in (numerator, denominator)]
    )
    return counts.withColumn("ratio", rounded_ratio(numerator, denominator, scale))
