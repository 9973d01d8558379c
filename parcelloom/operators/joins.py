"""Skew-tolerant joins between fact tables and lookup tables with few rows per key."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from os.path import commonprefix
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, normalize_email
from parcelloom.functions.measures import any_true

SALTS_SETTING = "spark.parcelloom.join.salts"
DEFAULT_SALTS = 32

_NUM_KEY_RANGES = 16


def _is_aqe_skew_join_enabled(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return not df.isStreaming and all(
        conf.get(name).lower() == "true" for name in config_keys
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Join `facts` to `lookup` without sending all the rows of a hot key to one task.

    `on` names the join keys, or maps keys in `facts` to keys in `lookup`. The result has the columns
    of `facts` followed by the non-key columns of `lookup`, which is broadcast only if it is below
    Spark's broadcast threshold.

    Adaptive query execution (AQE) splits skewed partitions only when both sides of the join have a
    dedicated shuffle. It does not apply in the common case where `lookup` was just grouped by the
    join key, or the result is about to be. Adding a key hash to the join condition forces dedicated
    shuffles. When AQE is unavailable, as in streaming, the key is salted instead.
    """
    key_cols = [on] if isinstance(on, str) else on
    join_keys = on if isinstance(on, Mapping) else {name: name for name in key_cols}
    key_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    lookup = lookup.withColumnsRenamed(key_aliases)
    conditions = [
        F.col(left) == F.col(key_aliases[right]) for left, right in join_keys.items()
    ]
    if _is_aqe_skew_join_enabled(facts):
        # Cast the lookup keys first, since equal values of different types can hash differently.
        key_types = [dtype for _, dtype in facts.select(*join_keys).dtypes]
        lookup_keys = [
            F.col(name).try_cast(dtype)
            for name, dtype in zip(key_aliases.values(), key_types)
        ]
        conditions.append(F.hash(*join_keys) == F.hash(*lookup_keys))
    elif not _fits_broadcast(lookup):
        num_salts = int(facts.sparkSession.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
        # Salting by partition ID distributes even identical rows and is stable across task retries.
        facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
        lookup = lookup.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        conditions.append(F.col("_salt") == F.col("_copy"))
    return facts.join(lookup, conditions, how).drop(
        "_salt", "_copy", *key_aliases.values()
    )


def _key_range_bucket(key: str, low: str | float, high: str | float) -> Column:
    """Assign the key to one of `_NUM_KEY_RANGES` equal-width buckets between `low` and `high`."""
    bucket_value = F.col(key)
    if isinstance(low, str):
        # Bucket strings by the first character after the common prefix.
        prefix_len = len(commonprefix([low, high]))
        bucket_value = F.ascii(F.substring(key, prefix_len + 1, 1))
        low, high = (
            ord(bound[prefix_len : prefix_len + 1] or "\0") for bound in (low, high)
        )
    return F.width_bucket(bucket_value, F.lit(low), F.lit(high), _NUM_KEY_RANGES)


def filter_by_key_ranges(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter `stored_df` to a few ranges covering the string or numeric `key` values in `keys_df`.

    The bounds are literals, so they are pushed down to the scan for file and page skipping. A
    late-arriving row with an old key gets its own range, so the keys in between are also skipped.
    """
    bounds = (F.min(key), F.max(key))
    ranges = [(low, high)] = keys_df.agg(*bounds).collect()
    if low != high:
        ranges = (
            keys_df.groupBy(_key_range_bucket(key, low, high)).agg(*bounds).collect()
        )
    predicates = [
        F.col(key).between(F.lit(lower), F.lit(upper)) for *_, lower, upper in ranges
    ]
    return stored_df.filter(reduce(operator.or_, predicates))


def with_group_totals(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row, for groups that may be too large for a window function."""
    return lookup_join(df, df.groupBy(key).agg(*aggs), key)


def suppress_contacts(
    contacts: DataFrame,
    blocklist: DataFrame,
    email_col: str,
    blocked_email_col: str,
    nulls: Literal["strict", "ignore"] = "strict",
) -> DataFrame:
    """Filter out contacts whose email is in `blocklist`, ignoring case and surrounding spaces.

    `strict` follows SQL `NOT IN` semantics: a contact with a null email is dropped unless the
    blocklist is empty, and any null in the blocklist drops all contacts. With `ignore`, blank
    blocklist entries are skipped and contacts with a blank email are always dropped. The remaining
    rows are returned unchanged.
    """
    if nulls not in ("strict", "ignore"):
        raise ValueError(f"nulls must be 'strict' or 'ignore', not {nulls!r}")
    to_key = normalize_email if nulls == "strict" else email_key
    blocked_keys = blocklist.select(to_key(blocked_email_col).alias("_key")).distinct()
    is_comparable = F.col("_key").isNotNull()
    if nulls == "strict":
        # Evaluates to null when the blocklist is empty.
        has_null = blocked_keys.agg(F.bool_or(F.col("_key").isNull())).scalar()
        is_comparable = has_null.isNull() | (is_comparable & ~has_null)
    keyed_contacts = contacts.withColumn("_key", to_key(email_col)).filter(
        is_comparable
    )
    return lookup_join(keyed_contacts, blocked_keys, "_key", "left_anti").drop("_key")


def attach_flags(
    df: DataFrame,
    attributes: DataFrame,
    key: str,
    flags: Sequence[str],
    collapse: bool = False,
) -> DataFrame:
    """Join the boolean `flags` from `attributes` on `key`, treating null or missing values as false.

    Each row is repeated for every distinct flag combination for its key. With `collapse`, rows are
    not duplicated, and a flag is true if it is true in any combination.
    """
    if collapse:
        flag_lookup = attributes.groupBy(key).agg(
            *[any_true(flag).alias(flag) for flag in flags]
        )
    else:
        flag_lookup = attributes.select(key, *flags).distinct()
    return lookup_join(df, flag_lookup, key).fillna(False, list(flags))
