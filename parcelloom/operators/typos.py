"""Fuzzy matching of strings with an edit distance of 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.operators.joins import lookup_join


def _build_deletion_signatures(df: DataFrame, column: str) -> DataFrame:
    """Hash every single-character deletion of each string, and the full string at position 0."""
    text = F.col(column)
    position = F.col(f"{column}_cut")
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
    # Each string explodes into dozens of rows, so repartition first to balance the load.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, column)
        .withColumn(f"{column}_cut", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(f"{column}_id", position, F.xxhash64(variant).alias("signature"))
    )


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find all pairs of left and right strings with a Levenshtein distance of exactly 1.

    Each input must be a single column of distinct strings. `edit` is the operation that turns the
    left string into the right one: `insert`, `delete` or `replace`.

    Matching strings are equal after deleting the same position from both, or one character from
    either. Candidate generation shuffles only hashes of these deletion variants, and only similar
    strings share one, so common domains or prefixes cause no skew. A final string comparison rules
    out hash collisions.
    """
    (source,), (target,) = left.columns, right.columns
    left = left.withColumn(f"{source}_id", F.xxhash64(source))
    right = right.withColumn(f"{target}_id", F.xxhash64(target))
    positions = F.col(f"{source}_cut"), F.col(f"{target}_cut")
    # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    candidates = (
        _build_deletion_signatures(left, source)
        .join(_build_deletion_signatures(right, target).hint("merge"), "signature")
        .filter(
            (F.least(*positions) == 0) | (F.least(*positions) == F.greatest(*positions))
        )
        .select(f"{source}_id", f"{target}_id")
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(candidates, left, f"{source}_id"), right, f"{target}_id"
    )
    length_diff = F.length(target) - F.length(source)
    edit = (
        F.when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    return pairs.filter(F.levenshtein(source, target, 1) == 1).select(
        source, target, edit.alias("edit")
    )
