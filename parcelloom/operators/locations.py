"""Pickup point code lookups against the locations table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.places import point_code
from parcelloom.operators.joins import lookup_join

# Customer-facing location types: staffed pickup/drop-off (PUDO) points and lockers.
PUDO = "PUDO"
LOCKER = "LOCKER"

# Maps each endpoint of a parcel's route to the event column holding its point code.
POINT_CODE_COLUMNS_BY_ROLE = {
    "dropped_in": "pickup_point_code",
    "sent_to": "delivery_point_code",
}

USAGE_FLAGS = tuple(
    f"has_{role}_{kind}"
    for role in POINT_CODE_COLUMNS_BY_ROLE
    for kind in ("locker", "pudo")
)


def get_point_types(locations: DataFrame) -> DataFrame:
    """Return the distinct `point_code` and `point_type` pairs for staffed points and lockers."""
    return (
        locations.filter(F.col("type").isin(PUDO, LOCKER))
        .select(
            point_code("country", "code").alias("point_code"),
            F.col("type").alias("point_type"),
        )
        .dropna()
        .distinct()
    )


def with_location_type_flags(
    df: DataFrame,
    locations: DataFrame,
    columns_by_role: Mapping[str, str] = POINT_CODE_COLUMNS_BY_ROLE,
) -> DataFrame:
    """Add `<role>_locker` and `<role>_pudo` flags for each role's point code column.

    Both are null for a code missing from `locations`, and both are true for a point listed under
    both types. The joins never duplicate rows.
    """
    point_flags = locations.groupBy(
        point_code("country", "code").alias("point_code")
    ).agg(any_true(F.col("type") == LOCKER), any_true(F.col("type") == PUDO))
    for role, column in columns_by_role.items():
        df = lookup_join(
            df, point_flags.toDF(column, f"{role}_locker", f"{role}_pudo"), column
        )
    return df


def usage_flag_aggs() -> list[Column]:
    """Build non-null aggregates over `with_location_type_flags` marking the location types a group used."""
    return [any_true(flag.removeprefix("has_")).alias(flag) for flag in USAGE_FLAGS]
