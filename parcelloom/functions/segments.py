"""Column expressions for marketing bands and customer segments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column
from parcelloom.functions.measures import is_true
from parcelloom.functions.periods import timestamp_ntz_lit, shift_months, whole_months

Bands = Sequence[tuple[float, str]]

# Shipping label volume bands as (minimum monthly count, band name).
VOLUME_BANDS: Bands = (
    (1, "1 étiquette"),
    (2, "2 étiquettes"),
    (3, "3 étiquettes"),
    (4, "4 à 8 étiquettes"),
    (9, "9+ étiquettes"),
)

# Recency segments as (minimum complete months since the last parcel, segment name).
RECENCY_BANDS: Bands = (
    (float("-inf"), "less than 3 months"),
    (3, "3-6 months"),
    (6, "6+ months"),
)

# User types for users with and without parcels, respectively.
CLIENT = "Client"
PROSPECT = "Prospect"


def assign_band(value: ColumnOrName, bands: Bands) -> Column:
    """Return the label of the highest band with lower bound <= `value`, or null if none matches."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value >= low, label) for low, label in sorted(bands, reverse=True)]
    )


def volume_band(count: ColumnOrName, bands: Bands = VOLUME_BANDS) -> Column:
    """Return the volume band for a shipping label count, or null if there are no labels."""
    return assign_band(count, bands)


def recency_segment(
    last_date: ColumnOrName, as_of: date, bands: Bands = RECENCY_BANDS
) -> Column:
    """Segment users by complete months since their last parcel, or as `Prospect` without one."""
    return F.coalesce(
        assign_band(whole_months(last_date, F.lit(as_of)), bands), F.lit(PROSPECT)
    )


def user_type(has_parcel: ColumnOrName) -> Column:
    """Return `Client` for a user with a parcel, otherwise `Prospect`."""
    return F.when(as_column(has_parcel), CLIENT).otherwise(PROSPECT)


def is_active_consumer(
    last_date: ColumnOrName, business_id: ColumnOrName, as_of: date, months: int = 12
) -> Column:
    """Check for a consumer account whose last parcel is at most `months` complete months old."""
    is_recent = whole_months(last_date, F.lit(as_of)) <= months
    return is_true(is_recent) & as_column(business_id).isNull()


def cohort_flags(
    first_activity: ColumnOrName, as_of: date, months: Sequence[int] = (12, 24, 36)
) -> dict[str, Column]:
    """Return acquisition cohort flags keyed by column name, for `DataFrame.withColumns`.

    `activ_an_1` flags the previous calendar year. Each `activ_<n>` flags the period from `n` months
    before `as_of` (exclusive) up to the next shorter horizon, so these cohorts never overlap.
    """
    timestamp = as_column(first_activity)
    flags = {"activ_an_1": F.year(timestamp) == as_of.year - 1}
    in_newer_cohort = F.lit(False)
    for horizon in sorted(months):
        within_horizon = timestamp > timestamp_ntz_lit(shift_months(as_of, -horizon))
        flags[f"activ_{horizon}"] = within_horizon & ~in_newer_cohort
        in_newer_cohort = within_horizon
    return flags
