"""Column expressions for postal codes, pickup point codes and markets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column
from parcelloom.settings import HOME_COUNTRY

MASK_PREFIX = "@"


def is_masked(postal_code: ColumnOrName) -> Column:
    """Check whether the source system masked the postal code. Return null for null input."""
    return as_column(postal_code).startswith(MASK_PREFIX)


def department(postal_code: ColumnOrName, width: int = 2) -> Column:
    """Return the first `width` characters of a raw postal code, or null if it is null or masked."""
    return F.when(~is_masked(postal_code), F.substring(postal_code, 1, width))


def point_code(country: ColumnOrName, code: ColumnOrName) -> Column:
    """Return the network-wide pickup point code (e.g. `FR-01574`), or null if any input is null."""
    return F.concat(country, F.lit("-"), code)


def market_filter(
    country: ColumnOrName, language: ColumnOrName, code: str = HOME_COUNTRY
) -> Column:
    """Check whether a user is in a market by country, falling back to language if it is null."""
    return F.coalesce(
        as_column(country) == code, F.upper(language).contains(code), F.lit(False)
    )
