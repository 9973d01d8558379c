"""Shared business defaults, which can be overridden through job arguments."""

from datetime import date

# End date of the reporting period. Reports do not use the system clock, so they are reproducible.
DEFAULT_RUN_DATE = date(2024, 10, 31)

HOME_COUNTRY = "FR"
