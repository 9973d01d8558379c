"""Normalisation, validation and pseudonymisation of email addresses and phone numbers."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column

MAX_EMAIL_LENGTH = 254
EMAIL_PATTERN = r"\A[^@ \t]+@[^@ \t.]++(?:\.[^@ \t.]++)++\z"

# Ten digits, of which the last six are not all zero.
DIALABLE_PHONE_PATTERN = r"\A[0-9]{4}(?!0{6})[0-9]{6}\z"
PHONE_PREFIX_LENGTH = 4


def normalize_email(email: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase the address. Tabs and accents are preserved."""
    return F.upper(F.trim(email))


def email_key(email: ColumnOrName) -> Column:
    """Return the normalised address used as a person's identity key, or null if it is blank."""
    return F.when(F.trim(email) != "", normalize_email(email))


def is_valid_email(email: ColumnOrName) -> Column:
    """Check for a valid length, a local part, one `@`, a dotted domain and no spaces or tabs."""
    return (F.length(email) <= MAX_EMAIL_LENGTH) & as_column(email).rlike(EMAIL_PATTERN)


def normalize_phone(phone: ColumnOrName) -> Column:
    """Remove spaces and dots from a phone number, preserving all other characters."""
    return F.replace(F.replace(phone, F.lit(" ")), F.lit("."))


def dialable_phone(phone: ColumnOrName) -> Column:
    """Return the normalised phone number if it is a valid ten-digit national number, else null."""
    normalized = normalize_phone(phone)
    return F.when(normalized.rlike(DIALABLE_PHONE_PATTERN), normalized)


def _parse_subscriber_number(phone: Column) -> Column:
    suffix = F.substr(phone, F.lit(PHONE_PREFIX_LENGTH + 1))
    return F.when(
        suffix.rlike(r"\A[+-]?[0-9]{1,38}\z"), suffix.try_cast("decimal(38,0)")
    )


def resolve_phone(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Select one of a party's two normalised phone numbers, or return null for placeholders.

    If only one is present, return it if it is longer than the prefix. If both are present, return
    the first, provided both have an integer after the prefix and those integers do not sum to zero.
    """
    first = as_column(first)
    second = as_column(second)
    candidate = F.coalesce(first, second)
    is_valid = F.when(
        first.isNotNull() & second.isNotNull(),
        ~_sums_to_zero(
            _parse_subscriber_number(first), _parse_subscriber_number(second)
        ),
    ).otherwise(F.length(candidate) > PHONE_PREFIX_LENGTH)
    return F.when(is_valid, candidate)


def _sums_to_zero(left: Column, right: Column) -> Column:
    """Check whether the sum is zero. Return null if either input is null, and false on overflow."""
    return F.when(
        left.isNotNull() & right.isNotNull(), F.try_add(left, right).eqNullSafe(0)
    )


def pseudonymize(value: ColumnOrName, secret: str) -> Column:
    """Return the hex HMAC-SHA256 (RFC 2104) of `value`, keyed with `secret`. Nulls are preserved.

    The key is passed as a single-row DataFrame because a literal would be exposed in query plans
    and event logs.
    """
    if not secret:
        raise ValueError("the pseudonym secret must not be empty")
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    if len(key) > block_size:
        key = hashlib.sha256(key).digest()
    key = key.ljust(block_size, b"\0")
    padded_keys = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    pads = SparkSession.active().createDataFrame(
        [padded_keys], "inner_pad binary, outer_pad binary"
    )
    inner_pad, outer_pad = (pads.agg(F.first(name)).scalar() for name in pads.columns)
    inner_hash = F.sha2(F.concat(inner_pad, as_column(value).cast("binary")), 256)
    return F.sha2(F.concat(outer_pad, F.unhex(inner_hash)), 256)
