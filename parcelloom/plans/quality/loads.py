"""Load the raw JSON feeds into typed tables and quarantine invalid messages.

Each load parses its feed once and writes two partitions to its output folder: `outcome=accepted`
and `outcome=quarantined`. Both are overwritten together, so reruns are idempotent.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.operators.documents import WELL_FORMED
from parcelloom.sources.feeds import (
    ANNOUNCEMENT_FIELDS,
    SCAN_FIELDS,
    parse_announcements,
    parse_scans,
    read_feed,
)
from parcelloom.sources.sinks import write_partitioned_parquet
from parcelloom.workspace import resolve_output_folder

# Required fields in validation order, mapped to the reject reason used when the field is null.
ANNOUNCEMENT_REJECT_REASONS = {
    "idfast": "no_id",
    "numeroexpedition": "no_number",
    "marquetech": "no_brand",
    "dateannonce": "bad_date",
}
SCAN_REJECT_REASONS = {
    "id_expedition": "no_id",
    "code": "no_code",
    "scanned_at": "bad_date",
}

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
QUARANTINE_COLUMNS = ("message_id", "reason", "doc", "loaded_at")


def _validate_messages(
    parsed: DataFrame, fields: Iterable[str], reject_reasons: dict[str, str]
) -> DataFrame:
    """Add the first reject `reason`, keeping `fields` for valid rows and `doc` for invalid ones."""
    reason = F.when(~F.col(WELL_FORMED), "malformed")
    for field, reason_code in reject_reasons.items():
        reason = reason.when(F.col(field).isNull(), reason_code)
    is_accepted = F.isnull("reason")
    return parsed.withColumn("reason", reason).select(
        "message_id",
        *[F.when(is_accepted, F.col(field)).alias(field) for field in fields],
        "reason",
        F.when(~is_accepted, F.col("doc")).alias("doc"),
        "loaded_at",
    )


def _write_and_verify_load(
    validated: DataFrame, messages_per_row: Column, expected_count: int, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantined rows, and verify that no message was lost."""
    outcome = F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    written_df = write_partitioned_parquet(
        validated.withColumn("outcome", outcome), output_dir, "outcome"
    )
    actual_count = written_df.agg(F.zeroifnull(F.sum(messages_per_row))).first()[0]
    if actual_count != expected_count:
        raise RuntimeError(
            f"{output_dir} accounts for {actual_count} of {expected_count} messages"
        )
    return tuple(
        written_df.filter(F.col("outcome") == name) for name in (ACCEPTED, QUARANTINED)
    )


def announcement_load_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the announcement feed into a typed table and return the quarantined messages."""
    messages = read_feed(spark, data_dir, "announcements")
    parsed = parse_announcements(messages, keep_malformed=True)
    validated = _validate_messages(
        parsed, ANNOUNCEMENT_FIELDS, ANNOUNCEMENT_REJECT_REASONS
    )
    output_dir = resolve_output_folder(spark, output, "announcement_load_quarantine")
    _, quarantined = _write_and_verify_load(
        validated, F.lit(1), messages.count(), output_dir
    )
    return quarantined.select(*QUARANTINE_COLUMNS)


def tracking_events_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the scan feed into a typed table, quarantine invalid messages, and return the scans.

    Scans are deduplicated, and `messages` holds the number of times each one was received.
    """
    messages = read_feed(spark, data_dir, "tracking_events")
    # These keys put each rejected message in its own group, so it is not deduplicated.
    quarantine_keys = [
        F.when(F.isnotnull("reason"), F.col(c)).alias(c) for c in QUARANTINE_COLUMNS
    ]
    deduplicated = (
        _validate_messages(
            parse_scans(messages, keep_unusable=True), SCAN_FIELDS, SCAN_REJECT_REASONS
        )
        .groupBy(*SCAN_FIELDS, *quarantine_keys)
        .agg(F.count("*").alias("messages"), F.min("loaded_at").alias("first_loaded"))
    )
    output_dir = resolve_output_folder(spark, output, "tracking_events_load")
    scans, _ = _write_and_verify_load(
        deduplicated, F.col("messages"), messages.count(), output_dir
    )
    return scans.select(*SCAN_FIELDS, "messages", "first_loaded")
