"""Redact contact details from the raw announcement feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.periods import truncate_to_day, readable_time, shift_months
from parcelloom.operators.documents import LAST_KEY_WINS, WELL_FORMED, parse_json
from parcelloom.operators.joins import lookup_join
from parcelloom.plans.customers.base import HISTORY_MONTHS
from parcelloom.plans.marketing.privacy import read_erased_keys
from parcelloom.session import temporary_settings
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.feeds import PARTIES, read_feed
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import is_data_folder, table_path
from parcelloom.workspace import resolve_output_folder

CONTACT_FIELDS = ("email", "telephone1", "telephone2")


def _json_object_as_map(value: Column, path: str = "$") -> Column:
    """Return the JSON object at `path` as a map, or null if the value is not an object."""
    return F.try_variant_get(value, path, "map<string, variant>")


def _parse_and_flag_erased(messages: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Parse messages into `content` and set `<party>_erased` for emails found in `erased_keys`."""
    parsed = parse_json(messages, "doc", "variant", {"content": F.col("body")})
    for party in PARTIES:
        party_email_key = email_key(
            F.try_variant_get("content", f"$.{party}.email", "string")
        )
        erasure_flags = erased_keys.withColumn(f"{party}_erased", F.lit(True))
        parsed = lookup_join(
            parsed.withColumn("email_key", party_email_key), erasure_flags, "email_key"
        )
    return parsed


def redact_messages(
    messages: DataFrame, erased_keys: DataFrame, retention_cutoff: date
) -> DataFrame:
    """Return each message with its `action`, `removed_members` count and redacted `doc`."""
    content = F.col("content")
    announced_at = readable_time(F.try_variant_get(content, "$.dateAnnonce", "string"))
    is_expired = (
        truncate_to_day(F.coalesce(announced_at, "loaded_at")) <= retention_cutoff
    )
    needs_redaction = {
        party: is_expired | F.col(f"{party}_erased") for party in PARTIES
    }
    action = (
        F.when(~F.col(WELL_FORMED) | _json_object_as_map(content).isNull(), "malformed")
        .when(is_expired, "expired")
        .when(F.greatest(*needs_redaction.values()), "erased")
        .otherwise("kept")
    )

    def count_redacted_fields(party: str) -> Column:
        field_names = F.map_keys(_json_object_as_map(content, f"$.{party}"))
        field_count = F.array_size(
            F.array_intersect(field_names, F.lit(list(CONTACT_FIELDS)))
        )
        return F.zeroifnull(
            F.when(
                needs_redaction[party] & (F.col("action") != "malformed"), field_count
            )
        )

    def redact_party(key: Column, value: Column) -> Column:
        should_redact = F.greatest(
            *[(key == party) & needs_redaction[party] for party in PARTIES]
        )
        retained_fields = F.map_filter(
            _json_object_as_map(value), lambda field, _: ~field.isin(*CONTACT_FIELDS)
        )
        return F.coalesce(
            F.when(should_redact, F.to_variant_object(retained_fields)), value
        )

    redacted_json = F.to_json(
        F.transform_values(_json_object_as_map(content), redact_party)
    )
    doc = F.when(F.col("action") == "malformed", None).when(
        F.col("action") == "kept", F.col("doc")
    )
    return (
        _parse_and_flag_erased(
            messages.select("message_id", "doc", "loaded_at"), erased_keys
        )
        .withColumn("action", action)
        .select(
            "message_id",
            "action",
            sum(map(count_redacted_fields, PARTIES)).alias("removed_members"),
            doc.otherwise(redacted_json).alias("doc"),
            "loaded_at",
        )
    )


def verify_redaction(messages: DataFrame, erased_keys: DataFrame) -> None:
    """Raise if either party in any message still has an erased email."""
    has_erased_email = F.greatest(*[f"{party}_erased" for party in PARTIES])
    if (
        violation := _parse_and_flag_erased(messages, erased_keys)
        .filter(has_erased_email)
        .select("message_id")
        .first()
    ):
        raise RuntimeError(
            f"an erased address remains in message {violation.message_id}"
        )


def announcement_feed_redaction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    optout_path: str | None = None,
) -> DataFrame:
    """Copy the announcement feed, redacting emails and phones that may no longer be retained.

    Both parties are redacted once a message is four years old (`expired`); otherwise only a party
    who requested erasure is redacted (`erased`). All other fields keep their value and JSON type,
    with up to 38 digits of numeric precision. A `malformed` document cannot be inspected and is set
    to null; the rest are `kept` byte for byte. The copy is written to `announcements.parquet` in
    `output` and verified.
    """
    output_dir = resolve_output_folder(spark, output, "announcement_feed_redaction")
    if is_data_folder(spark, data_dir, output_dir):
        raise ValueError("the redacted copy must not replace the input table")
    erased_keys = read_erased_keys(spark, data_dir, optout_path)
    messages = read_feed(spark, data_dir, "announcements")
    with temporary_settings(spark, LAST_KEY_WINS):
        redacted_messages = redact_messages(
            messages, erased_keys, shift_months(run_date, -HISTORY_MONTHS)
        )
        written_df = write_parquet(
            redacted_messages, table_path(output_dir, "announcements")
        )
        verify_redaction(written_df, erased_keys)
    return written_df
