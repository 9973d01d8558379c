"""Data profiling for the announcement and tracking event JSON feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, resolve_phone
from parcelloom.operators.documents import (
    LAST_KEY_WINS,
    WELL_FORMED,
    flatten_json,
    json_members,
    parse_json,
)
from parcelloom.operators.records import create_placeholder_groups, union_by_name
from parcelloom.session import temporary_settings
from parcelloom.sources.feeds import (
    ANNOUNCEMENT_FIELDS,
    DELIVERY_FIELDS,
    parse_announcements,
    party_phones,
    pickup_scans,
    read_feed,
)
from parcelloom.workspace import materialize

FEEDS = ("announcements", "tracking_events")
FIELD_STATES = ("filled", "empty", "json_null", "missing")


def _field_state_index(value: Column) -> Column:
    """Classify a variant value and return the index of its state in `FIELD_STATES`."""
    return (
        F.when(value.isNull(), FIELD_STATES.index("missing"))
        .when(F.is_variant_null(value), FIELD_STATES.index("json_null"))
        .when(value.cast("string") == "", FIELD_STATES.index("empty"))
        .otherwise(FIELD_STATES.index("filled"))
    )


def announcement_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each customer base field is populated, empty, an explicit null or missing."""
    fields = {
        name: path for name, path in ANNOUNCEMENT_FIELDS.items() if name != "id_origine"
    }
    paths = list(fields.values())
    messages = read_feed(spark, data_dir, "announcements")
    # There are few distinct combinations of states, so aggregate before exploding by field.
    state_counts = (
        flatten_json(messages, "doc", fields, leaf_type="variant")
        .groupBy(*[_field_state_index(F.col(name)).alias(name) for name in fields])
        .count()
        .select("count", F.explode(F.map_from_arrays(F.lit(paths), F.array(*fields))))
        .toDF("documents", "path", "state")
    )
    agg_exprs = [
        F.sum(F.when(F.col("state") == index, F.col("documents")).otherwise(0)).alias(
            state
        )
        for index, state in enumerate(FIELD_STATES)
    ]
    return (
        union_by_name(state_counts, create_placeholder_groups(spark, "path", paths))
        .groupBy("path")
        .agg(*agg_exprs)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path and value type in the two feeds, with when it was first and last seen.

    Documents with the same schema share paths and types, so the feeds are parsed once and counted
    by schema, and only one sample document per schema is traversed.
    """
    messages = union_by_name(
        *[
            read_feed(spark, data_dir, feed).withColumn("feed", F.lit(feed))
            for feed in FEEDS
        ]
    )
    with temporary_settings(spark, LAST_KEY_WINS):
        schema_stats = materialize(
            parse_json(messages, "doc", "variant", {"content": F.col("body")})
            .filter(WELL_FORMED)
            .groupBy("feed", F.schema_of_variant("content").alias("shape"))
            .agg(
                F.count("*").alias("messages"),
                F.min("loaded_at").alias("first_loaded"),
                F.max("loaded_at").alias("last_loaded"),
                F.to_json(F.any_value("content")).alias("example"),
            )
        )
    # A dotted key can produce the same path as a nested key; deduplicate to avoid double counting.
    return (
        json_members(schema_stats, "example")
        .distinct()
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )


def phone_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected (placeholder) and absent phone numbers per retailer and role."""
    provided_count = F.count(F.coalesce("telephone1", "telephone2"))
    accepted_count = F.count("phone")
    return (
        party_phones(read_feed(spark, data_dir, "announcements"))
        .withColumn("phone", resolve_phone("telephone1", "telephone2"))
        .groupBy("codeenseigne", "role")
        .agg(
            accepted_count.alias("accepted"),
            (provided_count - accepted_count).alias("rejected"),
            (F.count("*") - provided_count).alias("absent"),
        )
    )


def announcement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per retailer whose recipient, mode or point changed after being announced.

    Compares each shipment's first and latest announcement, which shows the impact of reading the
    feed without deduplicating to the latest version. The retailer comes from the latest version.
    """
    messages = parse_announcements(
        read_feed(spark, data_dir, "announcements"),
        ["codeenseigne", *DELIVERY_FIELDS],
        required=["idfast", "dateannonce"],
    ).withColumn("email_destinataire", email_key("email_destinataire"))
    version = F.struct("dateannonce", "message_id", "codeenseigne", *DELIVERY_FIELDS)
    change_counts = [
        F.count_if(~F.col("first")[field].eqNullSafe(F.col("latest")[field])).alias(
            name
        )
        for name, field in zip(
            ("new_recipient", "new_mode", "new_point"), DELIVERY_FIELDS
        )
    ]
    return (
        messages.groupBy("idfast")
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
        .groupBy("latest.codeenseigne")
        .agg(F.count("*").alias("shipment_count"), *change_counts)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments never picked up, never announced, or picked up before being announced."""
    announcements = parse_announcements(
        read_feed(spark, data_dir, "announcements"),
        [],
        required=["idfast", "dateannonce"],
    ).select(F.col("idfast").alias("id_expedition"), "dateannonce")
    pickups = pickup_scans(read_feed(spark, data_dir, "tracking_events"))
    first_announced = F.min("dateannonce")
    first_pickup = F.min("scanned_at")
    finding = (
        F.when(first_pickup.isNull(), "not_picked_up")
        .when(first_announced.isNull(), "not_announced")
        .when(first_pickup < first_announced, "pickup_first")
    )
    return (
        union_by_name(announcements, pickups.select("id_expedition", "scanned_at"))
        .groupBy("id_expedition")
        .agg(
            finding.alias("finding"),
            first_announced.alias("first_announced"),
            first_pickup.alias("first_pickup"),
        )
        .dropna(subset=["finding"])
    )
