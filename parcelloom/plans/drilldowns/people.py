"""Drill-down reports on web users, customer accounts, senders and recipients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, normalize_phone, resolve_phone
from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_day, shift_months
from parcelloom.functions.places import market_filter
from parcelloom.functions.segments import (
    cohort_flags,
    is_active_consumer,
    recency_segment,
    user_type,
    volume_band,
)
from parcelloom.operators.joins import attach_flags, lookup_join, suppress_contacts
from parcelloom.operators.locations import with_location_type_flags
from parcelloom.operators.records import first_event, with_email_key
from parcelloom.operators.shares import postal_area_counts
from parcelloom.plans.customers.base import ACCOUNT_FLAGS, filter_active_accounts
from parcelloom.plans.events import (
    ACTIVITY_MONTHS,
    last_parcel_date,
    read_deliveries,
    filter_recent_activity,
    aggregate_recipient_usage,
)
from parcelloom.settings import DEFAULT_RUN_DATE, HOME_COUNTRY
from parcelloom.sources.consent_files import OPTOUT, read_keyed_records
from parcelloom.sources.feeds import party_phones, read_feed
from parcelloom.sources.tables import read_table


def email_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients with multiple email spellings, whom `purchase_frequency` overcounts."""
    distinct_emails = (
        read_deliveries(spark, data_dir).select("recipient_email").distinct()
    )
    return (
        with_email_key(distinct_emails, "recipient_email")
        .groupBy("email_key")
        .agg(F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )


def shared_user_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by web users (placeholders, households, duplicate accounts)."""
    return (
        read_table(spark, data_dir, "web_users")
        .groupBy(normalize_phone("phone").alias("phone"))
        .agg(F.count("*").alias("user_count"))
        .filter((F.col("phone") != "") & (F.col("user_count") > 1))
    )


def rejected_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each phone number pair that `phone_validation_report` rejects."""
    return (
        party_phones(read_feed(spark, data_dir, "announcements"))
        .dropna(how="all", subset=["telephone1", "telephone2"])
        .filter(resolve_phone("telephone1", "telephone2").isNull())
        .groupBy("telephone1", "telephone2")
        .agg(F.count("*").alias("occurrences"))
    )


def billing_address_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billing addresses per department and country, for comparison with delivery areas."""
    addresses = read_table(spark, data_dir, "addresses")
    area_counts = postal_area_counts(addresses, "postal_code", "country_code")
    return area_counts.withColumnRenamed("count", "address_count")


def home_market_users(
    spark: SparkSession, data_dir: str, *, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return a market's web users regardless of opt-in, flagging those matched by language only."""
    countries = read_table(spark, data_dir, "addresses").select("id", "country_code")
    users = read_table(spark, data_dir, "web_users")
    return (
        lookup_join(users, countries, {"billing_address_id": "id"})
        .filter(market_filter("country_code", "language", country))
        .select("id", "is_email_optin", F.isnull("country_code").alias("by_language"))
    )


def favorite_point_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per favourite pickup point and add its type flags (null for unknown points)."""
    favorites = (
        read_table(spark, data_dir, "web_users")
        .dropna(subset=["favorite_pickup_code"])
        .groupBy("favorite_pickup_code")
        .agg(F.count("*").alias("user_count"))
    )
    locations = read_table(spark, data_dir, "pickup_locations")
    return with_location_type_flags(
        favorites, locations, {"is": "favorite_pickup_code"}
    )


def web_user_status(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify web users in all markets as clients or prospects, and flag active consumers."""
    events = read_table(spark, data_dir, "parcel_events")
    recent_events = filter_recent_activity(events, run_date, ACTIVITY_MONTHS)
    activity = (
        with_email_key(recent_events, "recipient_email")
        .groupBy("email_key")
        .agg(
            any_true(F.isnotnull("numero_colis")).alias("has_parcel"),
            last_parcel_date(),
        )
    )
    users = read_table(spark, data_dir, "web_users").withColumn(
        "email_key", email_key("email")
    )
    return lookup_join(users, activity, "email_key").select(
        "id",
        user_type("has_parcel").alias("user_type"),
        is_active_consumer("last_parcel_date", "business_id", run_date).alias(
            "active_consumer"
        ),
    )


def web_user_account_flags(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each web user's opt-in flag with the flags of active accounts joined on email."""
    users = read_table(spark, data_dir, "web_users").withColumn(
        "email", email_key("email")
    )
    accounts = filter_active_accounts(read_table(spark, data_dir, "accounts"), run_date)
    flagged_users = attach_flags(users, accounts, "email", ACCOUNT_FLAGS, collapse=True)
    return flagged_users.select("id", "is_email_optin", *ACCOUNT_FLAGS)


def account_cohorts(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assign active accounts to cohorts by the first parcel date in the account system."""
    return (
        filter_active_accounts(read_table(spark, data_dir, "accounts"), run_date)
        .select("id_compte", "origine", "datepremiercolis")
        .withColumns(cohort_flags("datepremiercolis", run_date))
    )


def mailable_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, opted-in customer accounts whose email is not on the opt-out list."""
    accounts = read_table(spark, data_dir, "accounts").filter(
        "membreactif AND estabonneoptinmr"
    )
    optouts = read_keyed_records(spark, data_dir, OPTOUT)
    mailable = suppress_contacts(
        accounts, optouts, "email", "email_key", nulls="ignore"
    )
    return mailable.select("id_compte", "email", "origine")


def recipient_usage_flags(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the `stream_customer_usage` profiles in batch mode from the full event log."""
    events = read_table(spark, data_dir, "parcel_events")
    recent_events = filter_recent_activity(events, run_date, ACTIVITY_MONTHS)
    return aggregate_recipient_usage(
        recent_events, read_table(spark, data_dir, "pickup_locations")
    )


def new_label_senders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12
) -> DataFrame:
    """Return users whose first label was created in the last `months`, with its creation time."""
    labels = read_table(spark, data_dir, "shipments").dropna(subset=["id_utilisateur"])
    start = shift_months(run_date, -months)
    is_printed = F.isnotnull("numero_colis")
    return first_event(
        labels,
        "id_utilisateur",
        "date_creation",
        after=start,
        until=run_date,
        where=is_printed,
    )


def sender_recency(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Segment senders by latest label date, unlike the audiences, which use parcels received."""
    return (
        read_table(spark, data_dir, "shipments")
        .filter(
            F.isnotnull("id_utilisateur")
            & (truncate_to_day("date_creation") <= run_date)
        )
        .groupBy("id_utilisateur")
        .agg(truncate_to_day(F.max("date_creation")).alias("last_label_date"))
        .withColumn(
            "usage_recency_segment", recency_segment("last_label_date", run_date)
        )
    )


def sender_volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senders and their parcels per lifetime volume band."""
    return (
        with_email_key(read_table(spark, data_dir, "parcels"), "email_expediteur")
        .groupBy("email_key")
        .count()
        .groupBy(volume_band("count").alias("segment_etiquettes"))
        .agg(F.count("*").alias("senders"), F.sum("count").alias("parcel_count"))
    )
