"""Web audiences and the marketing extract job that publishes them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import normalize_email
from parcelloom.functions.measures import any_true, is_true
from parcelloom.functions.places import market_filter
from parcelloom.functions.segments import is_active_consumer, recency_segment, user_type
from parcelloom.operators.joins import lookup_join, suppress_contacts
from parcelloom.operators.locations import (
    USAGE_FLAGS,
    with_location_type_flags,
    get_point_types,
    usage_flag_aggs,
)
from parcelloom.operators.records import with_email_key, union_by_name
from parcelloom.plans.events import (
    ACTIVITY_MONTHS,
    last_parcel_date,
    filter_recent_activity,
)
from parcelloom.plans.marketing.mailing import clean_optin_list, publish_optin
from parcelloom.settings import DEFAULT_RUN_DATE, HOME_COUNTRY
from parcelloom.sources.consent_files import OPTOUT, read_csv, read_keyed_records
from parcelloom.sources.sinks import write_csv
from parcelloom.sources.storage import StoragePath
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder


def get_opted_in_users(
    users: DataFrame, addresses: DataFrame, country: str
) -> DataFrame:
    """Return a market's opted-in web users with their billing address."""
    address_lookup = addresses.select("id", "postal_code", "country_code")
    joined = lookup_join(
        users.filter("is_email_optin"), address_lookup, {"billing_address_id": "id"}
    )
    return joined.filter(market_filter("country_code", "language", country))


def profile_audience(
    users: DataFrame, events: DataFrame, locations: DataFrame, run_date: date
) -> DataFrame:
    """Build profiles for `users` from the `events` of parcels sent to them.

    `users` must include the billing address columns. Users without events are dropped, and a user
    whose favourite pickup point is listed under both types gets two rows. Events are aggregated to
    one row per email before the join, so shared emails do not cause fan-out.
    """
    usage = (
        with_location_type_flags(events, locations)
        .groupBy(normalize_email("recipient_email").alias("address"))
        .agg(
            any_true(F.col("numero_colis").isNotNull()).alias("has_parcel"),
            last_parcel_date(),
            *usage_flag_aggs(),
        )
    )
    users = users.withColumn("address", normalize_email("email"))
    profiles = lookup_join(users, usage, "address", "inner")
    profiles = lookup_join(
        profiles, get_point_types(locations), {"favorite_pickup_code": "point_code"}
    )
    return profiles.select(
        "id",
        F.upper(F.nullif("title", F.lit(""))).alias("civility"),
        "last_name",
        "first_name",
        F.lower("email").alias("email"),
        "phone",
        "language",
        user_type("has_parcel").alias("user_type"),
        "postal_code",
        "country_code",
        (~is_true("is_inactive")).alias("is_active"),
        F.col("business_id").isNotNull().alias("is_business_account"),
        "favorite_pickup_code",
        F.col("point_type").alias("favorite_pickup_type"),
        *USAGE_FLAGS,
        "last_parcel_date",
        recency_segment("last_parcel_date", run_date).alias("usage_recency_segment"),
        is_active_consumer("last_parcel_date", "business_id", run_date).alias(
            "active_optin_12mo"
        ),
    )


def _read_users(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    users, addresses = (
        read_table(spark, data_dir, name) for name in ("web_users", "addresses")
    )
    return get_opted_in_users(users, addresses, country)


def _read_audience(
    spark: SparkSession, data_dir: str, run_date: date, months: int, country: str
) -> DataFrame:
    return profile_audience(
        _read_users(spark, data_dir, country),
        filter_recent_activity(
            read_table(spark, data_dir, "parcel_events"), run_date, months
        ),
        read_table(spark, data_dir, "pickup_locations"),
        run_date,
    )


def web_audience_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = ACTIVITY_MONTHS,
    country: str = HOME_COUNTRY,
    single_file: bool = True,
) -> DataFrame:
    """Export the identity, usage and recency of opted-in web users with a recent parcel to CSV.

    Only the account's own opt-in flag is checked. `contactable_web_audience` also applies the
    opt-out list and includes prospects.
    """
    audience = materialize(_read_audience(spark, data_dir, run_date, months, country))
    folder = resolve_output_folder(spark, output, "web_audience_segments")
    write_csv(audience, folder, single_file=single_file)
    return audience


def contactable_web_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = ACTIVITY_MONTHS,
    country: str = HOME_COUNTRY,
    optout_path: str | None = None,
) -> DataFrame:
    """Export web users who may be emailed to CSV, with client or prospect status and recency."""
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    users = with_email_key(_read_users(spark, data_dir, country), "email").select(
        "id", "email_key"
    )
    events = filter_recent_activity(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    activity = (
        with_email_key(events, "recipient_email")
        .groupBy("email_key")
        .agg(F.count_distinct("numero_colis").alias("parcel_count"), last_parcel_date())
    )
    contactable_users = suppress_contacts(
        users, optouts, "email_key", "email_key", nulls="ignore"
    )
    audience = materialize(
        lookup_join(contactable_users, activity, "email_key").select(
            "id",
            "email_key",
            F.zeroifnull("parcel_count").alias("parcel_count"),
            user_type(F.col("parcel_count") > 0).alias("user_type"),
            "last_parcel_date",
            recency_segment("last_parcel_date", run_date).alias(
                "usage_recency_segment"
            ),
        )
    )
    write_csv(
        audience, resolve_output_folder(spark, output, "contactable_web_audience")
    )
    return audience


def _describe_extract(
    extract_name: str, published: DataFrame, folder: StoragePath
) -> DataFrame:
    return published.agg(
        F.lit(extract_name).alias("extract"),
        F.lit(len(folder.glob("*.csv"))).alias("file_count"),
        F.lit(len(published.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
    )


def marketing_extract_run(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_output: str | None = None,
    audience_output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    optin_path: str | None = None,
    optout_path: str | None = None,
    optout_column: str | None = None,
    nulls: str = "strict",
    single_file: bool = True,
) -> DataFrame:
    """Publish the dated opt-in file and the web audience file, and return a summary of each.

    Each extract overwrites its own folder, so an interrupted job is safe to rerun.
    """
    optin_folder = resolve_output_folder(spark, optin_output, "export_clean_optin")
    audience_folder = resolve_output_folder(
        spark, audience_output, "web_audience_segments"
    )
    optin_dest = StoragePath(spark, optin_folder)
    audience_dest = StoragePath(spark, audience_folder)
    if optin_dest.contains(audience_dest) or audience_dest.contains(optin_dest):
        raise ValueError("the two extracts need separate output folders")

    contacts = clean_optin_list(
        spark,
        data_dir,
        optin_path=optin_path,
        optout_path=optout_path,
        optout_column=optout_column,
        nulls=nulls,
    )
    # Materialize for the row count: names may contain newlines, so the CSV is not splittable.
    audience = materialize(
        _read_audience(spark, data_dir, run_date, ACTIVITY_MONTHS, HOME_COUNTRY)
    )
    publish_optin(contacts, optin_folder, run_date, single_file)
    write_csv(audience, audience_folder, single_file=single_file)
    return union_by_name(
        _describe_extract("optin", read_csv(spark, optin_folder), optin_dest),
        _describe_extract("web_audience", audience, audience_dest),
    )
