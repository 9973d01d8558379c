"""Customer profile report: parcel origins and destinations, delivery modes and order frequency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import in_trailing_window
from parcelloom.operators.records import with_email_key, union_by_name
from parcelloom.operators.shares import (
    category_mix,
    distinct_ratio,
    dominant_category,
    postal_area_counts,
    ranked_shares,
    share_of_total,
    with_percentage,
)
from parcelloom.plans.events import (
    DELIVERED,
    POINT_MODES,
    POINT_TYPES,
    is_event_type,
    filter_point_collections,
    filter_point_deliveries,
)
from parcelloom.settings import DEFAULT_RUN_DATE, HOME_COUNTRY
from parcelloom.sources.tables import read_table

MODE_MONTHS = 24
FREQUENCY_MONTHS = 12

REPORT_COLUMNS = (
    "shipping_id",
    "event_type",
    "event_country",
    "first_event_date",
    "delivery_mode",
    "recipient_email",
    "recipient_postal_code",
    "recipient_country",
    "sender_postal_code",
    "sender_country",
    "sender_city",
)


def _destination_counts(events: DataFrame, country: str) -> DataFrame:
    deliveries = events.filter(
        is_event_type(DELIVERED) & (F.col("recipient_country") == country)
    )
    return postal_area_counts(deliveries, "recipient_postal_code", "recipient_country")


def _origin_counts(events: DataFrame) -> DataFrame:
    deliveries = events.filter(is_event_type(DELIVERED))
    return postal_area_counts(
        deliveries, "sender_postal_code", "sender_country", count_col="sender_city"
    )


def _dominant_mode_counts(deliveries: DataFrame) -> DataFrame:
    shipments = dominant_category(
        deliveries, "shipping_id", "delivery_mode", POINT_MODES
    )
    return shipments.groupBy(F.col("delivery_mode").alias("dominant_mode")).count()


def _mode_usage_counts(deliveries: DataFrame, key_col: str) -> DataFrame:
    mode_mix = category_mix(
        deliveries, key_col, "delivery_mode", POINT_MODES, all_known=True
    )
    return mode_mix.groupBy(F.col("delivery_mode").alias("mode_usage")).count()


def _order_frequency(
    events: DataFrame, run_date: date, months: int, country: str
) -> DataFrame:
    deliveries = events.filter(
        is_event_type(DELIVERED)
        & (F.col("event_country") == country)
        & in_trailing_window("first_event_date", run_date, months)
    )
    return distinct_ratio(deliveries, "shipping_id", "recipient_email").toDF(
        "total_orders", "unique_customers", "average_order_frequency"
    )


def dominant_pickup_share(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = MODE_MONTHS,
    strategy: str = "alphabetical",
) -> DataFrame:
    """Compute the share of recently delivered parcels by point type (staffed point or locker).

    A diverted parcel may be reported under both types but is counted once. By default it takes the
    alphabetically first type (locker); with `most_frequent` it takes the type reported most often.
    """
    deliveries = filter_point_collections(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    parcels = dominant_category(
        deliveries, "numero_colis", "type_point_retrait", POINT_TYPES, strategy
    )
    return share_of_total(parcels, ["type_point_retrait"]).select(
        "type_point_retrait", F.col("percentage").alias("pourcentage")
    )


def destination_department_share(
    spark: SparkSession, data_dir: str, *, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute the all-time share of a country's delivery rows by recipient department."""
    events = read_table(spark, data_dir, "parcel_events")
    return ranked_shares(_destination_counts(events, country)).drop("count")


def origin_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time share of delivery rows by sender department and country.

    Only rows with a sender city are counted. Departments with no such rows get a zero share.
    """
    events = read_table(spark, data_dir, "parcel_events")
    return ranked_shares(_origin_counts(events)).drop("count")


def delivery_mode_share(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = MODE_MONTHS,
) -> DataFrame:
    """Compute the share of recently delivered shipments by mode; locker use takes precedence."""
    deliveries = filter_point_deliveries(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    return ranked_shares(_dominant_mode_counts(deliveries)).drop("count")


def mode_mix_share(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = MODE_MONTHS,
) -> DataFrame:
    """Compute the share of recently delivered shipments using staffed points, lockers or both."""
    deliveries = filter_point_deliveries(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    return ranked_shares(_mode_usage_counts(deliveries, "shipping_id")).drop("count")


def customer_mode_mix_share(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = MODE_MONTHS,
) -> DataFrame:
    """Compute the unweighted share of recent customers using staffed points, lockers or both."""
    deliveries = filter_point_deliveries(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    counts = _mode_usage_counts(
        with_email_key(deliveries, "recipient_email"), "email_key"
    )
    return ranked_shares(counts).withColumnRenamed("count", "customers")


def purchase_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = FREQUENCY_MONTHS,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute the average number of recently delivered orders per customer in one country.

    Emails are not normalized, and orders without an email still count toward the order total.
    """
    return _order_frequency(
        read_table(spark, data_dir, "parcel_events"), run_date, months, country
    )


def customer_profile_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Build all five sections of the customer profile report for one run date, in long format."""
    events = read_table(spark, data_dir, "parcel_events", required=REPORT_COLUMNS)
    point_deliveries = filter_point_deliveries(events, run_date, MODE_MONTHS)
    counts = {
        "destination_department_share": _destination_counts(events, country),
        "origin_department_share": _origin_counts(events),
        "delivery_mode_share": _dominant_mode_counts(point_deliveries),
        "mode_mix_share": _mode_usage_counts(point_deliveries, "shipping_id"),
    }
    sections = {
        report: with_percentage(df, "count").withColumnsRenamed(
            {df.columns[0]: "label", "percentage": "value"}
        )
        for report, df in counts.items()
    }
    frequency = _order_frequency(events, run_date, FREQUENCY_MONTHS, country)
    sections["purchase_frequency"] = frequency.unpivot(
        [], frequency.columns, "label", "value"
    )
    return (
        union_by_name(
            *[df.withColumn("report", F.lit(report)) for report, df in sections.items()]
        )
        .select("report", "label", "country", "value")
        .orderBy("report", F.desc("value"), "label", "country")
    )
