"""Shared filters and aggregations over the parcel event log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_day, in_trailing_window
from parcelloom.operators.locations import with_location_type_flags, usage_flag_aggs
from parcelloom.operators.records import with_email_key
from parcelloom.sources.tables import read_table

# Values of `event_type`.
PICKED_UP = "ParcelPickedUp"
IN_TRANSIT = "InTransit"
AVAILABLE = "ParcelAvailable"
DELIVERED = "ParcelDelivered"
RETURNED = "ParcelReturned"
CANCELLED = "ParcelCancelled"

# Values of `delivery_mode`: staffed point, locker and home.
STAFFED_MODE = "PUDO"
LOCKER_MODE = "APM"
HOME_MODE = "HOME"
POINT_MODES = (STAFFED_MODE, LOCKER_MODE)

# Values of the French columns: `evenement` (delivery) and `type_point_retrait` (pickup point type).
DELIVERED_FR = "ColisLivre"
STAFFED_TYPE = "REL"
LOCKER_TYPE = "APM"
POINT_TYPES = (STAFFED_TYPE, LOCKER_TYPE)

# The `status` of a parcel in transit.
SHIPPED = "Shipped"

# Lookback window in which a parcel qualifies its customer as active.
ACTIVITY_MONTHS = 36


def is_event_type(*event_types: str) -> Column:
    """Return a predicate that matches any of the given event types."""
    return F.col("event_type").isin(*event_types)


def first_event_time(event_type: str) -> Column:
    """Return an aggregate expression for the earliest `event_date` of the given event type."""
    return F.min(F.when(is_event_type(event_type), F.col("event_date")))


def last_parcel_date() -> Column:
    """Return an aggregate expression for the latest parcel creation date."""
    return truncate_to_day(F.max("creation_date")).alias("last_parcel_date")


def read_deliveries(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read delivery events, dropping rows with a null in any of `required_cols`."""
    deliveries = read_table(spark, data_dir, "parcel_events").filter(
        is_event_type(DELIVERED)
    )
    return (
        deliveries.dropna(subset=list(required_cols)) if required_cols else deliveries
    )


def filter_point_deliveries(
    events: DataFrame, run_date: date, months: int
) -> DataFrame:
    """Keep staffed point and locker deliveries for shipments that began in the last `months`."""
    return events.filter(
        is_event_type(DELIVERED)
        & F.col("delivery_mode").isin(*POINT_MODES)
        & in_trailing_window("first_event_date", run_date, months)
    )


def filter_point_collections(
    events: DataFrame, run_date: date, months: int
) -> DataFrame:
    """Filter like `filter_point_deliveries`, using the parcel-level French columns."""
    return events.filter(
        (F.col("evenement") == DELIVERED_FR)
        & F.col("type_point_retrait").isin(*POINT_TYPES)
        & in_trailing_window("first_event_date", run_date, months)
    )


def filter_recent_activity(events: DataFrame, run_date: date, months: int) -> DataFrame:
    """Keep events that show a parcel was shipped or delivered in the last `months`."""
    shipped = (F.col("status") == SHIPPED) & in_trailing_window(
        "creation_date", run_date, months
    )
    delivered = is_event_type(DELIVERED) & in_trailing_window(
        "event_date", run_date, months
    )
    return events.filter(shipped | delivered)


def aggregate_recipient_usage(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each recipient's usage flags and last parcel date from batch or streaming events."""
    return (
        with_location_type_flags(with_email_key(events, "recipient_email"), locations)
        .groupBy("email_key")
        .agg(*usage_flag_aggs(), last_parcel_date())
    )


def customer_orders(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate deliveries to one row per order, keyed by `shipping_id` and recipient `email_key`.

    `order_time` is the earliest `first_event_date` of the order's delivery rows. `extra_aggs` are
    additional aggregate expressions over those rows.
    """
    deliveries = events.filter(is_event_type(DELIVERED)).dropna(
        subset=["shipping_id", "first_event_date"]
    )
    return (
        with_email_key(deliveries, "recipient_email")
        .groupBy("shipping_id", "email_key")
        .agg(F.min("first_event_date").alias("order_time"), *extra_aggs)
    )


def aggregate_point_orders(events: DataFrame) -> DataFrame:
    """Return pickup point orders, with `to_locker` set if any part was delivered to a locker."""
    return customer_orders(
        events.filter(F.col("delivery_mode").isin(*POINT_MODES)),
        any_true(F.col("delivery_mode") == LOCKER_MODE).alias("to_locker"),
    )
