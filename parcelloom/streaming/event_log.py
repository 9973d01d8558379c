"""Streaming jobs that consume the parcel event log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import is_true
from parcelloom.functions.periods import (
    truncate_to_day,
    add_interval,
    timestamp_ntz_lit,
)
from parcelloom.operators.locations import POINT_CODE_COLUMNS_BY_ROLE
from parcelloom.plans.events import (
    ACTIVITY_MONTHS,
    AVAILABLE,
    DELIVERED,
    first_event_time,
    is_event_type,
    filter_recent_activity,
    aggregate_recipient_usage,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.tables import read_table
from parcelloom.streaming.runner import StreamRun

_EVENT_KEY_COLUMNS = ("numero_colis", "event_type", "event_date")


def stream_daily_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain the count of distinct parcels delivered per day, country and delivery mode.

    Rows loaded more than `late_after_days` after their event are routed to the `too_late` folder.
    Lateness depends only on the row itself, so counts are independent of micro-batch boundaries.
    """
    run = StreamRun(spark, data_dir, "stream_daily_deliveries", output, follow, batches)
    events = run.read(
        "parcel_events",
        [*_EVENT_KEY_COLUMNS, "event_country", "delivery_mode", "loaded_at"],
    )
    deliveries = events.filter(is_event_type(DELIVERED)).dropna(
        subset=list(_EVENT_KEY_COLUMNS)
    )
    is_late = F.col("loaded_at") > add_interval(
        "event_date", timedelta(days=late_after_days)
    )
    group_keys = ["delivery_day", "event_country", "delivery_mode"]
    daily_counts = (
        deliveries.filter(~is_late)
        .withColumn("delivery_day", truncate_to_day("event_date"))
        .select(*group_keys, "numero_colis")
        .dropDuplicates()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("parcel_count"))
    )
    counts_table = run.upsert(daily_counts, "counts", group_keys)
    run.append(deliveries.filter(is_late), "too_late")
    run.run()
    return counts_table.read()


def stream_uncollected_parcels(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    run_date: date = DEFAULT_RUN_DATE,
    wait_days: int = 7,
) -> DataFrame:
    """Maintain alerts for parcels not collected from their delivery point within `wait_days`.

    An alert is stored as soon as the parcel is available and deleted by an on-time delivery, even
    if that event arrives late. It becomes active once `due_at` has passed, so no further event is
    needed to trigger it. Returns the alerts due by `run_date`.
    """
    run = StreamRun(
        spark, data_dir, "stream_uncollected_parcels", output, follow, batches
    )
    events = run.read("parcel_events", [*_EVENT_KEY_COLUMNS, "delivery_point_code"])
    point_code = F.col("delivery_point_code")
    sort_key = F.when(
        is_event_type(AVAILABLE),
        F.struct("event_date", point_code.isNull(), point_code),
    )
    collection_status = (
        events.filter(is_event_type(AVAILABLE, DELIVERED))
        .dropna(subset=list(_EVENT_KEY_COLUMNS))
        .groupBy("numero_colis")
        .agg(
            F.min_by(point_code, sort_key).alias("point_code"),
            first_event_time(AVAILABLE).alias("available_at"),
            add_interval(first_event_time(AVAILABLE), timedelta(days=wait_days)).alias(
                "due_at"
            ),
            first_event_time(DELIVERED).alias("delivered_at"),
        )
        .dropna(subset=["available_at"])
        .withColumn("collected", is_true(F.col("delivered_at") <= F.col("due_at")))
    )
    alerts_table = run.upsert(
        collection_status, "alerts", ["numero_colis"], delete_flag="collected"
    )
    run.run()
    return alerts_table.read().filter(F.col("due_at") <= timestamp_ntz_lit(run_date))


def stream_customer_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Maintain each recipient's locker and staffed-point usage flags and last parcel date."""
    run = StreamRun(spark, data_dir, "stream_customer_usage", output, follow, batches)
    columns = ["event_type", "event_date", "status", "creation_date", "recipient_email"]
    events = run.read("parcel_events", [*columns, *POINT_CODE_COLUMNS_BY_ROLE.values()])
    locations = read_table(spark, data_dir, "pickup_locations")
    usage = aggregate_recipient_usage(
        filter_recent_activity(events, run_date, months), locations
    )
    profiles_table = run.upsert(usage, "profiles", ["email_key"])
    run.run()
    return profiles_table.read()
