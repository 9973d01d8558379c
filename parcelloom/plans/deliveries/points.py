"""Pickup point volume and occupancy reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import add_interval, in_trailing_window
from parcelloom.functions.places import department, is_masked
from parcelloom.operators.locations import get_point_types
from parcelloom.operators.ordered import as_of_join, day_block, with_running_aggregates
from parcelloom.operators.records import top_per_group
from parcelloom.plans.events import (
    AVAILABLE,
    DELIVERED,
    RETURNED,
    is_event_type,
    read_deliveries,
)
from parcelloom.settings import DEFAULT_RUN_DATE, HOME_COUNTRY
from parcelloom.sources.tables import read_table


def top_points_per_department(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12,
    top: int = 3,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top staffed points and lockers by parcel count for each recipient department.

    A point listed under both types is ranked under both. Ties are broken by ascending point code.
    """
    volumes = (
        read_deliveries(spark, data_dir, "numero_colis")
        .filter(F.col("recipient_country") == country)
        .filter(in_trailing_window("first_event_date", run_date, months))
        .filter(~is_masked("recipient_postal_code"))
        .groupBy(
            department("recipient_postal_code").alias("department"),
            F.col("delivery_point_code").alias("point_code"),
        )
        .agg(F.count_distinct("numero_colis").alias("parcel_count"))
        .join(
            get_point_types(read_table(spark, data_dir, "pickup_locations")),
            "point_code",
        )
    )
    top_points = top_per_group(
        volumes,
        ["department", "point_type"],
        [F.desc("parcel_count"), "point_code"],
        top,
    )
    return top_points.select(
        "department", "point_type", "position", "point_code", "parcel_count"
    )


def build_dwell_intervals(events: DataFrame, max_dwell: timedelta) -> DataFrame:
    """Build one half-open dwell interval [`start`, `end`) per parcel and `point_code`.

    An interval starts when the parcel first becomes available at the point. It ends at the parcel's
    next delivery or return, at any location, and its duration is capped at `max_dwell`.
    """
    valid_events = events.dropna(subset=["numero_colis", "event_date"])
    arrivals = (
        valid_events.filter(
            is_event_type(AVAILABLE) & F.col("delivery_point_code").isNotNull()
        )
        .groupBy("numero_colis", F.col("delivery_point_code").alias("point_code"))
        .agg(F.min("event_date").alias("start"))
    )
    departures = (
        valid_events.filter(is_event_type(DELIVERED, RETURNED))
        .select("numero_colis", "event_date")
        .distinct()
    )
    return (
        as_of_join(
            arrivals, departures, ["numero_colis"], "start", "event_date", "forward"
        )
        .withColumn("end", F.least("event_date", add_interval("start", max_dwell)))
        .filter(F.col("end") > F.col("start"))
        .drop("event_date")
    )


def point_peak_occupancy(
    spark: SparkSession, data_dir: str, *, longest_stay_days: int = 14
) -> DataFrame:
    """Compute each point's peak parcel occupancy and the time it was first reached."""
    events = read_table(spark, data_dir, "parcel_events")
    deltas = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    net_changes = (
        build_dwell_intervals(events, timedelta(days=longest_stay_days))
        .select("point_code", F.inline(deltas))
        .groupBy("point_code", "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("arrivals"),
        )
    )
    occupancy = with_running_aggregates(
        net_changes,
        ["point_code"],
        ["at"],
        day_block("at"),
        {"waiting": F.col("change"), "arrived": F.col("arrivals")},
    )
    return occupancy.groupBy("point_code").agg(
        F.max("arrived").alias("stays"),
        F.max("waiting").alias("peak_parcels"),
        F.min_by("at", F.struct(-F.col("waiting"), "at")).alias("peak_at"),
    )
