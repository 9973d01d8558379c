"""Service quality reports: milestone funnel, collection wait times and unused labels."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true, percentage
from parcelloom.functions.periods import (
    add_interval,
    timestamp_ntz_lit,
    truncate_to_month,
    seconds_between,
)
from parcelloom.operators.ordered import exact_quantiles
from parcelloom.operators.records import union_by_name
from parcelloom.plans.events import (
    AVAILABLE,
    CANCELLED,
    DELIVERED,
    IN_TRANSIT,
    PICKED_UP,
    RETURNED,
    first_event_time,
    is_event_type,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.tables import read_table

FUNNEL_STEPS = {
    "picked_up": PICKED_UP,
    "available": AVAILABLE,
    "delivered": DELIVERED,
    "returned": RETURNED,
}


def _read_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "parcel_events")
    return events.dropna(subset=["numero_colis", "event_date"])


def parcel_milestone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels that reached each funnel step, by month of first event.

    The share reports count only delivered parcels; this shows their fraction of total volume.
    """
    return (
        _read_dated_events(spark, data_dir)
        .groupBy("numero_colis")
        .agg(
            truncate_to_month(F.min("event_date")).alias("month"),
            *[
                first_event_time(event_type).alias(step)
                for step, event_type in FUNNEL_STEPS.items()
            ],
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("parcel_count"),
            *[F.count(step).alias(step) for step in FUNNEL_STEPS],
        )
        .withColumn("delivered_percentage", percentage("delivered", "parcel_count"))
    )


def collection_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes from parcel arrival to collection, by arrival month and delivery mode.

    A parcel is `collected` if its first delivery under that mode is at or after its arrival. The
    median and 90th percentile are exact, and indicate locker compartment turnover.
    """
    wait_seconds = seconds_between(
        first_event_time(AVAILABLE), first_event_time(DELIVERED)
    )
    wait_times = (
        _read_dated_events(spark, data_dir)
        .filter(is_event_type(AVAILABLE, DELIVERED))
        .groupBy("numero_colis", "delivery_mode")
        .agg(
            truncate_to_month(first_event_time(AVAILABLE)).alias("month"),
            F.when(wait_seconds >= 0, F.floor(wait_seconds / 60).cast("long")).alias(
                "minutes"
            ),
        )
        .dropna(subset=["month"])
    )
    levels = {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    return exact_quantiles(
        wait_times, ["month", "delivery_mode"], "minutes", levels
    ).withColumnsRenamed({"rows": "arrived", "values": "collected"})


def unused_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    grace_days: int = 30
) -> DataFrame:
    """Return unshipped parcels last labelled at least `grace_days` ago, with the amount billed.

    The user who created the latest label is due a reminder, or a refund if it is `cancelled`.
    Any scan from pickup onwards counts as shipped, since individual events are often missing.
    """
    labels = read_table(spark, data_dir, "shipments").dropna(subset=["date_creation"])
    shipped_types = [IN_TRANSIT, *FUNNEL_STEPS.values()]
    events = read_table(spark, data_dir, "parcel_events").filter(
        is_event_type(CANCELLED, *shipped_types)
    )
    invoice_lines = read_table(spark, data_dir, "billing").distinct()
    recency_key = F.struct("date_creation", "id_envoi")
    is_overdue = add_interval(
        "labelled_at", timedelta(days=grace_days)
    ) <= timestamp_ntz_lit(run_date)
    return (
        union_by_name(
            labels, events.select("numero_colis", "event_type"), invoice_lines
        )
        .dropna(subset=["numero_colis"])
        .groupBy("numero_colis")
        .agg(
            F.max_by("id_utilisateur", recency_key).alias("id_utilisateur"),
            F.max("date_creation").alias("labelled_at"),
            F.zeroifnull(F.sum("montant_centimes")).alias("amount_cents"),
            any_true(is_event_type(CANCELLED)).alias("cancelled"),
            any_true(is_event_type(*shipped_types)).alias("handed_in"),
        )
        .filter(is_overdue & ~F.col("handed_in"))
        .drop("handed_in")
    )
