"""Drill-down reports on parcels, shipments and scans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import truncate_to_month, in_trailing_window
from parcelloom.operators.records import latest_per_key
from parcelloom.operators.shares import (
    category_mix,
    distinct_ratio,
    dominant_category,
    share_of_total,
)
from parcelloom.plans.deliveries.profile import MODE_MONTHS
from parcelloom.plans.events import (
    POINT_MODES,
    POINT_TYPES,
    filter_point_collections,
    filter_point_deliveries,
    read_deliveries,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.feeds import (
    SCAN_FIELDS,
    parse_announcements,
    parse_scans,
    read_feed,
)
from parcelloom.sources.tables import read_table


def parcel_pickup_types(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    strategy: str = "alphabetical",
) -> DataFrame:
    """Return the parcels counted in `dominant_pickup_share` with their assigned pickup type."""
    pickups = filter_point_collections(
        read_table(spark, data_dir, "parcel_events"), run_date, MODE_MONTHS
    )
    return dominant_category(
        pickups, "numero_colis", "type_point_retrait", POINT_TYPES, strategy
    )


def shipment_mode_usage(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the shipments counted in `mode_mix_share` with their delivery mode, or `Mixed`."""
    deliveries = filter_point_deliveries(
        read_table(spark, data_dir, "parcel_events"), run_date, MODE_MONTHS
    )
    return category_mix(deliveries, "shipping_id", "delivery_mode", POINT_MODES)


def parcels_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average parcels per delivered shipment, for converting between the two units."""
    deliveries = read_deliveries(spark, data_dir)
    counts = distinct_ratio(deliveries, "numero_colis", "shipping_id", scale=3)
    return counts.toDF("parcel_count", "shipment_count", "parcels_per_shipment")


def trailing_delivery_totals(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count parcels first delivered in the last 12, 24 and 36 months, per recipient country."""
    count_aggs = [
        F.count_if(in_trailing_window("delivered_at", run_date, n, capped=True)).alias(
            f"parcels_{n}"
        )
        for n in (12, 24, 36)
    ]
    return (
        read_deliveries(spark, data_dir, "numero_colis", "event_date")
        .groupBy("recipient_country", "numero_colis")
        .agg(F.min("event_date").alias("delivered_at"))
        .groupBy("recipient_country")
        .agg(*count_aggs)
    )


def billing_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice line share per billing code, to check the label reports' channel coverage."""
    shares = share_of_total(read_table(spark, data_dir, "billing"), ["code_client"])
    return shares.withColumnRenamed("count", "billing_lines")


def announcement_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shipment announcement with its delivery details, for tracing corrections."""
    fields = [
        "idfast",
        "dateannonce",
        "modelivraisoncode",
        "point_remise",
        "pays_livraison",
    ]
    messages = read_feed(spark, data_dir, "announcements")
    return parse_announcements(messages, fields, required=["idfast"]).select(
        "message_id", *fields
    )


def last_scan_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scan for each shipment, breaking ties by highest `message_id`."""
    scans = parse_scans(read_feed(spark, data_dir, "tracking_events"))
    latest_scans = latest_per_key(
        scans, ["id_expedition"], ["scanned_at", "message_id"]
    )
    return latest_scans.select(*SCAN_FIELDS)


def monthly_scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid scan messages per month and code, to detect feed gaps and clock errors."""
    return (
        parse_scans(read_feed(spark, data_dir, "tracking_events"))
        .groupBy(truncate_to_month("scanned_at").alias("month"), "code")
        .agg(F.count("*").alias("messages"))
    )
