"""Delivery volumes by route, location, mode and month, for dashboards."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.measures import percentage
from parcelloom.functions.periods import truncate_to_month, shift_months
from parcelloom.functions.places import department, is_masked
from parcelloom.operators.distinct_counts import distinct_cube, rolling_distinct
from parcelloom.operators.locations import (
    LOCKER,
    PUDO,
    POINT_CODE_COLUMNS_BY_ROLE,
    with_location_type_flags,
)
from parcelloom.operators.records import with_email_key
from parcelloom.plans.events import read_deliveries
from parcelloom.settings import DEFAULT_RUN_DATE, HOME_COUNTRY
from parcelloom.sources.tables import read_table


def department_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered parcels per department pair, with each flow's share of its origin's total."""
    flows = (
        read_deliveries(spark, data_dir, "numero_colis")
        .filter(~is_masked("sender_postal_code") & ~is_masked("recipient_postal_code"))
        .groupBy(
            F.col("sender_country").alias("from_country"),
            department("sender_postal_code").alias("from_department"),
            F.col("recipient_country").alias("to_country"),
            department("recipient_postal_code").alias("to_department"),
        )
        .agg(F.count_distinct("numero_colis").alias("parcel_count"))
    )
    origin_total = F.sum("parcel_count").over(
        Window.partitionBy("from_country", "from_department")
    )
    return flows.withColumn("percentage", percentage("parcel_count", origin_total))


def _location_type(role: str) -> Column:
    is_locker = F.col(f"{role}_locker")
    is_pudo = F.col(f"{role}_pudo")
    return (
        F.when(F.col(POINT_CODE_COLUMNS_BY_ROLE[role]).isNull(), "NONE")
        .when(is_locker.isNull(), "UNKNOWN")
        .when(is_locker & is_pudo, "BOTH")
        .when(is_locker, LOCKER)
        .when(is_pudo, PUDO)
        .otherwise("OTHER")
    )


def location_type_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered parcels per month by drop-off and delivery location type.

    Besides `PUDO` and `LOCKER`, a location is `BOTH` if listed under both types, `OTHER` if listed
    under neither, `UNKNOWN` if not listed, and `NONE` if the parcel's point code is null.
    """
    deliveries = read_deliveries(spark, data_dir, "numero_colis", "event_date")
    return (
        with_location_type_flags(
            deliveries, read_table(spark, data_dir, "pickup_locations")
        )
        .groupBy(
            truncate_to_month("event_date").alias("month"),
            _location_type("dropped_in").alias("from_kind"),
            _location_type("sent_to").alias("to_kind"),
        )
        .agg(F.count_distinct("numero_colis").alias("parcel_count"))
    )


def delivery_mode_cube(
    spark: SparkSession, data_dir: str, *, country: str = HOME_COUNTRY
) -> DataFrame:
    """Count delivered shipments and customers by year, department and mode, with all subtotals.

    `totalled` is a bitmask of the rolled-up dimensions (year = 4, department = 2, mode = 1) that
    distinguishes subtotals from null keys. Counts are exact distinct counts and are not additive.
    """
    deliveries = (
        read_deliveries(spark, data_dir, "shipping_id")
        .filter(F.col("recipient_country") == country)
        .select(
            F.year("first_event_date").alias("order_year"),
            department("recipient_postal_code").alias("department"),
            "delivery_mode",
            "shipping_id",
            email_key("recipient_email").alias("email_key"),
        )
    )
    return distinct_cube(
        deliveries,
        ["order_year", "department", "delivery_mode"],
        {"shipment_count": "shipping_id", "customers": "email_key"},
    )


def rolling_purchase_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    history_months: int = 48,
    window_months: int = 12,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute orders per customer over a rolling window, for each month up to the run date.

    Unlike `purchase_frequency`, this identifies customers by normalized email.
    """
    deliveries = read_deliveries(spark, data_dir, "shipping_id").filter(
        F.col("event_country") == country
    )
    counts = rolling_distinct(
        with_email_key(deliveries, "recipient_email").withColumn(
            "month", truncate_to_month("first_event_date")
        ),
        "month",
        {"total_orders": "shipping_id", "unique_customers": "email_key"},
        reported=[
            shift_months(run_date.replace(day=1), -offset)
            for offset in range(history_months)
        ],
        months=window_months,
    )
    return counts.withColumn(
        "average_order_frequency", F.try_divide("total_orders", "unique_customers")
    )
