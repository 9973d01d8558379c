"""Customer usage by pickup point and pickup point type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_month, in_trailing_window
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import with_email_key
from parcelloom.plans.events import (
    LOCKER_TYPE,
    STAFFED_TYPE,
    filter_point_collections,
    aggregate_point_orders,
    read_deliveries,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize


def customer_dominant_type(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 24
) -> DataFrame:
    """Return each customer's top pickup point type by parcels collected; ties go to lockers."""
    events = filter_point_collections(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    n_staffed = F.col("rel_parcels")
    n_locker = F.col("apm_parcels")
    return (
        with_email_key(events.dropna(subset=["numero_colis"]), "recipient_email")
        .select("email_key", "type_point_retrait", "numero_colis")
        .distinct()
        .groupBy("email_key")
        .agg(
            F.count_if(F.col("type_point_retrait") == STAFFED_TYPE).alias(
                "rel_parcels"
            ),
            F.count_if(F.col("type_point_retrait") == LOCKER_TYPE).alias("apm_parcels"),
        )
        .withColumn(
            "dominant_type",
            F.when(n_staffed > n_locker, STAFFED_TYPE).otherwise(LOCKER_TYPE),
        )
        .withColumn(
            "dominant_share", F.greatest(n_staffed, n_locker) / (n_staffed + n_locker)
        )
    )


def locker_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locker adopters and their subsequent orders by month of first locker order.

    `from_pudo` counts adopters who previously used a staffed point. Orders with the same timestamp
    as the first locker order count as neither earlier nor later.
    """
    orders = aggregate_point_orders(read_table(spark, data_dir, "parcel_events"))
    adoptions = (
        orders.filter("to_locker")
        .groupBy("email_key")
        .agg(F.min("order_time").alias("adopted_at"))
    )
    is_after_adoption = F.col("order_time") > F.col("adopted_at")
    return (
        lookup_join(orders, adoptions, "email_key", "inner")
        .groupBy("email_key", "adopted_at")
        .agg(
            any_true(F.col("order_time") < F.col("adopted_at")).alias("from_pudo"),
            F.count_if(is_after_adoption).alias("later_orders"),
            F.count_if(is_after_adoption & F.col("to_locker")).alias(
                "later_apm_orders"
            ),
        )
        .groupBy(truncate_to_month("adopted_at").alias("adoption_month"))
        .agg(
            F.count("*").alias("adopters"),
            F.count_if("from_pudo").alias("from_pudo"),
            F.sum("later_orders").alias("later_orders"),
            F.sum("later_apm_orders").alias("later_apm_orders"),
        )
    )


def favorite_point_loyalty(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 36
) -> DataFrame:
    """Compare each web user's declared favorite pickup point with their most used one."""
    deliveries = read_deliveries(
        spark, data_dir, "numero_colis", "delivery_point_code"
    ).filter(in_trailing_window("event_date", run_date, months))
    point = F.col("delivery_point_code")
    # The row with a null point is the customer's total, in which a diverted parcel counts once.
    parcel_counts = materialize(
        with_email_key(deliveries, "recipient_email")
        .groupingSets([["email_key", point], ["email_key"]], "email_key", point)
        .agg(F.count_distinct("numero_colis").alias("parcels"))
    )
    sort_key = F.when(point.isNotNull(), F.struct(-F.col("parcels"), point))
    usage_stats = parcel_counts.groupBy("email_key").agg(
        F.max("parcels").alias("parcel_count"),
        F.min_by(point, sort_key).alias("most_used_code"),
        F.min_by("parcels", sort_key).alias("most_used_parcels"),
    )
    users = with_email_key(read_table(spark, data_dir, "web_users"), "email")
    favorite_join_keys = {
        "email_key": "email_key",
        "favorite_pickup_code": "delivery_point_code",
    }
    users = lookup_join(users, usage_stats, "email_key", "inner")
    return lookup_join(users, parcel_counts, favorite_join_keys).select(
        "id",
        "parcel_count",
        "most_used_code",
        "most_used_parcels",
        "favorite_pickup_code",
        F.zeroifnull("parcels").alias("favorite_parcels"),
        F.col("parcels")
        .eqNullSafe(F.col("most_used_parcels"))
        .alias("favorite_is_top"),
    )
