"""Parcel transit time prediction, from pickup to arrival at the destination pickup point."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import (
    truncate_to_day,
    hours_between,
    timestamp_ntz_lit,
)
from parcelloom.functions.places import department
from parcelloom.models.training import SCORE_DECIMALS, fit_or_load
from parcelloom.plans.events import (
    AVAILABLE,
    PICKED_UP,
    first_event_time,
    is_event_type,
)
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

# Fallback prediction when there are no completed journeys to train on.
DEFAULT_TRANSIT_HOURS = 72.0

_LOCATION_COLUMNS = (
    "sender_country",
    "sender_postal_code",
    "recipient_country",
    "recipient_postal_code",
    "pickup_point_code",
)


def parcel_journeys(events: DataFrame) -> DataFrame:
    """Return one row per parcel that arrived after pickup, with location columns as of pickup."""
    pickup = F.struct(F.col("event_date").alias("picked_up_at"), *_LOCATION_COLUMNS)
    return (
        events.filter(is_event_type(PICKED_UP, AVAILABLE))
        .dropna(subset=["numero_colis", "event_date"])
        .groupBy("numero_colis")
        .agg(
            F.min(F.when(is_event_type(PICKED_UP), pickup)).alias("pickup"),
            first_event_time(AVAILABLE).alias("arrived_at"),
        )
        .select("numero_colis", "pickup.*", "arrived_at")
        .filter(F.col("arrived_at") > F.col("picked_up_at"))
        .withColumn("actual_hours", hours_between("picked_up_at", "arrived_at"))
    )


def _build_features() -> dict[str, Column]:
    """Build the categorical features known at pickup. Null or unseen categories have no effect."""
    origin, destination = (
        F.concat(
            F.upper(f"{party}_country"), department(F.trim(f"{party}_postal_code"))
        )
        for party in ("sender", "recipient")
    )
    return {
        "origin": origin,
        "destination": destination,
        "local": origin == destination,
        "domestic": F.upper("sender_country") == F.upper("recipient_country"),
        "point": F.upper("pickup_point_code"),
        "weekday": F.dayname(truncate_to_day("picked_up_at")),
        "month": F.monthname(truncate_to_day("picked_up_at")),
    }


def transit_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Return predicted and actual transit hours for parcels picked up on or after `cutoff`.

    Uses ridge regression on log transit time, which targets the typical journey and is robust to
    outliers. The model is trained on parcels that arrived before the cutoff and saved to `output`.
    Pass `model` to score with a saved model.
    """
    features = _build_features()
    journeys = materialize(
        parcel_journeys(read_table(spark, data_dir, "parcel_events"))
    )
    journeys = journeys.withColumns(features)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=2**15
            ),
            LinearRegression(regParam=0.002, standardization=False, maxIter=25),
        ]
    )
    training_df = journeys.filter(F.col("arrived_at") < timestamp_ntz_lit(cutoff))
    fitted_model = fit_or_load(
        pipeline,
        training_df.withColumn("label", F.log("actual_hours")),
        resolve_output_folder(spark, output, "transit_time_model"),
        model,
    )
    parcels = journeys.filter(F.col("picked_up_at") >= timestamp_ntz_lit(cutoff))
    if fitted_model is None:
        predicted_hours = F.lit(DEFAULT_TRANSIT_HOURS)
    else:
        parcels = fitted_model.transform(parcels)
        predicted_hours = F.exp(F.round("prediction", SCORE_DECIMALS))
    return parcels.select(
        "numero_colis",
        "picked_up_at",
        "actual_hours",
        predicted_hours.alias("predicted_hours"),
    )
