"""Spending forecasts for private senders."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import truncate_to_day, shift_months
from parcelloom.models.training import fit_or_load
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import union_by_name, top_per_group
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

FEATURES = ("active_days_last_year", "parcels_last_year", "recency_days", "tenure_days")

_USER_ID_COLUMN = "id_utilisateur"
_MONTHS_PER_YEAR = 12
# Offsets of the training snapshots, in months before the cutoff.
_TRAINING_LAGS = (12, 15, 18, 21, 24)
# Label scale: MLlib initialises estimates at 0.1 or more, and converges only from above the mean.
_UNIT_CENTS = 100_000


def sender_daily_activity(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate newly labelled `parcels` and billed `cents` per user and `day`."""
    valid_shipments = shipments.dropna(
        subset=["numero_colis", _USER_ID_COLUMN, "date_creation"]
    )
    first_shipments = top_per_group(
        valid_shipments, ["numero_colis"], ["date_creation", "id_envoi"], 1
    )
    charges = lookup_join(billing.distinct(), first_shipments, "numero_colis", "inner")
    return (
        union_by_name(
            first_shipments.select(
                _USER_ID_COLUMN,
                truncate_to_day("date_creation").alias("day"),
                "numero_colis",
            ),
            charges.select(
                _USER_ID_COLUMN, F.col("date_facture").alias("day"), "montant_centimes"
            ),
        )
        .groupBy(_USER_ID_COLUMN, "day")
        .agg(
            F.count("numero_colis").alias("parcels"),
            F.sum("montant_centimes").alias("cents"),
        )
    )


def sender_snapshots(daily_activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute sender features as of each `cutoff`, with `actual_cents` for the following year."""
    day, cutoff = F.col("day"), F.col("cutoff")
    active_day = F.when((day < cutoff) & (F.col("parcels") > 0), day)

    def sum_over_year(column: str, offset: int) -> Column:
        in_window = (day >= F.add_months(cutoff, offset)) & (
            day < F.add_months(cutoff, offset + _MONTHS_PER_YEAR)
        )
        return F.zeroifnull(F.sum(F.when(in_window, F.col(column))))

    return (
        daily_activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy(_USER_ID_COLUMN, "cutoff")
        .agg(
            F.count_if(active_day >= F.add_months(cutoff, -_MONTHS_PER_YEAR)).alias(
                "active_days_last_year"
            ),
            sum_over_year("parcels", -_MONTHS_PER_YEAR).alias("parcels_last_year"),
            F.datediff(cutoff, F.max(active_day)).alias("recency_days"),
            F.datediff(cutoff, F.min(active_day)).alias("tenure_days"),
            sum_over_year("cents", -_MONTHS_PER_YEAR).alias("previous_cents"),
            sum_over_year("cents", 0).alias("actual_cents"),
        )
        .dropna(subset=["tenure_days"])
    )


def sender_value_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = date(2023, 11, 1),
) -> DataFrame:
    """Forecast each private sender's spend in the year from `cutoff`, alongside prior and actual spend.

    Uses Poisson regression, whose predictions are non-negative and sum to the expected total. The
    model is trained on earlier years whose outcomes were known by the cutoff, and saved to `output`.
    Pass `model` to score with a saved model. Without training data, predicts the prior year's spend.
    """
    daily_activity = sender_daily_activity(
        *[read_table(spark, data_dir, name) for name in ("shipments", "billing")]
    )
    users = read_table(spark, data_dir, "web_users")
    cutoffs = [cutoff, *(shift_months(cutoff, -lag) for lag in _TRAINING_LAGS)]
    private_users = users.filter(~F.col("est_pro")).select(
        F.col("id").alias(_USER_ID_COLUMN)
    )
    snapshots = materialize(
        sender_snapshots(daily_activity, cutoffs).join(private_users, _USER_ID_COLUMN)
    )
    features = {f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES}
    snapshots = snapshots.withColumns(features)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GeneralizedLinearRegression(family="poisson", regParam=0.001),
        ]
    )
    # Floor the label at one cent so the log of the expected amount is finite even if all spend is zero.
    label = F.greatest("actual_cents", F.lit(1)) / _UNIT_CENTS
    training_df = snapshots.filter(F.col("cutoff") < cutoff).withColumn("label", label)
    output_dir = resolve_output_folder(spark, output, "sender_value_forecast")
    fitted_model = fit_or_load(pipeline, training_df, output_dir, model)
    senders = snapshots.filter(F.col("cutoff") == cutoff)
    if fitted_model is None:
        predicted_cents = F.greatest("previous_cents", F.lit(0.0))
    else:
        senders = fitted_model.transform(senders)
        predicted_cents = F.round(F.col("prediction") * _UNIT_CENTS, 2)
    return senders.select(
        _USER_ID_COLUMN,
        "previous_cents",
        "actual_cents",
        predicted_cents.alias("predicted_cents"),
    )
