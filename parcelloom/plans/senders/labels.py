"""Segmentation of private senders by monthly shipping label volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import (
    timestamp_ntz_lit,
    truncate_to_month,
    shift_months,
)
from parcelloom.functions.segments import volume_band
from parcelloom.operators.joins import lookup_join
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import resolve_output_folder

# Default filters for the label reports: start date, brands and billing channels.
DEFAULT_START_DATE = date(2023, 1, 1)
BRANDS = ("X1", "X2")
CHANNELS = ("CANAL_WEB", "PARTENAIRE_Y")

NO_LABELS_BAND = "none"
_SENDER_MONTH_KEYS = ["annee", "mois", "email_expediteur"]


def get_private_senders(users: DataFrame) -> DataFrame:
    """Return `id_utilisateur` and `email_expediteur` for users explicitly marked non-professional."""
    return users.filter(~F.col("est_pro")).select(
        F.col("id").alias("id_utilisateur"), F.col("email").alias("email_expediteur")
    )


def _read_billed_parcels(
    spark: SparkSession, data_dir: str, brands: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Read parcels with their sender and `invoice_lines` count, filtered by brand and channel."""
    invoice_line_counts = (
        read_table(spark, data_dir, "billing")
        .filter(F.col("code_client").isin(*channels))
        .groupBy("numero_colis")
        .agg(F.count("*").alias("invoice_lines"))
    )
    parcels = read_table(spark, data_dir, "parcels").filter(
        F.col("marque").isin(*brands)
    )
    return parcels.select("numero_colis", "email_expediteur").join(
        invoice_line_counts, "numero_colis"
    )


def _read_labels_since(spark: SparkSession, data_dir: str, since: date) -> DataFrame:
    return (
        read_table(spark, data_dir, "shipments")
        .filter(F.col("date_creation") >= timestamp_ntz_lit(since))
        .withColumns(
            {"annee": F.year("date_creation"), "mois": F.month("date_creation")}
        )
    )


def monthly_label_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date = DEFAULT_START_DATE,
    brands: Sequence[str] = BRANDS,
    channels: Sequence[str] = CHANNELS,
    single_file: bool = True,
) -> DataFrame:
    """Export each private sender's monthly volume band as Parquet.

    Volume is the monthly label count times the sender's all-time invoice line count, because labels
    are joined on the sender, not the parcel; see `monthly_label_counts` for the plain count. Both
    sides are pre-aggregated and their counts multiplied to avoid a many-to-many join.
    """
    invoice_line_counts = (
        _read_billed_parcels(spark, data_dir, brands, channels)
        .groupBy("email_expediteur")
        .agg(F.sum("invoice_lines").alias("invoice_lines"))
    )
    label_counts = (
        _read_labels_since(spark, data_dir, since)
        .groupBy("id_utilisateur", "annee", "mois")
        .count()
        .join(
            get_private_senders(read_table(spark, data_dir, "web_users")),
            "id_utilisateur",
        )
        .groupBy(*_SENDER_MONTH_KEYS)
        .agg(F.sum("count").alias("labels"))
    )
    volume = F.col("labels").cast("decimal(19,0)") * F.col("invoice_lines")
    segments = label_counts.join(invoice_line_counts, "email_expediteur").select(
        *_SENDER_MONTH_KEYS, volume_band(volume).alias("segment_etiquettes")
    )
    folder = resolve_output_folder(spark, output, "monthly_label_segments")
    return write_parquet(segments, folder, single_file=single_file)


def monthly_label_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date = DEFAULT_START_DATE,
    brands: Sequence[str] = BRANDS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Export the distinct count of each private sender's own billed parcels, by label month."""
    parcels = _read_billed_parcels(spark, data_dir, brands, channels)
    senders = get_private_senders(read_table(spark, data_dir, "web_users"))
    labels = lookup_join(
        _read_labels_since(spark, data_dir, since), parcels, "numero_colis", "inner"
    )
    counts = (
        lookup_join(labels, senders, senders.columns, "left_semi")
        .groupBy(*_SENDER_MONTH_KEYS)
        .agg(F.count_distinct("numero_colis").alias("labels"))
        .withColumn("segment_etiquettes", volume_band("labels"))
    )
    return write_parquet(
        counts, resolve_output_folder(spark, output, "monthly_label_counts")
    )


def label_band_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = DEFAULT_START_DATE,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count private senders for each month-over-month transition between volume bands.

    Months without labels get the band `none`, so new and churned senders are also counted.
    """
    first_month = since.replace(day=1)
    last_month = run_date.replace(day=1)
    monthly_volumes = (
        _read_labels_since(spark, data_dir, shift_months(first_month, -1))
        .dropna(subset=["numero_colis"])
        .groupBy("id_utilisateur", truncate_to_month("date_creation").alias("month"))
        .agg(F.count_distinct("numero_colis").alias("labels"))
        .join(
            get_private_senders(read_table(spark, data_dir, "web_users")),
            "id_utilisateur",
        )
    )
    # Each month's volume determines `band_after` for that month and `band_before` for the next.
    month_offsets = {"band_before": 1, "band_after": 0}
    band_aggs = [
        volume_band(F.max(F.when(F.col("age") == offset, F.col("labels")))).alias(name)
        for name, offset in month_offsets.items()
    ]
    return (
        monthly_volumes.withColumn(
            "age", F.explode(F.lit(list(month_offsets.values())))
        )
        .groupBy("id_utilisateur", F.add_months("month", "age").alias("month"))
        .agg(*band_aggs)
        .filter(F.col("month").between(first_month, last_month))
        .fillna(NO_LABELS_BAND, list(month_offsets))
        .groupBy("month", *month_offsets)
        .agg(F.count("*").alias("user_count"))
    )
