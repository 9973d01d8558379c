"""Sender metrics: volume concentration, RFM scores and usage flags."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_day, in_trailing_window
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.locations import (
    USAGE_FLAGS,
    with_location_type_flags,
    usage_flag_aggs,
)
from parcelloom.operators.ordered import (
    exact_quantiles,
    with_running_aggregates,
    with_range_blocks,
)
from parcelloom.operators.records import with_email_key
from parcelloom.plans.events import ACTIVITY_MONTHS, filter_recent_activity
from parcelloom.plans.senders.labels import get_private_senders
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize

SCORE_LEVELS = 5


def sender_usage_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Flag each sender's recent use of lockers and staffed points for drop-off and delivery."""
    events = filter_recent_activity(
        read_table(spark, data_dir, "parcel_events"), run_date, months
    )
    parcel_flags = (
        with_location_type_flags(
            events, read_table(spark, data_dir, "pickup_locations")
        )
        .groupBy("numero_colis")
        .agg(*usage_flag_aggs())
    )
    return (
        with_email_key(read_table(spark, data_dir, "parcels"), "email_expediteur")
        .join(parcel_flags, "numero_colis")
        .groupBy("email_key")
        .agg(
            F.count("*").alias("parcel_count"),
            *[any_true(flag).alias(flag) for flag in USAGE_FLAGS],
        )
    )


def sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders by descending parcel count, with their share and cumulative share.

    Ranking is partitioned by range block, so only the block totals pass through a single task.
    """
    senders = (
        with_email_key(read_table(spark, data_dir, "parcels"), "email_expediteur")
        .groupBy("email_key")
        .agg(F.count("*").alias("parcel_count"))
    )
    sort_order = [F.desc("parcel_count"), F.asc("email_key")]
    ranked = with_running_aggregates(
        with_range_blocks(senders, sort_order),
        [],
        sort_order,
        F.col("block"),
        {"position": F.lit(1), "parcels": F.col("parcel_count")},
        overall=True,
    )
    return ranked.select(
        "email_key",
        "parcel_count",
        "position",
        (F.col("parcel_count") / F.col("parcels_overall")).alias("share"),
        (F.col("parcels") / F.col("parcels_overall")).alias("cumulative_share"),
    )


def _with_quintile_scores(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add a 1-5 score for each measure, based on the share of rows with a strictly lower value.

    The score increases by one for each exact quintile boundary the value exceeds. This avoids
    ranking or joining the rows, and only collects four cut points per measure to the driver.
    """
    unpivoted = df.withColumns(measures).unpivot([], list(measures), "measure", "value")
    quantiles = {f"cut_{n}": Fraction(n, SCORE_LEVELS) for n in range(1, SCORE_LEVELS)}
    scores = dict.fromkeys(measures, F.lit(1))
    for row in exact_quantiles(unpivoted, ["measure"], "value", quantiles).collect():
        for quantile_name in quantiles:
            scores[row.measure] += (measures[row.measure] > row[quantile_name]).cast(
                "int"
            )
    return df.withColumns(scores)


def sender_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 36,
) -> DataFrame:
    """Score private senders from 1 to 5 on recency, frequency and monetary value (RFM).

    Reprinted labels and repeated invoice lines are deduplicated. Ties get the same score.
    """
    labels = (
        read_table(spark, data_dir, "shipments")
        .dropna(subset=["numero_colis"])
        .filter(in_trailing_window("date_creation", run_date, months, capped=True))
        .groupBy("id_utilisateur", "numero_colis")
        .agg(F.max("date_creation").alias("date_creation"))
    )
    amounts = (
        read_table(spark, data_dir, "billing")
        .distinct()
        .groupBy("numero_colis")
        .agg(F.sum("montant_centimes").alias("cents"))
    )
    senders = (
        lookup_join(labels, amounts, "numero_colis")
        .groupBy("id_utilisateur")
        .agg(
            F.datediff(F.lit(run_date), truncate_to_day(F.max("date_creation"))).alias(
                "recency_days"
            ),
            F.count("*").alias("parcel_count"),
            F.zeroifnull(F.sum("cents")).alias("amount_cents"),
        )
        .join(
            get_private_senders(read_table(spark, data_dir, "web_users")),
            "id_utilisateur",
        )
        .drop("email_expediteur")
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("parcel_count"),
        "m_score": F.col("amount_cents"),
    }
    return _with_quintile_scores(materialize(senders), measures)
