"""Monthly delivery summary, refreshed by overwriting only stale month partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.periods import timestamp_ntz_lit, truncate_to_month
from parcelloom.plans.events import read_deliveries
from parcelloom.sources.storage import StoragePath
from parcelloom.workspace import resolve_output_folder

_GROUP_KEYS = ("month", "recipient_country", "delivery_mode")


def _checksum_agg() -> Column:
    """Return an aggregate checksum that detects any added row, regardless of its `loaded_at`."""
    row_hash = F.xxhash64(
        F.to_json(F.struct(*_GROUP_KEYS, "numero_colis", "loaded_at"))
    )
    return F.sum(row_hash.cast("decimal(28,0)")).alias("fingerprint")


def _summarize(deliveries: DataFrame, loaded_since: date) -> DataFrame:
    """Count distinct parcels per group, in total and before `loaded_since`, and add a checksum.

    `previous_count` is computed from the source rows rather than the stored table, so a complete
    or partial refresh is safe to rerun.
    """
    return (
        deliveries.groupBy(*_GROUP_KEYS, "numero_colis")
        .agg(
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
            _checksum_agg(),
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("parcel_count"),
            F.count_if(F.col("first") < timestamp_ntz_lit(loaded_since)).alias(
                "previous_count"
            ),
            F.lit(loaded_since).alias("previous_until"),
            F.max("last").alias("last_loaded_at"),
            F.sum("fingerprint").alias("fingerprint"),
        )
    )


def _overwrite_month_partitions(summary: DataFrame, folder: str) -> None:
    num_partitions = summary.sparkSession.sparkContext.defaultParallelism
    writer = summary.repartition(num_partitions, "month").write.partitionBy("month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def _find_stale_months(
    deliveries: DataFrame, stored: DataFrame, loaded_since: date
) -> list[date]:
    """Return the months whose stored checksum or `previous_count` is missing or out of date."""
    cutoff = F.col("previous_until")
    before_cutoffs = F.col("last_loaded_at") < F.least(cutoff, F.lit(loaded_since))
    stored_checksums = (
        stored.filter((cutoff == loaded_since) | before_cutoffs)
        .groupBy("month")
        .sum("fingerprint")
    )
    stale_months = (
        deliveries.groupBy("month").agg(_checksum_agg()).subtract(stored_checksums)
    )
    return [row.month for row in stale_months.collect()]


def monthly_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loaded_since: date = date(2024, 11, 1),
) -> DataFrame:
    """Refresh the stored parcel counts per month, country and mode, and report recent changes.

    The summary stores checksums of its source rows. Distinct counts are not additive, so a changed
    month is recomputed in full. `loaded_since` only defines `previous_count` and `refreshed`; it
    never excludes rows. If `output` has no summary yet, it is first initialized from the rows
    loaded before `loaded_since`.
    """
    deliveries = read_deliveries(spark, data_dir, "numero_colis", "event_date")
    deliveries = deliveries.withColumn("month", truncate_to_month("event_date"))
    folder = resolve_output_folder(spark, output, "monthly_delivery_refresh")
    baseline = _summarize(
        deliveries.filter(F.col("loaded_at") < timestamp_ntz_lit(loaded_since)),
        loaded_since,
    )
    if not StoragePath(spark, folder).glob("month=*"):
        _overwrite_month_partitions(baseline, folder)
    reader = spark.read.schema(baseline.schema)
    if stale_months := _find_stale_months(
        deliveries, reader.parquet(folder), loaded_since
    ):
        # Filter on `event_date` for predicate pushdown; the derived `month` cannot be pushed down.
        recent = deliveries.filter(
            F.col("event_date") >= timestamp_ntz_lit(min(stale_months))
        )
        _overwrite_month_partitions(
            _summarize(recent.filter(F.col("month").isin(stale_months)), loaded_since),
            folder,
        )
    # A month has one row per country and mode, which bounds the window partition size.
    refreshed = F.max("last_loaded_at").over(
        Window.partitionBy("month")
    ) >= timestamp_ntz_lit(loaded_since)
    return reader.parquet(folder).select(
        *_GROUP_KEYS, "parcel_count", "previous_count", refreshed.alias("refreshed")
    )
