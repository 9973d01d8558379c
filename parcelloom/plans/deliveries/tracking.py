"""Pickup delays and shipment paths derived from the tracking scan feed."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.periods import seconds_between
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.ordered import day_block, exact_quantiles
from parcelloom.operators.records import union_by_name, top_per_group
from parcelloom.operators.shares import with_percentage
from parcelloom.sources.feeds import (
    parse_announcements,
    parse_scans,
    pickup_scans,
    read_feed,
)
from parcelloom.workspace import materialize

# Maximum scans per shipment to collect without compaction (about 1 MB).
_MAX_COLLECTED_SCANS = 10_000


def pickup_delay_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from first announcement to first pickup, by retailer.

    A shipment is `measured` if it was picked up at or after its announcement. The median and
    90th percentile are exact, in whole seconds.
    """
    announcements = parse_announcements(
        read_feed(spark, data_dir, "announcements"),
        ["codeenseigne"],
        required=["idfast", "dateannonce"],
    )
    pickups = (
        pickup_scans(read_feed(spark, data_dir, "tracking_events"))
        .groupBy(F.col("id_expedition").alias("idfast"))
        .agg(F.min("scanned_at").alias("picked_up_at"))
    )
    delay = seconds_between("dateannonce", "picked_up_at")
    delays = (
        top_per_group(announcements, ["idfast"], ["dateannonce", "message_id"], 1)
        .join(pickups, "idfast", "left")
        .select("codeenseigne", F.when(delay >= 0, delay.cast("long")).alias("delay"))
    )
    levels = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        delays, ["codeenseigne"], "delay", levels
    ).withColumnsRenamed({"rows": "announced", "values": "measured"})


def _drop_consecutive_duplicates(items: Column) -> Column:
    return F.filter(
        items, lambda item, index: ~item.eqNullSafe(F.get(items, index - 1))
    )


def _compact_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate scans, keeping code changes and each shipment's first and last scan per day."""
    day_window = Window.partitionBy("id_expedition", day_block("scanned_at")).orderBy(
        "scanned_at", "code"
    )
    is_code_change = ~F.col("code").eqNullSafe(F.lag("code").over(day_window))
    is_last_of_day = F.lead("scanned_at").over(day_window).isNull()
    return (
        scans.distinct()
        .withColumn("kept", is_code_change | is_last_of_day)
        .filter("kept")
        .drop("kept")
    )


def _compact_skewed_shipments(scans: DataFrame) -> DataFrame:
    """Compact the scans of shipments with too many to collect. Expects materialized `scans`.

    Scans are counted per hash bucket, which is far cheaper than per shipment. A bucket holds half
    the limit on average. If it exceeds the limit, all of its shipments are compacted.
    """
    num_buckets = 2 * scans.count() // _MAX_COLLECTED_SCANS + 1
    scans = scans.withColumn("lot", F.pmod(F.xxhash64("id_expedition"), num_buckets))
    bucket_sizes = scans.groupBy("lot").count()
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("count") > _MAX_COLLECTED_SCANS).select("lot")
    )
    regular_scans = lookup_join(scans, skewed_buckets, "lot", "left_anti").drop("lot")
    skewed_scans = lookup_join(scans, skewed_buckets, "lot", "left_semi").drop("lot")
    return union_by_name(regular_scans, _compact_scans(skewed_scans))


def build_shipment_paths(scans: DataFrame) -> DataFrame:
    """Build each shipment's `path` of scan codes and its duration in `seconds`.

    Consecutive duplicate codes are dropped. The valid `scans` are shuffled once, by shipment.
    Only skewed shipments are first compacted per day, so no task has to hold all of their scans.
    """
    scans = materialize(scans.select("id_expedition", "scanned_at", "code"))
    sequences = (
        _compact_skewed_shipments(scans)
        # Repartition first: raw rows are smaller to shuffle than partially aggregated lists.
        .repartition("id_expedition")
        .groupBy("id_expedition")
        .agg(
            F.sort_array(F.collect_list(F.struct("scanned_at", "code")))["code"].alias(
                "codes"
            ),
            seconds_between(F.min("scanned_at"), F.max("scanned_at")).alias("seconds"),
        )
    )
    path = F.array_join(_drop_consecutive_duplicates(F.col("codes")), ">")
    return sequences.select("id_expedition", path.alias("path"), "seconds")


def tracking_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of each scan code sequence."""
    paths = materialize(
        build_shipment_paths(parse_scans(read_feed(spark, data_dir, "tracking_events")))
        .groupBy("path")
        .agg(F.count("*").alias("shipment_count"), F.sum("seconds").alias("seconds"))
    )
    mean_hours = F.col("seconds").cast("double") / F.col("shipment_count") / 3600
    return with_percentage(paths, "shipment_count").select(
        "path", "shipment_count", "percentage", mean_hours.alias("mean_hours")
    )
