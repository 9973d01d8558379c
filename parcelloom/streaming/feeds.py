"""Streaming jobs that consume the announcement and scan feeds."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import add_interval
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.ordered import day_block
from parcelloom.operators.records import union_by_name
from parcelloom.plans.customers.base import (
    get_recent_announcements,
    with_clean_delivery,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.feeds import DELIVERY_FIELDS, parse_announcements, pickup_scans
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.storage import StoragePath
from parcelloom.streaming.monthly_log import MonthlyLog
from parcelloom.streaming.runner import StreamRun
from parcelloom.workspace import materialize

_MESSAGE_COLUMNS = ("message_id", "doc")


def stream_latest_announcements(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Maintain the latest version of each shipment announced in the four years up to `run_date`."""
    run = StreamRun(
        spark, data_dir, "stream_latest_announcements", output, follow, batches
    )
    fields = ["marquetech", "codeenseigne", *DELIVERY_FIELDS]
    announcements = get_recent_announcements(
        run.read("announcements", _MESSAGE_COLUMNS), fields, run_date
    )
    record = F.struct("message_id", "dateannonce", *fields)
    latest_announcements = (
        with_clean_delivery(announcements)
        .groupBy("idfast")
        .agg(F.max_by(record, F.struct("dateannonce", "message_id")).alias("latest"))
        .select("idfast", "latest.*")
    )
    shipments_table = run.upsert(latest_announcements, "shipments", ["idfast"])
    run.run()
    return shipments_table.read()


def stream_first_pickups(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Maintain each shipment's first carrier pickup, updated when an earlier scan arrives late."""
    run = StreamRun(spark, data_dir, "stream_first_pickups", output, follow, batches)
    scans = pickup_scans(run.read("tracking_events", _MESSAGE_COLUMNS)).drop("doc")
    # Streaming does not support distinct counts, so union in deduplicated times and count those.
    distinct_times = scans.select(
        "id_expedition", F.col("scanned_at").alias("new_time")
    ).dropDuplicates()
    sort_key = F.when(F.isnotnull("message_id"), F.struct("scanned_at", "message_id"))
    first_pickups = (
        union_by_name(scans, distinct_times)
        .groupBy("id_expedition")
        .agg(
            F.min("scanned_at").alias("date_premier_pec"),
            F.min_by("site", sort_key).alias("site"),
            F.count("new_time").alias("pickup_scans"),
        )
    )
    pickups_table = run.upsert(first_pickups, "pickups", ["id_expedition"])
    run.run()
    return pickups_table.read()


def _time_bucket(within_days: int) -> Column:
    return F.floor(day_block("time") / within_days)


def _get_time_bucket_bounds(messages: DataFrame, within_days: int) -> DataFrame:
    """Return the min and max `time` per feed and bucket, whose join windows cover all times between."""
    by_bucket = messages.groupBy("is_scan", _time_bucket(within_days))
    bounds = by_bucket.agg(F.array(F.min("time"), F.max("time")).alias("times"))
    return bounds.select("is_scan", F.explode("times").alias("time"))


def _collect_time_buckets(
    messages: DataFrame, within_days: int
) -> tuple[set[int], set[int]]:
    """Return the time buckets that announcements can match and the buckets that contain scans.

    The size of the collected result is bounded by the date range, not the row count.
    """
    rows = messages.select(_time_bucket(within_days), "is_scan").distinct().collect()
    announcement_buckets = {
        bucket + offset for bucket, is_scan in rows if not is_scan for offset in (0, 1)
    }
    return announcement_buckets, {bucket for bucket, is_scan in rows if is_scan}


def match_pickups(
    announcements: DataFrame,
    pickups: DataFrame,
    within_days: int,
    buckets: set[int] | None = None,
) -> DataFrame:
    """Join each announcement to its shipment's pickup scans in the next `within_days` days.

    Both inputs need `message_id`, `id_expedition` and `time`. The join key includes a time bucket
    of `within_days` days, so an ID reused over the years only joins to scans close in time. Skew
    within a bucket is handled by the join, which splits hot keys. If `buckets` lists the buckets
    common to both sides, rows in other buckets are filtered out before the shuffle.
    """
    bucket = _time_bucket(within_days)
    announcements = announcements.select(
        F.col("message_id").alias("announcement_id"),
        "id_expedition",
        F.col("time").alias("dateannonce"),
        F.explode(F.array(bucket, bucket + 1)).alias("period"),
    )
    pickups = pickups.select(
        F.col("message_id").alias("scan_id"),
        "id_expedition",
        F.col("time").alias("picked_up_at"),
        bucket.alias("period"),
    )
    if buckets is not None:
        bucket_filter = F.col("period").isin(sorted(buckets))
        announcements = announcements.filter(bucket_filter)
        pickups = pickups.filter(bucket_filter)
    deadline = add_interval("dateannonce", timedelta(days=within_days))
    return (
        lookup_join(announcements, pickups, ["id_expedition", "period"], "inner")
        .filter(F.col("picked_up_at").between(F.col("dateannonce"), deadline))
        .select(
            "announcement_id", "scan_id", "id_expedition", "dateannonce", "picked_up_at"
        )
    )


def stream_pickup_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    within_days: int = 14,
) -> DataFrame:
    """Join the announcement and pickup scan streams, appending matches incrementally.

    To avoid losing matches to late data, both feeds are logged and each batch is joined to the
    months that overlap its join window. Each batch's matches go to their own partition of `pairs`.
    """
    run = StreamRun(spark, data_dir, "stream_pickup_matching", output, follow, batches)
    raw_announcements = run.read("announcements", _MESSAGE_COLUMNS)
    scans = run.read("tracking_events", _MESSAGE_COLUMNS)
    parsed_announcements = parse_announcements(
        raw_announcements, [], required=["idfast", "dateannonce"]
    )
    messages = (
        parsed_announcements.select("message_id", "idfast", "dateannonce", F.lit(False))
        .union(
            pickup_scans(scans).select(
                "message_id", "id_expedition", "scanned_at", F.lit(True)
            )
        )
        .toDF("message_id", "id_expedition", "time", "is_scan")
    )
    message_log = MonthlyLog(spark, f"{run.folder}/messages", messages.schema, "time")
    is_scan = F.col("is_scan")
    join_window = timedelta(days=within_days)
    window_start = F.when(is_scan, add_interval("time", -join_window)).otherwise(
        F.col("time")
    )

    def match_messages(
        announcements: DataFrame, pickups: DataFrame, buckets: set[int]
    ) -> DataFrame:
        announcements = announcements.filter(~is_scan)
        pickups = pickups.filter(is_scan)
        return match_pickups(announcements, pickups, within_days, buckets)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_df = materialize(batch_df)
        message_log.add(new_df, batch_id)
        bounds = materialize(_get_time_bucket_bounds(new_df, within_days))
        history_df = message_log.around(
            bounds, window_start, add_interval(window_start, join_window), batch_id
        )
        new_announcement_buckets, new_scan_buckets = _collect_time_buckets(
            bounds, within_days
        )
        history_announcement_buckets, history_scan_buckets = _collect_time_buckets(
            history_df, within_days
        )
        matches = union_by_name(
            match_messages(
                new_df,
                union_by_name(new_df, history_df),
                new_announcement_buckets & (new_scan_buckets | history_scan_buckets),
            ),
            match_messages(
                history_df, new_df, history_announcement_buckets & new_scan_buckets
            ),
        )
        write_parquet(matches, f"{run.folder}/pairs/batch={batch_id}")

    run.for_each_batch(messages, "pairs", process_batch)
    run.run()
    empty_df = spark.createDataFrame([], messages.schema)
    empty_matches = match_messages(empty_df, empty_df, set())
    output_paths = StoragePath(spark, run.folder).glob("pairs")
    return (
        spark.read.schema(empty_matches.schema)
        .parquet(*output_paths)
        .select(*empty_matches.columns)
    )
