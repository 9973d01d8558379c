"""Tests for streaming jobs under interruptions, restarts and out-of-order input."""

import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from parcelloom.session import temporary_settings
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import TABLE_SCHEMAS
from parcelloom.streaming import event_log as events
from parcelloom.streaming import feeds
from parcelloom.streaming.label_sessions import stream_label_sessions
from parcelloom.streaming.monthly_log import MonthlyLog
from parcelloom.streaming.optins import stream_optin_suppression
from tests.support import (
    assert_matches_definition,
    make_delivery,
    feed,
    collect_sorted_rows,
    write_rows,
)

STREAMS = [
    feeds.stream_latest_announcements,
    feeds.stream_first_pickups,
    feeds.stream_pickup_matching,
    events.stream_daily_deliveries,
    events.stream_uncollected_parcels,
    events.stream_customer_usage,
    stream_label_sessions,
    stream_optin_suppression,
]
STATIC_TABLES = ("pickup_locations", "optout_lines")
NOON = datetime(2024, 6, 1, 12)


class LandingZone:
    """An input directory where each incoming batch adds one file per table."""

    def __init__(self, folder):
        self.folder = folder
        self.data_dir = str(folder / "tables")
        self.options = {"output": str(folder / "output"), "follow": "once"}
        self._arrivals = 0

    def receive(self, **tables):
        self._arrivals += 1
        for table in TABLE_SCHEMAS:
            path = self.folder / f"tables/{table}.parquet/{self._arrivals}.parquet"
            write_rows(path, table, tables.get(table, []))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        for commits_dir in self.folder.glob("output/progress/*/commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


def pickup(message_id, shipment, time, site=None):
    """A row of the scan feed, made up for the tests."""
    scan = {"code": "PEC", "date": str(time), "expedition": {"idExpedition": shipment}}
    return feed(scan | {"site": site})[0] | {"message_id": message_id}


def announcement(message_id, shipment, time):
    """A row of the announcement feed, made up for the tests."""
    document = {"idExpedition": shipment, "dateAnnonce": str(time)}
    return feed(document)[0] | {"message_id": message_id}


@pytest.mark.parametrize("job", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward_tables, landing, job):
    streaming_tables = {
        name: rows for name, rows in awkward_tables.items() if name not in STATIC_TABLES
    }
    landing.receive(
        **awkward_tables | {name: rows[1::2] for name, rows in streaming_tables.items()}
    )
    job(spark, landing.data_dir, **landing.options)
    landing.forget_last_commit()
    landing.receive(**{name: rows[::2] for name, rows in streaming_tables.items()})
    assert_matches_definition(job, spark, landing.data_dir, **landing.options)


def test_replay_resumes_after_failed_batch(spark, awkward_dir, tmp_path, monkeypatch):
    original_upsert = StoredTable.upsert

    def fail_second_batch(table, rows, batch, delete_flag):
        if batch == "batch-1":
            raise InterruptedError
        original_upsert(table, rows, batch, delete_flag)

    job = feeds.stream_first_pickups
    options = {"output": str(tmp_path), "batches": 4}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", fail_second_batch)
        job(spark, awkward_dir, **options)
    assert_matches_definition(job, spark, awkward_dir, **options)
    assert StoredTable(spark, str(tmp_path / "pickups")).last_batch == "batch-3"
    with pytest.raises(ValueError, match="twice"):
        job(spark, awkward_dir, follow="once", **options)


def test_long_running_stream_compacts_output_table(spark, awkward_dir, tmp_path):
    job = events.stream_uncollected_parcels
    assert_matches_definition(job, spark, awkward_dir, output=str(tmp_path), batches=20)
    assert StoredTable(spark, str(tmp_path / "alerts")).superseded_folders()


def test_multi_file_table_is_replayed_without_copying(spark, awkward_tables, landing):
    for part in range(4):
        landing.receive(parcel_events=awkward_tables["parcel_events"][part::4])
    job = events.stream_uncollected_parcels
    output_dir = landing.options["output"]
    assert_matches_definition(job, spark, landing.data_dir, output=output_dir)
    assert not (landing.folder / "output/replay").exists()


def test_suppression_handles_opt_outs_above_broadcast_threshold(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(
            stream_optin_suppression, spark, awkward_dir, batches=1
        )


def test_late_label_merges_two_sessions(spark, landing):
    def process_labels(*minutes):
        times = [NOON + timedelta(minutes=n) for n in minutes]
        landing.receive(
            shipments=[
                {"id_utilisateur": 1, "date_creation": t, "numero_colis": 7}
                for t in times
            ]
        )
        sessions_df = stream_label_sessions(spark, landing.data_dir, **landing.options)
        return [row[3:] for row in collect_sorted_rows(sessions_df)]

    assert process_labels(-300, 0, 60) == [(1, 1), (1, 1), (1, 1)]
    assert process_labels(30) == [(1, 1), (3, 1)]


def test_late_event_for_on_time_delivery_retracts_alert(spark, landing):
    def process_event(event_type, days):
        event = make_delivery(
            event_type=event_type, event_date=NOON + timedelta(days=days)
        )
        landing.receive(parcel_events=[event])
        alerts_df = events.stream_uncollected_parcels(
            spark, landing.data_dir, **landing.options
        )
        return [row.delivered_at for row in alerts_df.collect()]

    assert process_event("ParcelAvailable", 0) == [None]
    assert process_event("ParcelDelivered", 8) == [NOON + timedelta(days=8)]
    assert process_event("ParcelDelivered", 7) == []


def test_rows_over_one_week_late_are_quarantined(spark, data, tmp_path):
    delays = {1: timedelta(days=7), 2: timedelta(days=7, microseconds=1)}
    rows = [
        make_delivery(numero_colis=parcel, event_date=NOON, loaded_at=NOON + delay)
        for parcel, delay in delays.items()
    ]
    data_dir = data(parcel_events=rows)
    counts_df = events.stream_daily_deliveries(spark, data_dir, output=str(tmp_path))
    assert collect_sorted_rows(counts_df) == [(NOON.date(), "FR", "PUDO", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "too_late")).select("numero_colis")
    ) == [(2,)]


@pytest.mark.parametrize("files", [1, 2, 3])
def test_rerun_ingests_new_file_regardless_of_initial_file_count(spark, landing, files):
    def ingest_and_count(*parcels):
        for parcel in parcels:
            landing.receive(parcel_events=[make_delivery(numero_colis=parcel)])
        for backfilled_file in landing.folder.glob(f"tables/*/{files + 1}.parquet"):
            os.utime(backfilled_file, (NOON.timestamp(), NOON.timestamp()))
        output_dir = landing.options["output"]
        return events.stream_daily_deliveries(
            spark, landing.data_dir, output=output_dir
        ).first()[-1]

    assert (ingest_and_count(*range(files)), ingest_and_count(99)) == (files, files + 1)


def test_rerun_ingests_new_rows_from_rewritten_file_including_duplicates(
    spark, data, tmp_path
):
    label = {"id_utilisateur": 1, "date_creation": NOON}
    for label_count in (2, 3, 3):
        data_dir = data(shipments=[label] * label_count)
        sessions_df = stream_label_sessions(spark, data_dir, output=str(tmp_path))
        assert sessions_df.first().labels == label_count


@pytest.mark.parametrize("job", [stream_label_sessions, feeds.stream_pickup_matching])
def test_batch_reads_only_relevant_time_range_and_cleans_up_scratch(
    spark, landing, event_log, job
):
    def process_batch(count, time):
        scan = {"code": "PEC", "date": str(time), "expedition": {"idExpedition": 1}}
        label = {"id_utilisateur": 1, "date_creation": time}
        landing.receive(
            shipments=[label] * count, tracking_events=feed(*[scan] * count)
        )
        allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        checkpoint_conf = {"spark.checkpoint.dir": f"{landing.folder}/shared"}
        with temporary_settings(spark, allow_core_conf), temporary_settings(
            spark, checkpoint_conf
        ):
            job(spark, landing.data_dir, **landing.options)

    process_batch(5000, NOON)
    with event_log:
        for days in (-90, 20, 90):
            process_batch(1, NOON + timedelta(days=days))
    assert 3 <= event_log.rows_read < 500
    assert list((landing.folder / "shared/parcelloom").iterdir()) == []


def test_matching_does_not_shuffle_rows_outside_join_window(spark, landing, event_log):
    def ingest_and_match(**tables):
        landing.receive(**tables)
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return collect_sorted_rows(
                feeds.stream_pickup_matching(spark, landing.data_dir, **landing.options)
            )

    def make_misaligned_feeds(shipment_ids, *on_time_scans):
        lagging_scans = [pickup(n, n, NOON - timedelta(days=90)) for n in shipment_ids]
        announcements = [announcement(n, n, NOON) for n in shipment_ids]
        return {
            "announcements": announcements,
            "tracking_events": [*lagging_scans, *on_time_scans],
        }

    match_time = NOON + timedelta(days=90)
    first_batch = make_misaligned_feeds(range(2000))
    first_batch["announcements"].append(announcement(9000, 7, match_time))
    assert ingest_and_match(**first_batch) == []
    with event_log:
        pairs = ingest_and_match(
            **make_misaligned_feeds(range(2000, 2100), pickup(9001, 7, match_time))
        )
    assert pairs == [(9000, 9001, "7", match_time, match_time)]
    # The batch's 201 rows are shuffled once when they are written to the log.
    assert event_log.rows_shuffled < 300


def test_matching_includes_window_bounds_and_duplicates_in_either_arrival_order(
    spark, landing
):
    epsilon = timedelta(microseconds=1)
    join_window = timedelta(days=14)
    start_times = {
        shipment: NOON + timedelta(days=43 * shipment) for shipment in range(14)
    }
    announcements = [
        announcement(shipment, shipment, time) for shipment, time in start_times.items()
    ]
    scans = [
        pickup(10 * shipment + n, shipment, time + delay)
        for shipment, time in start_times.items()
        for n, delay in enumerate(
            [-epsilon, timedelta(0), join_window, join_window + epsilon]
        )
    ]
    # Synthetic malformed messages.
    malformed = [
        {"message_id": 900},
        announcement(901, None, NOON),
        pickup(902, None, NOON),
    ]
    landing.receive(
        announcements=announcements[:7] + malformed,
        tracking_events=scans[28:] + malformed,
    )
    assert feeds.stream_pickup_matching(
        spark, landing.data_dir, **landing.options
    ).isEmpty()
    landing.receive(announcements=announcements[7:] * 2, tracking_events=scans[:28] * 2)
    pairs_df = feeds.stream_pickup_matching(spark, landing.data_dir, **landing.options)
    expected = [
        (shipment, 10 * shipment + n) for shipment in start_times for n in (1, 1, 2, 2)
    ]
    assert (
        collect_sorted_rows(pairs_df.select("announcement_id", "scan_id")) == expected
    )


def test_monthly_log_merges_overlapping_periods_into_one_range_filter(
    spark, tmp_path, event_log
):
    def make_times(*days):
        return tuple(NOON + timedelta(days=day) for day in days)

    df = spark.createDataFrame(
        [make_times(day) for day in (0, 40, 70, 75, 100)], "time timestamp_ntz"
    )
    log = MonthlyLog(spark, str(tmp_path), df.schema, "time")
    log.add(df, "earlier")
    periods = [make_times(0, 45), make_times(35, 70), make_times(95, 100)]
    periods_df = spark.createDataFrame(
        periods, "since timestamp_ntz, until timestamp_ntz"
    )
    with event_log:
        actual = collect_sorted_rows(
            log.around(periods_df, periods_df.since, periods_df.until, "later")
        )
    assert actual == [make_times(0), make_times(40), make_times(70), make_times(100)]
    assert (
        len(set(re.findall(r"GreaterThanOrEqual\(second,(\d+)\)", event_log.text))) == 2
    )
