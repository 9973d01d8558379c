"""Tests for incremental updates to persisted tables across multiple runs."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from parcelloom.plans.incremental import merges
from parcelloom.plans.incremental.monthly_summary import monthly_delivery_refresh
from parcelloom.sources.tables import TABLE_SCHEMAS
from tests.support import (
    assert_matches_definition,
    make_delivery,
    collect_sorted_rows,
    write_rows,
)


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize(
    "job, table",
    [
        (merges.announcement_upsert, "announcements"),
        (merges.parcel_state_merge, "parcel_events"),
    ],
)
def test_incremental_run_appends_only_new_data(
    spark, awkward_tables, awkward_dir, data, tmp_path, job, table
):
    initial_rows = [
        row for row in awkward_tables[table] if row["loaded_at"] < datetime(2024, 6, 1)
    ]
    assert_matches_definition(
        job, spark, data(**{table: initial_rows}), output=str(tmp_path)
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_matches_definition(job, spark, awkward_dir, output=str(tmp_path))
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert_matches_definition(job, spark, awkward_dir, output=str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_after


def test_optout_merge_is_idempotent_and_independent_of_split_date(
    spark, awkward_dir, tmp_path
):
    for split_on in (date(2022, 1, 1), date(2022, 1, 1), date(2024, 1, 1)):
        options = {"output": str(tmp_path), "split_on": split_on}
        assert_matches_definition(
            merges.optout_register_merge, spark, awkward_dir, **options
        )


@pytest.mark.parametrize(
    "job, table",
    [
        (merges.announcement_upsert, "announcements"),
        (merges.parcel_state_merge, "parcel_events"),
        (monthly_delivery_refresh, "parcel_events"),
    ],
)
def test_random_incremental_batches_match_full_load(
    spark, awkward_tables, tmp_path, job, table
):
    rows = list(awkward_tables[table])
    data_dir = tmp_path / "tables"
    random.Random(0).shuffle(rows)
    for batch_id in range(3):
        for name in TABLE_SCHEMAS:
            batch_rows = rows[batch_id::3] if name == table else []
            write_rows(
                data_dir / f"{name}.parquet/{batch_id}.parquet", name, batch_rows
            )
        assert_matches_definition(
            job, spark, str(data_dir), output=str(tmp_path / "output")
        )


@pytest.fixture
def run_after(spark, tmp_path):
    """Return a helper that writes an event file for the given parcels and runs the state merge."""

    def write_and_merge(name, parcel_ids):
        events = [make_delivery(numero_colis=parcel_id) for parcel_id in parcel_ids]
        write_rows(
            tmp_path / f"parcel_events.parquet/{name}.parquet", "parcel_events", events
        )
        return merges.parcel_state_merge(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )

    return write_and_merge


def test_incremental_run_skips_processed_files_and_out_of_range_keys(
    run_after, event_log
):
    run_after("old", range(20_000))
    with event_log:
        states_df = run_after("new", range(20_000, 20_010))
    assert 10 <= event_log.rows_read < 1000 and states_df.count() == 20_010


def test_single_low_key_does_not_trigger_full_scan(run_after, event_log):
    run_after("old", range(100, 20_000))
    with event_log:
        states_df = run_after("new", [1, *range(20_000, 20_010)])
    assert 11 <= event_log.rows_read < 1000 and states_df.count() == 19_911


def test_optout_merge_deduplicates_files_by_content(spark, tmp_path):
    def write_and_merge(name, *lines):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines))
        options = {
            "optout_path": str(tmp_path / "in"),
            "output": str(tmp_path / "register"),
        }
        return collect_sorted_rows(merges.optout_register_merge(spark, "", **options))

    write_and_merge(
        "list.csv", "email_optout;date_optout;motif", "a@x;2024-03-01;plainte", "b@x"
    )
    april_lines = ("motif;email;date_optout", "autre; A@X;2024-04-01")
    expected = [
        ("A@X", date(2024, 3, 1), date(2024, 4, 1), 2, ["autre", "plainte"]),
        ("B@X", None, None, 1, []),
    ]
    assert write_and_merge("list.csv", *april_lines) == expected
    assert write_and_merge("sent again.csv", *april_lines) == expected
    expected[1] = ("B@X", None, None, 2, [])
    for _ in range(2):
        assert write_and_merge("list.csv", *april_lines, ";b@x") == expected
    with pytest.raises(PySparkException, match="odd.csv has no address column"):
        write_and_merge("odd.csv", "adresse", "c@x")


def test_refresh_includes_rows_loaded_between_runs(spark, data, tmp_path):
    events = [make_delivery(numero_colis=1, loaded_at=datetime(2024, 11, 2))]
    monthly_delivery_refresh(spark, data(parcel_events=events), output=str(tmp_path))
    events.append(make_delivery(numero_colis=2, loaded_at=datetime(2024, 11, 20)))
    options = {"output": str(tmp_path), "loaded_since": date(2024, 12, 1)}
    summary_df = monthly_delivery_refresh(spark, data(parcel_events=events), **options)
    assert collect_sorted_rows(summary_df) == [
        (date(2024, 6, 1), "FR", "PUDO", 2, 2, False)
    ]


def test_refresh_overwrites_only_partitions_with_new_rows(spark, data, tmp_path):
    may = datetime(2024, 5, 5)
    june = datetime(2024, 6, 5)
    late_load_time = datetime(2024, 11, 2)
    initial_events = [
        make_delivery(numero_colis=1, event_date=may),
        make_delivery(numero_colis=2, event_date=june),
    ]
    late_events = [
        make_delivery(numero_colis=n, event_date=june, loaded_at=late_load_time)
        for n in (2, 3)
    ]
    monthly_delivery_refresh(
        spark, data(parcel_events=initial_events), output=str(tmp_path)
    )
    may_mtimes = get_parquet_mtimes(tmp_path / "month=2024-05-01")
    data_dir = data(parcel_events=initial_events + late_events)
    for _ in range(2):
        assert collect_sorted_rows(
            monthly_delivery_refresh(spark, data_dir, output=str(tmp_path))
        ) == [
            (date(2024, 5, 1), "FR", "PUDO", 1, 1, False),
            (date(2024, 6, 1), "FR", "PUDO", 2, 1, True),
        ]
    assert (
        may_mtimes and get_parquet_mtimes(tmp_path / "month=2024-05-01") == may_mtimes
    )
