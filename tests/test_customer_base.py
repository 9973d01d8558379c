"""Tests for the four customer base stages and their entry point."""

from datetime import date, datetime

import pytest

from parcelloom.plans.customers import base
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.feeds import read_feed
from parcelloom.sources.tables import MissingColumnsError
from tests.support import (
    assert_matches_definition,
    executed_plan,
    feed,
    collect_sorted_rows,
)


def announcement(shipment_id, timestamp, **overrides):
    defaults = {
        "idExpedition": shipment_id,
        "numeroExpedition": "1",
        "codeMarque": "X1",
    }
    return defaults | {"dateAnnonce": timestamp} | overrides


def pickup(shipment_id, timestamp):
    return {
        "code": "PEC",
        "date": timestamp,
        "expedition": {"idExpedition": shipment_id},
    }


def test_keeps_latest_announcement_within_date_window(spark, data):
    versions = feed(
        announcement("7", "2024-10-20T00:00:00", lirem="first of a tie"),
        announcement(7, "2024-10-20 00:00:00Z"),
        announcement("7", "2024-10-01T00:00:00", lirem="older"),
        announcement("7", "2024-10-25T00:00:00", lirem="no brand", codeMarque=None),
        announcement("7", "2024-11-02T00:00:00", lirem="November", codeEnseigne="ABC"),
    )
    data_dir = data(announcements=versions)
    columns = ("point_remise", "clientoriginetech")
    assert collect_sorted_rows(
        base.latest_announcements(spark, data_dir).select(*columns)
    ) == [("N/A", None)]
    later_run_df = base.latest_announcements(
        spark, data_dir, run_date=date(2024, 11, 2)
    )
    assert collect_sorted_rows(later_run_df.select(*columns)) == [("November", "X1ABC")]


def test_date_window_applies_only_to_earliest_pickup(spark, data):
    data_dir = data(
        announcements=feed(
            *[announcement(shipment_id, "2024-10-31T09:00:00") for shipment_id in "abc"]
        ),
        tracking_events=feed(
            pickup("a", "2024-10-31T00:00:00"),
            pickup("b", "2024-10-31T09:00:00"),
            pickup("c", "2024-01-01T00:00:00"),
            pickup("c", "2019-01-01T00:00:00"),
        ),
    )
    shipments_df = base.picked_up_shipments(spark, data_dir).select(
        "idfast", "date_premier_pec"
    )
    assert collect_sorted_rows(shipments_df) == [("a", datetime(2024, 10, 31))]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_partial_deduplication_precedes_single_shuffle_at_any_size(
    spark, request, tables
):
    messages_df = read_feed(spark, request.getfixturevalue(tables), "announcements")
    plan = executed_plan(base.get_current_shipments(messages_df, DEFAULT_RUN_DATE))
    assert "row_number(), 1, Partial" in plan
    assert (plan.count("from_json"), plan.count("Exchange hash")) == (1, 1)


def test_build_resumes_after_interruption_and_restarts_after_completion(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    def count_versions():
        return [
            len(list(tmp_path.glob(f"{stage}/*/_COMPLETE")))
            for stage in base.STAGE_KEYS
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(base, "first_activity", interrupt)
        base.customer_base_build(spark, awkward_dir, output=str(tmp_path))
    assert count_versions() == [1, 1, 0, 0]
    assert_matches_definition(
        base.customer_base_build, spark, awkward_dir, output=str(tmp_path)
    )
    assert count_versions() == [1, 1, 1, 1]
    assert_matches_definition(
        base.customer_base_build, spark, awkward_dir, output=str(tmp_path)
    )
    assert count_versions() == [2, 2, 2, 2]
    assert collect_sorted_rows(spark.table("customer_cohorts")) == collect_sorted_rows(
        base.customer_cohorts(spark, awkward_dir)
    )


def test_build_fails_before_writing_if_column_is_missing(spark, data, tmp_path):
    data_dir = data()
    spark.range(1).write.parquet(f"{data_dir}/accounts.parquet", mode="overwrite")
    with pytest.raises(MissingColumnsError, match="accounts .* email"):
        base.customer_base_build(spark, data_dir, output=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_collapse_accounts_returns_one_row_per_customer(spark, awkward_dir):
    def collect_emails(collapse):
        cohorts_df = base.customer_cohorts(
            spark, awkward_dir, collapse_accounts=collapse
        )
        return collect_sorted_rows(cohorts_df.select("email"))

    emails_with_duplicates = collect_emails(False)
    assert (
        collect_emails(True)
        == sorted(set(emails_with_duplicates))
        != emails_with_duplicates
    )


def test_standalone_stage_overwrites_parquet_and_is_queryable_by_name(
    spark, data, tmp_path
):
    for shipment_id in ("first run", "second run"):
        data_dir = data(
            announcements=feed(announcement(shipment_id, "2024-10-20T00:00:00"))
        )
        base.latest_announcements(spark, data_dir, output=str(tmp_path))
    for stored_df in (
        spark.table("latest_announcements"),
        spark.read.parquet(str(tmp_path)),
    ):
        assert collect_sorted_rows(stored_df.select("idfast")) == [("second run",)]
