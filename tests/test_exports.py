"""Tests for job input and output files, verified with non-Spark readers."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from parcelloom.plans.marketing import audience, consent, mailing
from parcelloom.plans.quality import audits, loads
from parcelloom.plans.senders import labels
from parcelloom.sources.consent_files import OPTIN, OPTOUT
from parcelloom.sources.sinks import write_dated_csv
from parcelloom.sources.stored_table import StoredTable
from tests.support import make_file_lines, collect_sorted_rows


def read_single_csv(directory):
    (path,) = directory.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        return path.name, list(csv.reader(file))


def as_text(row):
    return [
        "" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
        for v in row
    ]


def test_external_csv_files_preserve_columns_and_leading_zeros(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text('email,zip\n" a@x ",01000\nb@x,"0,""2"""\n')
    (tmp_path / "in/2.csv").write_text(
        "email,zip\r\nc@x\r\n\r\né@x,03000,extra\r\n", "utf-8"
    )
    (tmp_path / "out.csv").write_text("reason;email\nbounce;A@X\n")
    contacts_df = mailing.clean_optin_list(
        spark,
        str(tmp_path),
        optin_path=str(tmp_path / "in"),
        optout_path=str(tmp_path / "out.csv"),
        optout_column="email",
    )
    assert contacts_df.columns == ["email", "zip"]
    assert collect_sorted_rows(contacts_df) == [
        ("b@x", '0,"2"'),
        ("c@x", None),
        ("é@x", "03000"),
    ]


def test_dated_export_overwrites_previous_export(spark, data, tmp_path):
    data_dir = data(
        optin_lines=make_file_lines(
            OPTIN, '007, é@x\t,"Léo, ""le grand""",01000, ,site'
        )
    )
    mailing.export_clean_optin(spark, data_dir, output=str(tmp_path))
    assert read_single_csv(tmp_path) == (
        "Base_Optin_20241031.csv",
        [list(OPTIN.fields), ["007", "é@x", 'Léo, "le grand"', "01000", "", "site"]],
    )
    mailing.export_clean_optin(
        spark, data(), output=str(tmp_path), run_date=date(2024, 11, 30)
    )
    assert read_single_csv(tmp_path) == (
        "Base_Optin_20241130.csv",
        [list(OPTIN.fields)],
    )


def test_dated_export_can_write_one_file_per_partition(spark, tmp_path):
    df = spark.range(10, numPartitions=2)
    write_dated_csv(df, str(tmp_path), "List", date(2024, 1, 2), single_file=False)
    file_names = sorted(path.name for path in tmp_path.glob("*.csv"))
    assert file_names == ["List_00000_20240102.csv", "List_00001_20240102.csv"]


@pytest.mark.parametrize(
    "job",
    [
        audience.web_audience_segments,
        audience.contactable_web_audience,
        mailing.campaign_mailing_list,
    ],
)
def test_csv_export_matches_returned_rows(spark, awkward_dir, tmp_path, job):
    (tmp_path / "part-00007.csv").write_text("left by an earlier run")
    result_df = job(spark, awkward_dir, output=str(tmp_path))
    _, (header, *records) = read_single_csv(tmp_path)
    assert header == result_df.columns
    assert records and sorted(records) == sorted(map(as_text, result_df.collect()))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_refuses_to_overwrite_unrelated_files(
    spark, empty_dir, tmp_path, target
):
    (tmp_path / "notes.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        consent.consent_history(spark, empty_dir, output=str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "precious"


def test_marketing_extract_recovers_from_interruption_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    output_dirs = {
        "optin_output": str(tmp_path / "optin"),
        "audience_output": str(tmp_path / "web"),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(audience, "write_csv", interrupt)
        audience.marketing_extract_run(spark, awkward_dir, **output_dirs)
    report = collect_sorted_rows(
        audience.marketing_extract_run(spark, awkward_dir, **output_dirs)
    )
    optin_rows, web_rows = (
        read_single_csv(tmp_path / name)[1] for name in ("optin", "web")
    )
    assert report == [
        ("optin", 1, 6, len(optin_rows) - 1),
        ("web_audience", 1, 21, len(web_rows) - 1),
    ]


def test_marketing_extract_rejects_overlapping_output_paths(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="separate"):
        audience.marketing_extract_run(
            spark,
            empty_dir,
            optin_output=f"{tmp_path}/optin",
            audience_output=str(tmp_path),
        )


def test_join_fan_out_inflates_label_segments_but_not_label_counts(
    spark, data, tmp_path
):
    label_rows = [
        (1, datetime(2024, 3, 1)),
        (2, datetime(2024, 3, 2)),
        (2, datetime(2024, 4, 1)),
    ]
    data_dir = data(
        web_users=[{"id": 9, "email": "a@x", "est_pro": False}],
        parcels=[
            {"numero_colis": n, "email_expediteur": "a@x", "marque": "X1"}
            for n in (1, 2)
        ],
        billing=[{"numero_colis": n, "code_client": "CANAL_WEB"} for n in (1, 2)],
        shipments=[
            {"id_utilisateur": 9, "numero_colis": parcel, "date_creation": created_at}
            for parcel, created_at in label_rows
        ],
    )
    labels.monthly_label_segments(spark, data_dir, output=str(tmp_path))
    (file,) = tmp_path.glob("*.parquet")
    bands = pq.read_table(file).sort_by("mois")["segment_etiquettes"].to_pylist()
    assert bands == ["4 à 8 étiquettes", "2 étiquettes"]
    counts_df = labels.monthly_label_counts(spark, data_dir, output=str(tmp_path))
    assert collect_sorted_rows(counts_df.select("mois", "labels")) == [(3, 2), (4, 1)]
    assert not file.exists()


def test_audience_delta_export_tracks_changes_across_runs(spark, data, tmp_path):
    optins = [
        "1,moves@x,A,01,2023-01-01",
        "1,moves@x,A,02,2024-01-01",
        "2,leaves@x,B,,2023-01-01",
    ]
    optins += [
        "3,stays@x,C,,2023-01-01",
        "4,joins@x,D,,2024-10-31",
        "5,later@x,E,,2024-11-05",
    ]
    data_dir = data(
        optin_lines=make_file_lines(OPTIN, *optins),
        optout_lines=make_file_lines(OPTOUT, "leaves@x;2024-02-01"),
    )

    def run_export(**options):
        consent.audience_delta_export(spark, data_dir, output=str(tmp_path), **options)
        file_name, (_, *records) = read_single_csv(tmp_path / "export")
        stored_df = StoredTable(spark, str(tmp_path / "audience")).read()
        actions = sorted(record[:2] for record in records)
        return (
            file_name,
            actions,
            collect_sorted_rows(stored_df.select("first_name", "postal_code")),
        )

    expected_first_run = (
        "Audience_Delta_20241031.csv",
        [["JOINS@X", "add"], ["LEAVES@X", "remove"], ["MOVES@X", "update"]],
        [("A", "02"), ("C", None), ("D", None)],
    )
    assert run_export() == expected_first_run
    assert run_export() == expected_first_run
    assert run_export(run_date=date(2024, 11, 30))[1] == [["LATER@X", "add"]]
    with pytest.raises(ValueError, match="2024-11-30"):
        run_export()


@pytest.mark.parametrize(
    "job, table",
    [
        (loads.announcement_load_quarantine, "announcements"),
        (loads.tracking_events_load, "tracking_events"),
    ],
)
def test_load_is_idempotent(spark, awkward_dir, awkward_tables, tmp_path, job, table):
    job(spark, awkward_dir, output=str(tmp_path))
    job(spark, awkward_dir, output=str(tmp_path))
    accepted = pq.read_table(tmp_path / "outcome=accepted").to_pylist()
    quarantined = pq.read_table(tmp_path / "outcome=quarantined").to_pylist()
    docs_by_id = {row["message_id"]: row["doc"] for row in awkward_tables[table]}
    assert sum(row.get("messages", 1) for row in accepted) + len(quarantined) == len(
        docs_by_id
    )
    assert all(
        row["reason"] and row["doc"] == docs_by_id[row["message_id"]]
        for row in quarantined
    )


def test_file_audit_quarantines_records_with_wrong_field_count(spark, data, tmp_path):
    lines = make_file_lines(OPTOUT, "a@x", 'b@x;;"one; field"', "", "c@x;;;")
    audits.consent_file_audit(spark, data(optout_lines=lines), output=str(tmp_path))
    quarantined = pq.read_table(tmp_path).sort_by("line_no").to_pylist()
    assert [(row["line_no"], row["surplus_fields"]) for row in quarantined] == [
        (2, -2),
        (5, 1),
    ]
