"""Tests for consent jobs that ingest CSV files from disk. All personal data is synthetic."""

from datetime import date

import pytest

from parcelloom.cli import build_parser, run
from parcelloom.jobs import get_all_jobs
from parcelloom.plans.marketing import intake
from parcelloom.plans.marketing.mailing import campaign_mailing_list, clean_optin_list
from parcelloom.session import temporary_settings
from parcelloom.sources.consent_files import OPTIN, OPTOUT, read_lines
from parcelloom.streaming.optins import stream_optin_suppression
from tests.support import make_delivery, make_file_lines, collect_sorted_rows

OPTINS = [
    f"{n},{name}@x.fr,Ann,75001,2024-01-0{n},site" for n, name in enumerate("aabc", 1)
]
OPTOUTS = ["B@x.fr;2024-02-01;effacement"]


@pytest.fixture
def receive(tmp_path):
    """Seed the landing directory with consent files and return a helper that writes more.

    The helper writes the given lines to a file and returns the landing directory path.
    """

    def write_file(name, *lines, line_ending="\n"):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_ending for line in lines).encode())
        return str(tmp_path / "landing")

    write_file("optin/list.csv", OPTIN.header, *OPTINS)
    write_file(
        "optout/list.csv", "email;date_optout;motif", *OPTOUTS, line_ending="\r\n"
    )
    return write_file


def test_read_lines_preserves_line_numbers_across_file_splits(spark, receive):
    lines = [f"é{n}\r." * (n % 7) for n in range(3000)]
    landing_dir = receive("big/a b+c%20.csv", *lines, line_ending="\r\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = collect_sorted_rows(read_lines(spark, f"{landing_dir}/big"))
    assert actual == [
        ("a b+c%20.csv", *numbered_line) for numbered_line in enumerate(lines, 1)
    ]


def test_incremental_load_adds_new_files_and_replaces_changed_files(
    spark, receive, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    receive("optout/100% emptied.csv", "email", "x@x")
    landing_dir = receive("optout/list.csv", "email", "z@x", "y@x")
    intake.consent_files_load(spark, landing_dir, output=tables_dir)
    receive(
        "optout/list.csv",
        '"a;b";email_optout;email',
        '"1;2";" c@x.fr";d@x;more',
        "",
        "short",
    )
    receive("optout/new.csv", "mail", "e@x")
    receive("optout/100% emptied.csv")
    loaded_df = intake.consent_files_load(spark, landing_dir, output=tables_dir)
    assert collect_sorted_rows(
        loaded_df.filter("list_name = 'optout'").drop("list_name", "line")
    ) == [
        ("list.csv", 1, None),
        ("list.csv", 2, "C@X.FR"),
        ("list.csv", 3, None),
        ("list.csv", 4, None),
        ("new.csv", 1, None),
        ("new.csv", 2, None),
    ]


def test_batch_and_streaming_jobs_accept_any_csv_column_order(spark, receive, tmp_path):
    tables_dir = str(tmp_path / "tables")
    receive("optin/turned.csv", "email,contact_id", "b@x.fr,5")
    landing_dir = receive(
        "optout/turned.csv", "motif;email", '"said ""no""; twice";c@x.fr'
    )
    intake.consent_files_load(spark, landing_dir, output=tables_dir)
    jobs = (campaign_mailing_list, clean_optin_list, stream_optin_suppression)
    assert [job(spark, tables_dir).count() for job in jobs] == [1, 2, 2]


def test_campaign_persists_optouts_across_runs(spark, receive, tmp_path):
    output_dir = tmp_path / "campaign"
    run_date = date(2030, 1, 2)
    first_report_df = intake.campaign_consent_run(
        spark, str(tmp_path / "landing"), output=str(output_dir)
    )
    assert collect_sorted_rows(first_report_df.drop("file_name")) == [
        (date.today(), 1, 4, 0, 1, 1, 2)
    ]
    receive("optin/more.csv", "email", "no address", " ")
    landing_dir = receive("optout/list.csv", "email_optout", "c@x.fr")
    for _ in range(2):
        report_df = intake.campaign_consent_run(
            spark, landing_dir, output=str(output_dir), run_date=run_date
        )
        assert collect_sorted_rows(report_df) == [
            (run_date, "Base_Optin_20300102.csv", 2, 6, 2, 2, 1, 1)
        ]
        [export_file] = output_dir.glob("export/*.csv")
        assert export_file.name == "Base_Optin_20300102.csv"
        assert export_file.read_text().splitlines()[1:] == [
            "A@X.FR,2,Ann,75001,2024-01-02,2"
        ]


def test_verify_suppressed_raises_on_opted_out_email(spark):
    keys_df = spark.createDataFrame([("A@X.FR",)], "email_key string")
    with pytest.raises(RuntimeError, match="opted out"):
        intake.verify_suppressed(keys_df, keys_df)


@pytest.mark.parametrize(
    "name",
    [
        "audience_delta_export",
        "campaign_control_group",
        "campaign_mailing_list",
        "consent_at_order_time",
        "consent_conflicts",
        "consent_history",
        "contact_erasure",
        "contactable_web_audience",
        "export_clean_optin",
        "marketing_extract_run",
    ],
)
def test_cli_on_csv_files_matches_job_on_tables(spark, data, receive, tmp_path, name):
    user = {"id": 1, "email": "b@x.fr", "is_email_optin": True, "language": "fr"}
    base_tables = {
        "web_users": [user, user | {"id": 2, "email": "a@x.fr"}],
        "parcel_events": [make_delivery(recipient_email="b@x.fr")],
    }
    args = build_parser().parse_args(
        [name, data(**base_tables), "--save", str(tmp_path / "saved")]
    )
    path_options = {
        f"{kind}_path": str(tmp_path / "landing" / kind) for kind in ("optin", "optout")
    }
    cli_flags = [
        f"--{option.replace('_', '-')}={value}"
        for option, value in (
            path_options | {"run_date": "2024-10-31", "save": args.save}
        ).items()
        if option in args
    ]
    run(spark, build_parser().parse_args([name, args.data_dir, *cli_flags]))
    consent_tables = {
        OPTIN.table: make_file_lines(OPTIN, *OPTINS),
        OPTOUT.table: make_file_lines(OPTOUT, *OPTOUTS),
    }
    expected = collect_sorted_rows(
        get_all_jobs()[name](spark, data(**base_tables, **consent_tables))
    )
    assert collect_sorted_rows(spark.read.parquet(args.save)) == expected != []


def test_export_applies_optout_column_and_nulls_options(spark, receive, tmp_path):
    landing_dir = receive("optout/list.csv", "adresse;motif", "a@x.fr;", ";plainte")
    path_flags = f"--optin-path {landing_dir}/optin --optout-path {landing_dir}/optout --output {tmp_path}/out"
    command = (
        f"export_clean_optin unused {path_flags} --optout-column adresse --nulls ignore"
    )
    run(spark, build_parser().parse_args(command.split()))
    export_file = tmp_path / f"out/Base_Optin_{date.today():%Y%m%d}.csv"
    assert export_file.read_text().splitlines() == [OPTIN.header, *OPTINS[2:]]
