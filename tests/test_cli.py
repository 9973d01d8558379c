"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from parcelloom.cli import build_parser, run
from parcelloom.jobs import get_all_jobs
from tests.support import make_delivery


def test_option_types_are_inferred_from_defaults():
    command = (
        "monthly_label_segments in --since 2024-02-01 --brands X3 X4 --no-single-file"
    )
    args = build_parser().parse_args(command.split())
    assert (args.since, args.brands) == (date(2024, 2, 1), ["X3", "X4"])
    assert (args.single_file, args.output) == (False, None)


def test_every_job_has_help_without_secret_option(capsys):
    parser = build_parser()
    main_help = parser.format_help()
    for name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in main_help and "--secret" not in capsys.readouterr().out


def test_job_prints_and_saves_result(spark, data, tmp_path, capsys):
    data_dir = data(parcel_events=[make_delivery()])
    argv = [
        "mode_mix_share",
        data_dir,
        "--run-date",
        "2025-01-01",
        "--save",
        str(tmp_path),
    ]
    run(spark, build_parser().parse_args(argv))
    assert "PUDO" in capsys.readouterr().out
    assert pq.read_table(tmp_path).to_pylist() == [
        {"mode_usage": "PUDO", "percentage": 100.0}
    ]


@pytest.mark.parametrize("job", ["export_clean_optin", "campaign_consent_run"])
def test_run_date_defaults_to_today(job):
    assert build_parser().parse_args([job, "in"]).run_date == date.today()
