"""Tests that both consent list readers are consistent with Python's CSV module."""

import csv
import random
from io import StringIO

import pytest

from parcelloom.sources.consent_files import OPTOUT, parse_records, read_files
from parcelloom.sources.sinks import write_csv
from parcelloom.sources.tables import read_table
from tests.support import assert_same_rows, make_file_lines


def random_records(alphabet):
    rng = random.Random(0)

    def make_field():
        return "".join(rng.choices(alphabet, k=rng.randrange(4)))

    return [[make_field() for _ in range(rng.randint(1, 5))] for _ in range(3000)]


def to_csv_line(fields, quoting):
    buffer = StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator="").writerow(
        fields
    )
    return buffer.getvalue()


def test_raw_lines_and_restored_files_parse_to_same_fields(spark, data):
    records = random_records('aé"";, \t\\#')
    lines = [
        to_csv_line(r, quoting)
        for r in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    expected = [
        tuple(field or None for field in (*record, "", "")[:3]) for record in records
    ] * 2
    data_dir = data(optout_lines=make_file_lines(OPTOUT, *lines))
    parsed_df = parse_records(read_table(spark, data_dir, OPTOUT.table), OPTOUT)
    assert_same_rows(parsed_df.select(*OPTOUT.fields), expected)
    assert_same_rows(read_files(spark, data_dir, OPTOUT), expected)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("email_optout;motif\na@x;plainte\n")
    (tmp_path / "2.csv").write_text("motif;email_optout\nplainte;b@x\n")
    emails_df = read_files(spark, "", OPTOUT, str(tmp_path)).select("email_optout")
    with pytest.raises(Exception, match="header does not conform"):
        emails_df.collect()


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    records = [(*record, "", "")[:3] for record in random_records('aé"", \t\\#\n\r')]
    write_csv(
        spark.createDataFrame(records, list("abc")), str(tmp_path), single_file=True
    )
    with next(tmp_path.glob("*.csv")).open(encoding="utf-8", newline="") as file:
        _, *written_records = map(tuple, csv.reader(file))
    assert sorted(written_records) == sorted(records)
