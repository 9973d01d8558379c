"""Streaming job that consumes the opt-in files."""

from pyspark.sql import DataFrame, SparkSession

from parcelloom.operators.joins import suppress_contacts
from parcelloom.sources.consent_files import (
    OPTIN,
    OPTOUT,
    STANDARD_LINE,
    parse_records,
    read_keyed_records,
)
from parcelloom.sources.tables import read_table
from parcelloom.streaming.runner import StreamRun
from parcelloom.workspace import materialize


def stream_optin_suppression(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    optout_path: str | None = None,
) -> DataFrame:
    """Append incoming opt-in records to the `mailing` folder, excluding opted-out email addresses.

    The opt-out list is read once, when the run starts.
    """
    run = StreamRun(
        spark, data_dir, "stream_optin_suppression", output, follow, batches
    )
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    suppression_list = materialize(optouts.select("email_key").distinct())
    optional_columns = {STANDARD_LINE} & set(
        read_table(spark, data_dir, OPTIN.table).columns
    )
    optins = parse_records(
        run.read(OPTIN.table, ["file_name", "line_no", "line", *optional_columns]),
        OPTIN,
    )
    eligible_optins = suppress_contacts(
        optins, suppression_list, OPTIN.address, "email_key", nulls="ignore"
    )
    read_mailing = run.append(eligible_optins, "mailing")
    run.run()
    return read_mailing()
