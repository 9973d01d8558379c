"""Scheduled jobs that ingest folders of consent CSV files.

Files are read from `optin_path` and `optout_path`, which default to the `optin` and `optout`
subfolders of `data_dir`.
"""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, is_valid_email
from parcelloom.functions.measures import is_true
from parcelloom.operators.records import union_by_name
from parcelloom.plans.incremental.merges import merge_optouts
from parcelloom.plans.marketing.mailing import OPTIN_FILE_PREFIX, get_latest_contacts
from parcelloom.sources.consent_files import (
    OPTIN,
    OPTOUT,
    STANDARD_LINE,
    read_lines,
    read_records,
    split_lines,
    with_key_and_day,
    with_standard_lines,
)
from parcelloom.sources.sinks import write_dated_csv, write_parquet
from parcelloom.sources.storage import StoragePath
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import table_path
from parcelloom.workspace import materialize, resolve_output_folder


def _replace_file_lines(
    lines: DataFrame, empty_files: list[str], table_dir: StoragePath
) -> DataFrame:
    """Overwrite the partitions of the files in `lines` or `empty_files`; return the full table."""
    if table_dir.is_file() or table_dir.glob("*.parquet"):
        raise FileExistsError(f"{table_dir} holds something other than an earlier load")
    writer = lines.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(str(table_dir), "overwrite", partitionBy="file_name")
    for partition in table_dir.glob("file_name=*") if empty_files else ():
        if unquote(partition.rpartition("/file_name=")[2]) in empty_files:
            write_parquet(lines.drop("file_name").limit(0), partition)
    return lines.sparkSession.read.schema(lines.schema).parquet(str(table_dir))


def consent_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Load the consent files into the raw line tables and return all lines with their email key.

    Writes `optin_lines.parquet` and `optout_lines.parquet` to `output`, which any consent job can
    then use as its data folder. The tables are partitioned by file name, so a later run adds new
    files, overwrites previously loaded ones, and retains those no longer in the source folder.
    """
    output_dir = resolve_output_folder(spark, output, "consent_files_load")
    line_dfs = []
    for layout, path in ((OPTIN, optin_path), (OPTOUT, optout_path)):
        input_path = StoragePath(spark, path or f"{data_dir}/{layout.name}")
        lines = with_standard_lines(read_lines(spark, str(input_path)), layout)
        table_dir = StoragePath(spark, table_path(output_dir, layout.table))
        stored_lines = split_lines(
            _replace_file_lines(lines, input_path.empty_files(), table_dir), layout
        )
        key = F.when(F.isnotnull(STANDARD_LINE), email_key(layout.address))
        keyed_lines = stored_lines.withColumns(
            {"list_name": F.lit(layout.name), "email_key": key}
        )
        line_dfs.append(
            keyed_lines.select("list_name", "file_name", "line_no", "line", "email_key")
        )
    return union_by_name(*line_dfs)


def verify_suppressed(mailing_list: DataFrame, suppression_list: DataFrame) -> None:
    """Raise if the mailing list contains an email from the suppression list."""
    if not mailing_list.join(suppression_list, "email_key", "left_semi").isEmpty():
        raise RuntimeError("the mailing list holds addresses that have opted out")


def campaign_consent_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
    optin_path: str | None = None,
    optout_path: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Publish the mailing file for `run_date` (default: today) and return opt-in counts by outcome.

    Opt-outs are first merged into the `register` suppression table in `output`, so an email stays
    suppressed after its source file is removed. The mailing file overwrites the previous one in
    `export`. Each opt-in record is counted in the first matching category: `invalid`, `suppressed`,
    `duplicates`, `published`.
    """
    run_date = run_date or date.today()
    output_dir = resolve_output_folder(spark, output, "campaign_consent_run")
    suppression_table = StoredTable(spark, f"{output_dir}/register", ["email_key"])
    optouts = read_records(spark, data_dir, OPTOUT, optout_path or f"{data_dir}/optout")
    merge_optouts(suppression_table, optouts)
    optins = read_records(spark, data_dir, OPTIN, optin_path or f"{data_dir}/optin")
    suppressed_keys = suppression_table.read().select(
        "email_key", F.lit(True).alias("blocked")
    )
    contacts = get_latest_contacts(with_key_and_day(optins, OPTIN))
    contacts = materialize(contacts.join(suppressed_keys, "email_key", "left"))

    is_valid = is_true(is_valid_email("email_key"))
    record_count = F.col("records")
    is_mailable = is_valid & F.isnull("blocked")
    mailing_list = contacts.filter(is_mailable).drop("blocked")
    verify_suppressed(mailing_list, suppression_table.read())
    export_dir = f"{output_dir}/export"
    write_dated_csv(
        mailing_list, export_dir, OPTIN_FILE_PREFIX, run_date, single_file=single_file
    )
    counts = {
        "optin_records": record_count,
        "invalid": F.when(~is_valid, record_count),
        "suppressed": F.when(is_valid & ~is_mailable, record_count),
        "duplicates": F.when(is_mailable, record_count - 1),
        "published": F.when(is_mailable, 1),
    }
    totals = contacts.agg(
        *[F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
    )
    return totals.select(
        F.lit(run_date).alias("run_date"),
        F.lit(f"{OPTIN_FILE_PREFIX}_{run_date:%Y%m%d}.csv").alias("file_name"),
        F.lit(suppressed_keys.count()).cast("bigint").alias("register_keys"),
        "*",
    )
