"""Build mailing lists from opt-in contacts, excluding opt-outs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, is_valid_email
from parcelloom.functions.places import department
from parcelloom.operators.joins import lookup_join, suppress_contacts
from parcelloom.operators.ordered import with_running_aggregates
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.consent_files import (
    ADDRESS_HEADERS,
    OPTIN,
    OPTOUT,
    read_csv,
    read_files,
    read_keyed_records,
    read_records,
)
from parcelloom.sources.sinks import write_csv, write_dated_csv
from parcelloom.workspace import materialize, resolve_output_folder

# The campaign tool picks up `Base_Optin_<yyyyMMdd>.csv`.
OPTIN_FILE_PREFIX = "Base_Optin"


def clean_optin_list(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_path: str | None = None,
    optout_path: str | None = None,
    optout_column: str | None = None,
    nulls: str = "strict",
) -> DataFrame:
    """Return the opt-in records whose email has not opted out, unchanged and including duplicates.

    Each list is read from the CSV files at its path if given, otherwise from its raw line table.
    `optout_column` names the opt-out email column and defaults to `email` or `email_optout`.
    With `nulls="strict"`, a single opt-out record without an email makes the result empty, since it
    could refer to any contact; `nulls="ignore"` skips such records.
    """
    optins = read_files(spark, data_dir, OPTIN, optin_path)
    optouts = read_files(spark, data_dir, OPTOUT, optout_path)
    email_columns = (column for column in optouts.columns if column in ADDRESS_HEADERS)
    column = optout_column or next(email_columns, OPTOUT.address)
    return suppress_contacts(optins, optouts, OPTIN.address, column, nulls)


def publish_optin(
    contacts: DataFrame, output_dir: str, run_date: date, single_file: bool
) -> None:
    """Overwrite `output_dir` with the dated CSV file for the campaign tool, trimming each field."""
    write_dated_csv(
        contacts,
        output_dir,
        OPTIN_FILE_PREFIX,
        run_date,
        single_file=single_file,
        trim=True,
    )


def export_clean_optin(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    optin_path: str | None = None,
    optout_path: str | None = None,
    optout_column: str | None = None,
    nulls: str = "strict",
    single_file: bool = True,
) -> DataFrame:
    """Publish `clean_optin_list` as one dated CSV file and return the written records."""
    contacts = clean_optin_list(
        spark,
        data_dir,
        optin_path=optin_path,
        optout_path=optout_path,
        optout_column=optout_column,
        nulls=nulls,
    )
    output_dir = resolve_output_folder(spark, output, "export_clean_optin")
    publish_optin(contacts, output_dir, run_date, single_file)
    return read_csv(spark, output_dir, fields=contacts.columns).select(
        "_metadata.file_name", "*"
    )


def _exclude_optouts(contacts: DataFrame, optouts: DataFrame) -> DataFrame:
    """Return the contacts that never opted out. Expects one contact row per `email_key`.

    Spark would push an anti join below the caller's aggregation, where a duplicated email is still
    a hot key. An outer join stays above the aggregation and reuses its partitioning.
    """
    optouts = optouts.groupBy("email_key").count()
    return (
        contacts.join(optouts, "email_key", "left")
        .filter(F.col("count").isNull())
        .drop("count")
    )


def get_latest_contacts(optins: DataFrame) -> DataFrame:
    """Return the latest opt-in details and the record count (`records`) for each `email_key`."""
    details = F.struct(
        "contact_id", "first_name", "postal_code", F.col("day").alias("date_optin")
    )
    return (
        optins.groupBy("email_key")
        .agg(
            F.max_by(details, F.struct("day", "file_name", "line_no")).alias("details"),
            F.count("*").alias("records"),
        )
        .select("email_key", "details.*", "records")
    )


def campaign_mailing_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Export a CSV mailing list of valid, deduplicated emails, excluding opt-outs.

    Contact details come from the latest opt-in record for each email.
    """
    optins = read_keyed_records(spark, data_dir, OPTIN, optin_path)
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    contacts = get_latest_contacts(optins.filter(is_valid_email("email_key")))
    mailing_list = materialize(_exclude_optouts(contacts, optouts))
    write_csv(
        mailing_list, resolve_output_folder(spark, output, "campaign_mailing_list")
    )
    return mailing_list


def optin_source_yield(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Count how many opt-in records from each source yield a mailable email address.

    Each record is counted once, in the first matching category: `no_address`, `invalid`,
    `opted_out`, `repeated` (a duplicate within its source), or `mailable`.
    """
    optins = read_records(spark, data_dir, OPTIN, optin_path)
    email_counts = optins.groupBy(
        "source", email_key(OPTIN.address).alias("email_key")
    ).count()
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path).select(
        "email_key"
    )
    flagged_emails = lookup_join(
        email_counts, optouts.distinct().withColumn("listed", F.lit(1)), "email_key"
    )
    is_valid = is_valid_email("email_key")
    is_opted_out = F.isnotnull("listed")
    record_count = F.col("count")
    outcome_counts = {
        "records": record_count,
        "no_address": F.when(is_valid.isNull(), record_count),
        "invalid": F.when(~is_valid, record_count),
        "opted_out": F.when(is_valid & is_opted_out, record_count),
        "repeated": F.when(is_valid & ~is_opted_out, record_count - 1),
        "mailable": F.when(is_valid & ~is_opted_out, 1),
    }
    return flagged_emails.groupBy("source").agg(
        *[
            F.zeroifnull(F.sum(count)).alias(name)
            for name, count in outcome_counts.items()
        ]
    )


def assign_experiment_arms(
    audience: DataFrame, stratum_column: str, seed: int, one_in: int
) -> DataFrame:
    """Assign exactly one in `one_in` rows of each stratum, rounded down, to the `control` arm.

    The emails with the lowest seeded hash are selected, so sampling is deterministic. The top bits
    of the hash split each stratum into evenly sized buckets that are ranked in parallel.
    """
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), "email_key")
    bucket = F.shiftright(sample_hash, 54)
    ranked = with_running_aggregates(
        audience,
        [stratum_column],
        [sample_hash, "email_key"],
        bucket,
        {"place": F.lit(1)},
        overall=True,
    )
    is_control = F.col("place") * one_in <= F.col("place_overall")
    return ranked.select(
        *audience.columns,
        F.col("place_overall").alias("stratum_size"),
        F.when(is_control, "control").otherwise("target").alias("arm"),
    )


def campaign_control_group(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    seed: int = 0,
    one_in: int = 10,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Hold out a random control group (10% by default) per department to measure campaign lift.

    The two lists are written as CSV to the subfolders `target` and `control`.
    """
    contacts = (
        read_keyed_records(spark, data_dir, OPTIN, optin_path)
        .groupBy("email_key")
        .agg(F.min(department("postal_code")).alias("department"))
    )
    audience = _exclude_optouts(
        contacts, read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    )
    assignments = materialize(
        assign_experiment_arms(audience, "department", seed, one_in)
    )
    output_dir = resolve_output_folder(spark, output, "campaign_control_group")
    for arm in ("target", "control"):
        write_csv(assignments.filter(F.col("arm") == arm), f"{output_dir}/{arm}")
    return assignments
