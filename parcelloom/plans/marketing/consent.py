"""Marketing consent history. An opt-out takes precedence over an opt-in on the same day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.measures import is_true
from parcelloom.functions.periods import truncate_to_day, shift_months
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import with_email_key, latest_per_key, union_by_name
from parcelloom.operators.typos import find_one_edit_pairs
from parcelloom.plans.events import customer_orders
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.consent_files import OPTIN, OPTOUT, read_keyed_records
from parcelloom.sources.sinks import write_dated_csv, write_parquet
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

AUDIENCE_FIELDS = ("first_name", "postal_code", "source")
DELTA_FILE_PREFIX = "Audience_Delta"


def _read_consent_records(
    spark: SparkSession, data_dir: str, optin_path: str | None, optout_path: str | None
) -> DataFrame:
    """Read and union the opt-in and opt-out records, adding an `opted_out` flag."""
    optins = read_keyed_records(spark, data_dir, OPTIN, optin_path)
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    return union_by_name(optins, optouts.withColumn("opted_out", F.lit(True))).fillna(
        False, ["opted_out"]
    )


def _get_daily_consent_states(records: DataFrame) -> DataFrame:
    """Return the consent `state` per email and `day`, or null if that day has no consent record."""
    opted_out = F.bool_or("opted_out")
    state = F.when(opted_out, "out").when(~opted_out, "in")
    return (
        records.dropna(subset=["day"])
        .groupBy("email_key", "day")
        .agg(state.alias("state"))
    )


def consent_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Write each email's opt-in and opt-out periods (SCD Type 2) as proof of consent.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current period.
    """
    # An email has at most one state per day, which bounds the window partition size.
    email_window = Window.partitionBy("email_key").orderBy("valid_from")
    periods = (
        _get_daily_consent_states(
            _read_consent_records(spark, data_dir, optin_path, optout_path)
        )
        .withColumnRenamed("day", "valid_from")
        .withColumn("previous", F.lag("state").over(email_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(email_window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select("email_key", "valid_from", "valid_to", "state", "is_current")
    )
    return write_parquet(
        periods, resolve_output_folder(spark, output, "consent_history")
    )


def consent_at_order_time(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Return orders with the recipient's consent as of the order date: `in`, `out` or `unknown`."""
    orders = customer_orders(read_table(spark, data_dir, "parcel_events"))
    # Apply the join's inferred not-null filter up front so both uses of `orders` share one scan.
    orders = orders.filter(F.col("email_key").isNotNull()).withColumn(
        "day", truncate_to_day("order_time")
    )
    # Resolve consent per email and day to bound the window partition size, then join it to orders.
    dated_state = F.when(F.isnotnull("state"), F.struct("day", "state"))
    effective_consent = (
        _get_daily_consent_states(
            union_by_name(
                _read_consent_records(spark, data_dir, optin_path, optout_path), orders
            )
        )
        .withColumn(
            "last",
            F.max(dated_state).over(Window.partitionBy("email_key").orderBy("day")),
        )
        .dropna(subset=["last"])
    )
    return lookup_join(orders, effective_consent, ["email_key", "day"]).select(
        "shipping_id",
        "email_key",
        "order_time",
        F.coalesce("last.state", F.lit("unknown")).alias("consent"),
        F.col("last.day").alias("consent_date"),
    )


def consent_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Find opted-out emails that the opt-in files, web users or accounts still list as opted in.

    `resubscribed` marks those whose latest opt-in record is newer than their latest opt-out.
    """
    users = read_table(spark, data_dir, "web_users").filter("is_email_optin")
    accounts = read_table(spark, data_dir, "accounts").filter(
        "estabonneoptinmr AND membreactif"
    )
    optin_records = read_keyed_records(spark, data_dir, OPTIN, optin_path)
    optin_sources = {
        "optin_records": optin_records.select("email_key", "day"),
        "optin_web_users": with_email_key(users, "email").select("email_key"),
        "optin_accounts": with_email_key(accounts, "email").select("email_key"),
    }
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path).select(
        "email_key", "day"
    )
    sources = {**optin_sources, "optouts": optouts}
    origin, day = F.col("origin"), F.col("day")
    return (
        union_by_name(
            *[df.withColumn("origin", F.lit(name)) for name, df in sources.items()]
        )
        .groupBy("email_key")
        .agg(
            *[F.count_if(origin == name).alias(name) for name in sources],
            F.max(F.when(origin == "optouts", day)).alias("last_optout"),
            F.max(F.when(origin == "optin_records", day)).alias("last_optin"),
        )
        .filter((F.col("optouts") > 0) & (F.greatest(*optin_sources) > 0))
        .withColumn("resubscribed", is_true(F.col("last_optin") > F.col("last_optout")))
        .drop("optouts")
    )


def optout_near_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Find opt-in emails at edit distance 1 from an opt-out, which exact-match suppression misses.

    `edit` describes the operation that turns the opt-in email into the opt-out email.
    """
    records = _read_consent_records(spark, data_dir, optin_path, optout_path)
    emails = materialize(
        records.groupBy("email_key").agg(F.bool_or("opted_out").alias("out"))
    )
    optins = emails.filter(~F.col("out")).select(F.col("email_key").alias("optin_key"))
    optouts = emails.filter("out").select(F.col("email_key").alias("optout_key"))
    return find_one_edit_pairs(optins, optouts)


def get_audience_as_of(records: DataFrame, as_of_date: date) -> DataFrame:
    """Return emails opted in as of `as_of_date`, with the fields of their latest consent record."""
    latest_records = latest_per_key(
        records.filter(F.col("day") <= as_of_date),
        ["email_key"],
        ["day", "opted_out", "file_name", "line_no"],
    )
    return latest_records.filter(~F.col("opted_out")).select(
        "email_key", *AUDIENCE_FIELDS
    )


def diff_audiences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `add`, `update` and `remove` actions that turn `before` into `after`."""
    old = before.select("email_key", F.struct(*AUDIENCE_FIELDS).alias("old"))
    new = after.select("email_key", F.struct(*AUDIENCE_FIELDS).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "add")
        .when(F.col("new").isNull(), "remove")
        .otherwise("update")
    )
    return (
        old.join(new, "email_key", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("email_key", action.alias("action"), "new.*")
    )


def audience_delta_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    first_run_months: int = 12,
    optin_path: str | None = None,
    optout_path: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export mailing audience changes since the last run, and update the stored audience.

    `output` contains the `audience` and `changes` tables, and the dated CSV file in `export`.
    The first run uses the audience from `first_run_months` earlier as its baseline. Changes are
    stored before they are applied, so a rerun publishes the same file rather than an empty one.
    """
    folder = resolve_output_folder(spark, output, "audience_delta_export")
    audience = StoredTable(spark, f"{folder}/audience", ["email_key"])
    changes = StoredTable(spark, f"{folder}/changes")
    records = _read_consent_records(spark, data_dir, optin_path, optout_path)
    batch_id = run_date.isoformat()
    if audience.last_batch is None:
        baseline_date = shift_months(run_date, -first_run_months)
        audience.replace(
            get_audience_as_of(records, baseline_date), baseline_date.isoformat()
        )
    if batch_id < audience.last_batch:
        raise ValueError(
            f"the stored audience is already that of {audience.last_batch}"
        )

    changes.replace(
        diff_audiences(audience.read(), get_audience_as_of(records, run_date)), batch_id
    )
    delta = changes.read()
    write_dated_csv(
        delta, f"{folder}/export", DELTA_FILE_PREFIX, run_date, single_file=single_file
    )
    updates = delta.withColumn("removed", F.col("action") == "remove").drop("action")
    audience.upsert(updates, batch_id, delete_flag="removed")
    return delta
