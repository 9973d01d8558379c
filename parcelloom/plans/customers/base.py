"""Customer segmentation pipeline, from the raw JSON feeds to the cohort table.

It has four stages: select each shipment's latest announcement, filter to picked-up shipments,
compute each customer's first activity, and add account and cohort flags.
"""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import (
    normalize_email,
    normalize_phone,
    resolve_phone,
)
from parcelloom.functions.measures import any_true, is_true
from parcelloom.functions.periods import (
    date_key,
    truncate_to_day,
    timestamp_ntz_lit,
    shift_months,
    in_trailing_window,
)
from parcelloom.functions.segments import cohort_flags
from parcelloom.operators.joins import attach_flags
from parcelloom.operators.records import (
    first_event,
    with_email_key,
    latest_per_key,
    union_by_name,
)
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.feeds import (
    ANNOUNCEMENT_FIELDS,
    MANDATORY_FIELDS,
    PARTIES,
    PARTY_PHONES,
    parse_announcements,
    pickup_scans,
    read_feed,
)
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import read_table
from parcelloom.workspace import resolve_output_folder

HISTORY_MONTHS = 48

# Placeholder for a missing delivery point, delivery mode for returns, and origin for web accounts.
MISSING_POINT_CODE = "N/A"
RETURN_MODE = "RET"
WEB_ORIGIN = "WEB"

ACCOUNT_COLUMNS = (
    "email",
    "origine",
    "estabonneoptinmr",
    "membreactif",
    "datepremiercolis",
)
ACCOUNT_FLAGS = ("compte_cree_sur_site", "estabonneoptinmr")

# Output columns of the shipment table, in order.
SHIPMENT_COLUMNS = (
    "marquetech",
    "numeroexpedition",
    "idfast",
    "codeenseigne",
    "clientoriginetech",
    "code_postal_expediteur",
    "pays_expediteur",
    "email_expediteur",
    "expediteur_telephone1",
    "expediteur_telephone2",
    "expediteur_telephone",
    "code_postal_destinataire",
    "email_destinataire",
    "destinataire_telephone1",
    "destinataire_telephone2",
    "destinataire_telephone",
    "modelivraisoncode",
    "pays_livraison",
    "date_dpc_fk",
    "dateannonce",
    "point_remise",
)

# Key column of each stage, in execution order.
STAGE_KEYS = {
    "latest_announcements": "idfast",
    "picked_up_shipments": "idfast",
    "customer_first_activity": "email",
    "customer_cohorts": "email",
}


def get_recent_announcements(
    messages: DataFrame, fields: Iterable[str], run_date: date
) -> DataFrame:
    """Return complete announcements from the four years up to and including the run date."""
    in_window = in_trailing_window(
        truncate_to_day("dateannonce"),
        run_date,
        HISTORY_MONTHS,
        lower_inclusive=False,
        capped=True,
    )
    return parse_announcements(messages, fields, required=MANDATORY_FIELDS).filter(
        in_window
    )


def with_clean_delivery(announcements: DataFrame) -> DataFrame:
    """Normalize the recipient email and fill null delivery points with a placeholder."""
    return announcements.withColumns(
        {
            "email_destinataire": normalize_email("email_destinataire"),
            "point_remise": F.coalesce("point_remise", F.lit(MISSING_POINT_CODE)),
        }
    )


def get_latest_announcements(
    messages: DataFrame, fields: Iterable[str], run_date: date
) -> DataFrame:
    """Return `fields` and the origin key of each shipment's latest announcement in the window.

    Corrections dated after the run date are ignored, so past runs are reproducible.
    """
    versions = get_recent_announcements(messages, ["codeenseigne", *fields], run_date)
    return latest_per_key(
        versions, ["idfast"], ["dateannonce", "message_id"]
    ).withColumn("clientoriginetech", F.concat("marquetech", "codeenseigne"))


def get_current_shipments(messages: DataFrame, run_date: date) -> DataFrame:
    """Return the latest announced state of each shipment, with normalized contact details."""
    shipments = get_latest_announcements(messages, ANNOUNCEMENT_FIELDS, run_date)
    phone_cols = {f"{party}_telephone": pair for party, pair in PARTY_PHONES.items()}
    return (
        with_clean_delivery(shipments)
        .withColumns(
            {
                name: normalize_phone(name)
                for pair in phone_cols.values()
                for name in pair
            }
        )
        .withColumns({name: resolve_phone(*pair) for name, pair in phone_cols.items()})
        .withColumn("date_dpc_fk", date_key("dateannonce"))
        .select(*SHIPMENT_COLUMNS)
    )


def filter_picked_up(
    shipments: DataFrame, scans: DataFrame, run_date: date
) -> DataFrame:
    """Keep shipments first picked up in the four years ending at 00:00 on the run date."""
    pickups = first_event(
        pickup_scans(scans).withColumnRenamed("scanned_at", "date_premier_pec"),
        "id_expedition",
        "date_premier_pec",
        after=shift_months(run_date, -HISTORY_MONTHS),
        until=run_date,
    )
    return shipments.join(pickups, F.col("idfast") == F.col("id_expedition"))


def first_activity(shipments: DataFrame) -> DataFrame:
    """Aggregate picked-up shipments by email into roles, first activity time and first retailer."""
    parties = [
        F.struct(F.lit(party).alias("role"), F.col(f"email_{party}").alias("email"))
        for party in PARTIES
    ]
    shipment_parties = shipments.select("*", F.inline(F.array(*parties)))
    is_sender = F.col("role") == "expediteur"
    return (
        with_email_key(shipment_parties, "email", "email")
        .groupBy("email")
        .agg(
            F.min_by("clientoriginetech", F.struct("date_premier_pec", "idfast")).alias(
                "client"
            ),
            any_true(is_sender).alias("expediteur"),
            any_true(~is_sender).alias("destinataire"),
            F.min("date_premier_pec").alias("premiere_activite"),
            any_true(is_sender & (F.col("modelivraisoncode") == RETURN_MODE)).alias(
                "retour"
            ),
        )
    )


def filter_active_accounts(accounts: DataFrame, run_date: date) -> DataFrame:
    """Keep active accounts with a first parcel by the run date, and normalize their `email`."""
    active = accounts.filter(
        F.col("membreactif")
        & (F.col("datepremiercolis") <= timestamp_ntz_lit(run_date))
    )
    return with_email_key(active, "email", "email").withColumn(
        "compte_cree_sur_site", is_true(F.col("origine") == WEB_ORIGIN)
    )


def assign_cohorts(
    customers: DataFrame, accounts: DataFrame, run_date: date, collapse: bool = False
) -> DataFrame:
    """Add account flags and acquisition cohort flags to customers first active by the run date.

    A customer with conflicting accounts gets one row per flag combination unless `collapse` is set.
    """
    acquired_customers = customers.filter(
        F.col("premiere_activite") <= timestamp_ntz_lit(run_date)
    )
    flagged = attach_flags(
        acquired_customers,
        filter_active_accounts(accounts, run_date),
        "email",
        ACCOUNT_FLAGS,
        collapse,
    )
    return flagged.withColumns(cohort_flags("premiere_activite", run_date))


def _generate_build_id(run_date: date) -> str:
    return f"{run_date:%Y%m%d}-{uuid.uuid4().hex}"


def _write_stage(rows: DataFrame, output: str | None, stage: str) -> DataFrame:
    """Overwrite the Parquet table in `output` and register it as a temporary view named `stage`."""
    stage_df = write_parquet(
        rows, resolve_output_folder(rows.sparkSession, output, stage)
    )
    stage_df.createOrReplaceTempView(stage)
    return stage_df


def _read_first_activity(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Combine the first three stages in one query plan, parsing only the fields the third needs."""
    fields = ["email_expediteur", "email_destinataire", "modelivraisoncode"]
    shipments = get_latest_announcements(
        read_feed(spark, data_dir, "announcements"), fields, run_date
    )
    scans = read_feed(spark, data_dir, "tracking_events")
    return first_activity(filter_picked_up(shipments, scans, run_date))


def latest_announcements(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write one flat, cleaned row per shipment announced in the four years up to the run date."""
    shipments = get_current_shipments(
        read_feed(spark, data_dir, "announcements"), run_date
    )
    return _write_stage(shipments, output, "latest_announcements")


def picked_up_shipments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the announced shipments that the carrier first picked up in the four-year window."""
    announced = get_current_shipments(
        read_feed(spark, data_dir, "announcements"), run_date
    )
    shipments = filter_picked_up(
        announced, read_feed(spark, data_dir, "tracking_events"), run_date
    )
    return _write_stage(shipments, output, "picked_up_shipments")


def customer_first_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write each customer's roles, first activity and acquiring retailer."""
    customers = _read_first_activity(spark, data_dir, run_date)
    return _write_stage(customers, output, "customer_first_activity")


def customer_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    collapse_accounts: bool = False,
) -> DataFrame:
    """Write the customer email base: first activity, account flags and acquisition cohorts."""
    accounts = read_table(spark, data_dir, "accounts", required=ACCOUNT_COLUMNS)
    customers = _read_first_activity(spark, data_dir, run_date)
    cohorts = assign_cohorts(customers, accounts, run_date, collapse_accounts)
    return _write_stage(cohorts, output, "customer_cohorts")


def _find_incomplete_build(tables: list[StoredTable], run_date: date) -> str | None:
    build_id = tables[0].last_batch
    is_incomplete = build_id is not None and build_id != tables[-1].last_batch
    return (
        build_id
        if is_incomplete and build_id.startswith(f"{run_date:%Y%m%d}-")
        else None
    )


def customer_base_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build all four stages, each from the previous stage's table, and return row and key counts.

    Each stage is a `StoredTable` in a subfolder of `output`, and a temporary view of the same name.
    An interrupted build resumes at its first incomplete stage; a completed one is fully rebuilt.
    """
    messages = read_feed(spark, data_dir, "announcements")
    scans = read_feed(spark, data_dir, "tracking_events")
    accounts = read_table(spark, data_dir, "accounts", required=ACCOUNT_COLUMNS)

    output_dir = resolve_output_folder(spark, output, "customer_base_build")
    tables = {
        stage: StoredTable(spark, f"{output_dir}/{stage}") for stage in STAGE_KEYS
    }
    build_id = _find_incomplete_build(
        list(tables.values()), run_date
    ) or _generate_build_id(run_date)

    def save_stage(stage: str, rows: DataFrame) -> DataFrame:
        tables[stage].replace(rows, build_id)
        stage_df = tables[stage].read()
        stage_df.createOrReplaceTempView(stage)
        return stage_df

    announced = save_stage(
        "latest_announcements", get_current_shipments(messages, run_date)
    )
    picked_up = save_stage(
        "picked_up_shipments", filter_picked_up(announced, scans, run_date)
    )
    customers = save_stage("customer_first_activity", first_activity(picked_up))
    save_stage("customer_cohorts", assign_cohorts(customers, accounts, run_date))

    stage_counts = [
        tables[stage]
        .read()
        .agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for stage, key in STAGE_KEYS.items()
    ]
    return union_by_name(*stage_counts)


def account_flags_by_email(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the flags of active accounts by email and detect conflicting opt-ins."""
    accounts = read_table(spark, data_dir, "accounts", required=ACCOUNT_COLUMNS)
    opted_in = F.col("estabonneoptinmr")
    return (
        filter_active_accounts(accounts, run_date)
        .groupBy(F.col("email").alias("email_key"))
        .agg(
            F.count("*").alias("account_count"),
            *[any_true(flag).alias(flag) for flag in ACCOUNT_FLAGS],
            (any_true(opted_in) & any_true(~opted_in)).alias("optin_conflict"),
            F.min("datepremiercolis").alias("datepremiercolis"),
        )
    )
