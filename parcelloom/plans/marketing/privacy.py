"""Erasure and pseudonymization of personal data."""

import os
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key, pseudonymize
from parcelloom.functions.periods import truncate_to_month
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import create_placeholder_groups, union_by_name
from parcelloom.plans.events import read_deliveries
from parcelloom.sources.consent_files import OPTOUT, read_keyed_records
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import is_data_folder, read_table, table_path
from parcelloom.workspace import materialize, resolve_output_folder

ERASURE_REASON = "effacement"
SECRET_ENV_VAR = "PARCELLOOM_PSEUDONYM_SECRET"

# Higher than Spark's default broadcast threshold, to avoid shuffling every column of the event log.
MAX_BROADCAST_BYTES = 128 * 2**20

# Email column by table, split by whether erasure deletes the whole row or only nulls the email.
ROW_DELETION_TARGETS = {"web_users": "email", "accounts": "email"}
EMAIL_REDACTION_TARGETS = {
    "parcels": "email_expediteur",
    "parcel_events": "recipient_email",
}
ADDRESS_COLUMNS = ROW_DELETION_TARGETS | EMAIL_REDACTION_TARGETS
CUSTOMER_TABLES = (*ADDRESS_COLUMNS, "addresses")


def read_erased_keys(
    spark: SparkSession, data_dir: str, optout_path: str | None
) -> DataFrame:
    """Return the distinct email keys to erase, with a broadcast hint if they fit the size limit."""
    optouts = read_keyed_records(spark, data_dir, OPTOUT, optout_path)
    erasure_requests = optouts.filter(F.col("motif") == ERASURE_REASON)
    keys = materialize(erasure_requests.select("email_key").distinct())
    size_bytes = keys.agg(F.zeroifnull(F.sum(F.octet_length("email_key")))).first()[0]
    return F.broadcast(keys) if size_bytes <= MAX_BROADCAST_BYTES else keys


def _mark_erased(df: DataFrame, address: str, erased_keys: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("email_key", email_key(address))
    flagged_df = lookup_join(
        keyed_df, erased_keys.withColumn("erased", F.lit(True)), "email_key"
    )
    return flagged_df.fillna(False, ["erased"]).drop("email_key")


def erase_contacts(
    tables: dict[str, DataFrame], erased_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the customer tables with the contacts in `erased_keys` erased.

    `erased_keys` must be unique on `email_key`. An erased user's billing address is also deleted,
    unless a remaining user references it.
    """
    flagged_tables = {
        name: _mark_erased(tables[name], email_column, erased_keys)
        for name, email_column in ADDRESS_COLUMNS.items()
    }
    is_retained = ~F.col("erased")
    cleaned_tables = {
        name: flagged_tables[name].filter(is_retained) for name in ROW_DELETION_TARGETS
    }
    for name, email_column in EMAIL_REDACTION_TARGETS.items():
        cleaned_tables[name] = flagged_tables[name].withColumn(
            email_column, F.when(is_retained, F.col(email_column))
        )
    orphaned_addresses = (
        flagged_tables["web_users"]
        .groupBy(F.col("billing_address_id").alias("id"))
        .agg(F.bool_and("erased").alias("erased"))
        .filter("erased")
    )
    cleaned_tables["addresses"] = tables["addresses"].join(
        orphaned_addresses, "id", "left_anti"
    )
    return {name: df.drop("erased") for name, df in cleaned_tables.items()}


def verify_erasure(tables: dict[str, DataFrame], erased_keys: DataFrame) -> None:
    """Raise if any table still contains an erased email."""
    email_dfs = [
        tables[name].select(
            F.lit(name).alias("table_name"), email_key(column).alias("email_key")
        )
        for name, column in ADDRESS_COLUMNS.items()
    ]
    violations = lookup_join(
        union_by_name(*email_dfs), erased_keys, "email_key", "inner"
    )
    table_names = sorted(
        row.table_name for row in violations.select("table_name").distinct().collect()
    )
    if table_names:
        raise RuntimeError(f"erased addresses remain in {', '.join(table_names)}")


def _build_erasure_report(
    source_tables: dict[str, DataFrame], cleaned_tables: dict[str, DataFrame]
) -> DataFrame:
    """Count deleted rows and nulled emails by comparing each written table with its source."""
    flag_dfs = [
        table.select(
            F.lit(name).alias("table_name"),
            F.lit(tables is cleaned_tables).alias("is_copy"),
            (
                F.isnull(EMAIL_REDACTION_TARGETS[name])
                if name in EMAIL_REDACTION_TARGETS
                else F.lit(False)
            ).alias("blank"),
        )
        for tables in (source_tables, cleaned_tables)
        for name, table in tables.items()
    ]
    is_copy = F.col("is_copy")
    is_email_null = F.col("blank")
    return (
        union_by_name(
            *flag_dfs,
            create_placeholder_groups(
                flag_dfs[0].sparkSession, "table_name", list(cleaned_tables)
            ),
        )
        .groupBy("table_name")
        .agg(
            F.count_if(~is_copy).alias("rows_before"),
            (F.count_if(~is_copy) - F.count_if(is_copy)).alias("rows_deleted"),
            (
                F.count_if(is_copy & is_email_null)
                - F.count_if(~is_copy & is_email_null)
            ).alias("rows_blanked"),
            F.count_if(is_copy).alias("rows_after"),
        )
    )


def contact_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Apply erasure requests to copies of the customer tables and report the affected row counts.

    Accounts and their billing addresses are deleted; parcels and events are kept with a null email.
    The copies are written to `output` as `<table>.parquet` and verified. Inputs are not modified.
    """
    output_dir = resolve_output_folder(spark, output, "contact_erasure")
    if is_data_folder(spark, data_dir, output_dir):
        raise ValueError("the cleaned copies must not replace the input tables")
    erased_keys = read_erased_keys(spark, data_dir, optout_path)
    source_tables = {
        name: read_table(spark, data_dir, name) for name in CUSTOMER_TABLES
    }
    cleaned_tables = {
        name: write_parquet(df, table_path(output_dir, name))
        for name, df in erase_contacts(source_tables, erased_keys).items()
    }
    verify_erasure(cleaned_tables, erased_keys)
    return _build_erasure_report(source_tables, cleaned_tables)


def _resolve_pseudonym_secret(secret: str | None) -> str:
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if secret:
        return secret
    warnings.warn(
        f"{SECRET_ENV_VAR} is unset: these tokens match no other export", stacklevel=3
    )
    return secrets.token_hex()


def pseudonymous_activity_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export delivered parcels for analysts, replacing emails with keyed tokens.

    A person has the same token as sender and as recipient, and across exports that share a secret.
    If `secret` is not given, it falls back to the `PARCELLOOM_PSEUDONYM_SECRET` environment
    variable, then to a random single-use value.
    """
    secret = _resolve_pseudonym_secret(secret)
    deliveries = (
        read_deliveries(spark, data_dir, "event_date")
        .groupBy("numero_colis")
        .agg(
            truncate_to_month(F.min("event_date")).alias("month"),
            F.min(email_key("recipient_email")).alias("recipient"),
        )
    )
    activity = (
        read_table(spark, data_dir, "parcels")
        .join(deliveries, "numero_colis")
        .select(
            "numero_colis",
            "marque",
            "month",
            pseudonymize(email_key("email_expediteur"), secret).alias("sender_token"),
            pseudonymize("recipient", secret).alias("recipient_token"),
        )
    )
    return write_parquet(
        activity, resolve_output_folder(spark, output, "pseudonymous_activity_export")
    )
