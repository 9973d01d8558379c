"""Input inspection jobs and simple extracts for downstream tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import truncate_to_month
from parcelloom.operators.records import union_by_name
from parcelloom.plans.events import customer_orders
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.consent_files import (
    OPTIN,
    OPTOUT,
    read_files,
    read_keyed_records,
)
from parcelloom.sources.sinks import (
    create_temp_table,
    write_csv,
    write_dated_csv,
    write_parquet,
)
from parcelloom.sources.tables import TABLE_SCHEMAS, read_table
from parcelloom.workspace import materialize, resolve_output_folder

SUPPRESSION_FILE_PREFIX = "Base_Optout"


def input_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table. Fails if a table or declared column is missing."""
    row_counts = [
        read_table(spark, data_dir, name, required=columns).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, columns in TABLE_SCHEMAS.items()
    ]
    return union_by_name(*row_counts)


def optin_contacts(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Read the comma-separated opt-in files without applying opt-outs."""
    return read_files(spark, data_dir, OPTIN, path)


def optout_requests(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Read the semicolon-separated opt-out files."""
    return read_files(spark, data_dir, OPTOUT, path)


def orders_view(
    spark: SparkSession, data_dir: str, *, name: str = "customer_orders"
) -> DataFrame:
    """Materialize customer orders and register them as a session-scoped table for `spark.sql`."""
    return create_temp_table(
        customer_orders(read_table(spark, data_dir, "parcel_events")), name
    )


def export_monthly_revenue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export revenue per month and billing code as Parquet, after deduplicating invoice lines."""
    revenue = (
        read_table(spark, data_dir, "billing")
        .distinct()
        .groupBy(truncate_to_month("date_facture").alias("month"), "code_client")
        .agg(F.zeroifnull(F.sum("montant_centimes")).alias("amount_cents"))
    )
    return write_parquet(
        revenue, resolve_output_folder(spark, output, "export_monthly_revenue")
    )


def export_unbilled_parcels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export registered parcels with no invoice line as CSV, for the billing team."""
    billed = read_table(spark, data_dir, "billing").select("numero_colis").distinct()
    parcels = read_table(spark, data_dir, "parcels")
    unbilled = materialize(parcels.join(billed, "numero_colis", "left_anti"))
    write_csv(unbilled, resolve_output_folder(spark, output, "export_unbilled_parcels"))
    return unbilled


def export_suppression_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export deduplicated opt-out emails as dated CSV files for the campaign tool."""
    optouts = materialize(
        read_keyed_records(spark, data_dir, OPTOUT)
        .groupBy("email_key")
        .agg(F.max("day").alias("last_optout"))
    )
    output_dir = resolve_output_folder(spark, output, "export_suppression_list")
    write_dated_csv(
        optouts, output_dir, SUPPRESSION_FILE_PREFIX, run_date, single_file=False
    )
    return optouts
