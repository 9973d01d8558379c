"""Schemas and readers for the carrier's input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.sources.storage import StoragePath

CATALOG_PREFIX = "catalog:"

_FEED_SCHEMA = {"message_id": "bigint", "doc": "string", "loaded_at": "timestamp_ntz"}
_FILE_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "parcel_events": {
        "numero_colis": "bigint",
        "shipping_id": "bigint",
        "event_type": "string",
        "evenement": "string",
        "status": "string",
        "event_date": "timestamp_ntz",
        "event_country": "string",
        "creation_date": "timestamp_ntz",
        "first_event_date": "timestamp_ntz",
        "delivery_mode": "string",
        "type_point_retrait": "string",
        "pickup_point_code": "string",
        "delivery_point_code": "string",
        "recipient_email": "string",
        "recipient_postal_code": "string",
        "recipient_country": "string",
        "sender_postal_code": "string",
        "sender_country": "string",
        "sender_city": "string",
        "loaded_at": "timestamp_ntz",
    },
    "announcements": _FEED_SCHEMA,
    "tracking_events": _FEED_SCHEMA,
    "parcels": {
        "numero_colis": "bigint",
        "email_expediteur": "string",
        "marque": "string",
    },
    "billing": {
        "numero_colis": "bigint",
        "code_client": "string",
        "date_facture": "date",
        "montant_centimes": "bigint",
    },
    "shipments": {
        "id_envoi": "bigint",
        "id_utilisateur": "bigint",
        "date_creation": "timestamp_ntz",
        "numero_colis": "bigint",
    },
    "web_users": {
        "id": "bigint",
        "title": "string",
        "last_name": "string",
        "first_name": "string",
        "email": "string",
        "phone": "string",
        "language": "string",
        "is_inactive": "boolean",
        "business_id": "bigint",
        "est_pro": "boolean",
        "favorite_pickup_code": "string",
        "billing_address_id": "bigint",
        "is_email_optin": "boolean",
    },
    "addresses": {"id": "bigint", "postal_code": "string", "country_code": "string"},
    "accounts": {
        "id_compte": "bigint",
        "email": "string",
        "origine": "string",
        "estabonneoptinmr": "boolean",
        "membreactif": "boolean",
        "datepremiercolis": "timestamp_ntz",
    },
    "optin_lines": _FILE_LINES_SCHEMA,
    "optout_lines": _FILE_LINES_SCHEMA,
    "pickup_locations": {
        "country": "string",
        "code": "string",
        "type": "string",
        "postal_code": "string",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if `df` lacks any of `columns`, listing all missing columns in the error."""
    existing_columns = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def is_data_folder(spark: SparkSession, data_dir: str, path: str) -> bool:
    """Return whether `path` is the input data folder, comparing fully qualified paths."""
    if data_dir.startswith(CATALOG_PREFIX):
        return False
    return (
        StoragePath(spark, path).qualified() == StoragePath(spark, data_dir).qualified()
    )


def read_typed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    column_types: Mapping[str, str],
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a table and cast its columns to `column_types`.

    `data_dir` is a folder containing `<table_name>.parquet`, or `catalog:<database>` for catalog
    tables. Columns stored as a different type, such as timezone-aware timestamp or variant, are cast.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table_name}")
    else:
        df = spark.read.parquet(table_path(data_dir, table_name))
    require_columns(df, required, table_name)
    source_types = {column.lower(): dtype for column, dtype in df.dtypes}
    casts = {
        column: F.col(column).cast(dtype)
        for column, dtype in column_types.items()
        if source_types.get(column, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a carrier input table with its declared schema. See `read_typed`."""
    return read_typed(spark, data_dir, table_name, TABLE_SCHEMAS[table_name], required)
