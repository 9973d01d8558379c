"""Consolidation of contact details into one golden record per recipient."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import dialable_phone
from parcelloom.functions.places import is_masked
from parcelloom.operators.records import with_email_key
from parcelloom.sources.feeds import parse_announcements, read_feed
from parcelloom.sources.sinks import write_parquet
from parcelloom.workspace import resolve_output_folder


def _latest_valid_value(value: Column, is_valid: Column) -> Column:
    return F.max_by(value, F.when(is_valid, F.struct("dateannonce", "message_id")))


def golden_contact_record(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each recipient's latest valid phone number, postal code and country.

    Fields are selected independently, so a masked or missing value never overrides an older valid
    one.
    """
    fields = [
        "idfast",
        "email_destinataire",
        "destinataire_telephone1",
        "code_postal_destinataire",
        "pays_livraison",
    ]
    messages = parse_announcements(
        read_feed(spark, data_dir, "announcements"), fields, required=["dateannonce"]
    )
    phone = F.col("phone")
    postal_code = F.col("code_postal_destinataire")
    is_valid_postal_code = (postal_code != "") & ~is_masked(postal_code)
    country = F.col("pays_livraison")
    records = (
        with_email_key(messages, "email_destinataire")
        .withColumn("phone", dialable_phone("destinataire_telephone1"))
        .groupBy("email_key")
        .agg(
            _latest_valid_value(phone, phone.isNotNull()).alias("phone"),
            _latest_valid_value(postal_code, is_valid_postal_code).alias("postal_code"),
            _latest_valid_value(country, country != "").alias("country"),
            F.max("dateannonce").alias("last_announced"),
            F.count_distinct("idfast").alias("shipment_count"),
        )
    )
    return write_parquet(
        records, resolve_output_folder(spark, output, "golden_contact_record")
    )
