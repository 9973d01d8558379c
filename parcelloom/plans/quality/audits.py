"""Audit tables and files for data quality issues that would bias reports or break exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.measures import any_true, is_true
from parcelloom.functions.periods import truncate_to_month, seconds_between
from parcelloom.functions.places import is_masked
from parcelloom.operators.locations import get_point_types
from parcelloom.operators.records import create_placeholder_groups, union_by_name
from parcelloom.plans.events import read_deliveries
from parcelloom.sources.consent_files import (
    OPTIN,
    OPTOUT,
    ConsentFileLayout,
    is_record,
    split_lines,
)
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import resolve_output_folder

# Join keys used by the export jobs, mapping each foreign key to the column it references.
JOIN_KEY_PAIRS = {
    "parcels.email_expediteur": "web_users.email",
    "parcels.numero_colis": "billing.numero_colis",
    "shipments.id_utilisateur": "web_users.id",
    "web_users.billing_address_id": "addresses.id",
    "web_users.favorite_pickup_code": "pickup_locations.point_code",
    "parcel_events.pickup_point_code": "pickup_locations.point_code",
    "parcel_events.delivery_point_code": "pickup_locations.point_code",
}


def _inspect_lines(lines: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Annotate raw lines with a header check, email key and actual minus expected field count."""
    unquoted_text = F.regexp_replace("line", '"[^"]*"?', "")
    field_count = (
        F.length(unquoted_text)
        - F.length(F.replace(unquoted_text, F.lit(layout.separator)))
        + 1
    )
    return split_lines(lines, layout).select(
        F.lit(layout.name).alias("list_name"),
        *lines.columns,
        ((F.col("line_no") == 1) & (F.col("line") == layout.header)).alias(
            "is_good_header"
        ),
        F.when(is_record(), field_count - len(layout.fields)).alias("surplus_fields"),
        F.when(is_record(), email_key(layout.address)).alias("email_key"),
    )


def consent_file_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check the header, blank lines, field counts and emails of each opt-in and opt-out file.

    Records with too few or too many fields are written to `output` with their file and line number.
    """
    line_dfs = [
        _inspect_lines(read_table(spark, data_dir, layout.table), layout)
        for layout in (OPTIN, OPTOUT)
    ]
    lines = union_by_name(*line_dfs)
    field_count_diff = F.col("surplus_fields")
    write_parquet(
        lines.filter(field_count_diff != 0).drop("is_good_header", "email_key"),
        resolve_output_folder(spark, output, "consent_file_audit"),
    )
    return lines.groupBy("list_name", "file_name").agg(
        any_true("is_good_header").alias("header_ok"),
        F.count_if((F.col("line_no") != 1) & field_count_diff.isNull()).alias(
            "blank_lines"
        ),
        F.count(field_count_diff).alias("records"),
        F.count_if(field_count_diff < 0).alias("short_records"),
        F.count_if(field_count_diff > 0).alias("long_records"),
        (F.count(field_count_diff) - F.count("email_key")).alias("no_address"),
        F.count_distinct("email_key").alias("distinct_addresses"),
    )


def _row_digest(columns: list[str]) -> list[Column]:
    """Return a 128-bit hash of the columns, including null flags since Spark's hash skips nulls."""
    hash_inputs = [*columns, *[F.isnull(column) for column in columns]]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (0, 1)
    ]


def parcel_event_quality(
    spark: SparkSession, data_dir: str, *, late_after_hours: int = 24
) -> DataFrame:
    """Count events per load month that are duplicated, late, masked, or missing a date or ID.

    Among rows that differ only in `loaded_at`, all but the first loaded count as duplicates.
    Deduplication uses the parcel number and a row hash, so the wide rows are never shuffled.
    """
    events = read_table(spark, data_dir, "parcel_events")
    dedup_columns = [column for column in events.columns if column != "loaded_at"]
    distinct_counts = (
        events.groupBy("numero_colis", *_row_digest(dedup_columns))
        .agg(truncate_to_month(F.min("loaded_at")).alias("load_month"))
        .groupBy("load_month")
        .agg(F.count("*").alias("originals"))
    )
    quality_checks = {
        "late_rows": seconds_between("event_date", "loaded_at")
        > late_after_hours * 3600,
        "undated_rows": F.isnull("event_date"),
        "unidentified_rows": F.isnull("numero_colis") | F.isnull("shipping_id"),
        "masked_rows": is_masked("recipient_postal_code"),
    }
    monthly_counts = events.groupBy(
        truncate_to_month("loaded_at").alias("load_month")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    duplicate_count = F.col("row_count") - F.zeroifnull("originals")
    return monthly_counts.join(distinct_counts, "load_month", "left").select(
        "load_month", "row_count", duplicate_count.alias("repeats"), *quality_checks
    )


def _select_join_key_values(
    tables: dict[str, DataFrame], foreign_key: str, qualified_column: str
) -> DataFrame:
    """Select the key values from one side of a join into a column named after their data type."""
    table_name, column = qualified_column.split(".")
    table = tables[table_name]
    return table.select(
        F.lit(list(JOIN_KEY_PAIRS).index(foreign_key)).alias("link"),
        F.lit(qualified_column == foreign_key).alias("refers"),
        F.col(column).alias(dict(table.dtypes)[column]),
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a join would drop or fan out for each join key pair used by the exports.

    Counts rows per key value on both sides and multiplies the counts instead of running the join.
    """
    table_names = {
        column.split(".")[0]
        for key_pair in JOIN_KEY_PAIRS.items()
        for column in key_pair
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tables["pickup_locations"] = get_point_types(tables["pickup_locations"])
    key_dfs = [
        _select_join_key_values(tables, key, column)
        for key in JOIN_KEY_PAIRS
        for column in (key, JOIN_KEY_PAIRS[key])
    ]
    placeholder_groups = create_placeholder_groups(
        spark, "link", range(len(JOIN_KEY_PAIRS))
    )
    key_counts = (
        union_by_name(*key_dfs, placeholder_groups)
        .groupBy("link", "string", "bigint")
        .agg(
            F.count_if("refers").alias("rows"),
            F.count_if(~F.col("refers")).alias("targets"),
        )
    )
    # Null keys never match, so their match count is left null.
    match_count = F.when(
        F.isnotnull("string") | F.isnotnull("bigint"), F.col("targets")
    )
    metrics = {
        "null_rows": F.when(match_count.isNull(), F.col("rows")),
        "unmatched_rows": F.when(match_count == 0, F.col("rows")),
        "single_rows": F.when(match_count == 1, F.col("rows")),
        "multiplied_rows": F.when(match_count > 1, F.col("rows")),
        "joined_rows": match_count * F.col("rows"),
    }
    return key_counts.groupBy(
        F.lit(list(JOIN_KEY_PAIRS))[F.col("link")].alias("link")
    ).agg(
        *[
            F.zeroifnull(F.sum(row_count)).alias(name)
            for name, row_count in metrics.items()
        ]
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parcels and invoiced amounts by registration, delivery and billing status.

    Reveals unbilled deliveries, duplicate billing lines, and billing lines for unknown parcels.
    """
    billing = read_table(spark, data_dir, "billing")
    billing_lines = billing.groupBy(*billing.columns).agg(F.count("*").alias("copies"))
    deliveries = read_deliveries(spark, data_dir).select(
        "numero_colis", F.lit(True).alias("seen")
    )
    activity = (
        union_by_name(billing_lines, deliveries)
        .dropna(subset=["numero_colis"])
        .groupBy("numero_colis")
        .agg(
            any_true("seen").alias("delivered"),
            any_true(F.col("copies") > 1).alias("has_copies"),
            F.sum("copies").alias("lines"),
            F.sum(F.col("copies") * F.col("montant_centimes")).alias("cents"),
        )
    )
    billing_state = (
        F.when(F.col("lines").isNull(), "unbilled")
        .when(F.col("lines") == 1, "once")
        .when(F.col("has_copies"), "repeated")
        .otherwise("several")
    )
    return (
        read_table(spark, data_dir, "parcels")
        .withColumn("registered", F.lit(True))
        .join(activity, "numero_colis", "full")
        .groupBy(
            is_true("registered").alias("registered"),
            "marque",
            is_true("delivered").alias("delivered"),
            billing_state.alias("billing_state"),
        )
        .agg(
            F.count("*").alias("parcel_count"),
            F.zeroifnull(F.sum("lines")).alias("billing_lines"),
            F.zeroifnull(F.sum("cents")).alias("amount_cents"),
        )
    )
