"""The parcel data mart: one fact row per parcel, with customer and pickup point dimensions."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.periods import truncate_to_day, epoch_seconds
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.locations import get_point_types
from parcelloom.operators.ordered import with_running_aggregates
from parcelloom.operators.records import union_by_name
from parcelloom.plans.events import DELIVERED, first_event_time
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder, scratch_scope

UNKNOWN_ID = 0
BOTH_TYPES = "BOTH"

# Dimension name -> (surrogate key, natural key).
DIMENSIONS = {
    "dim_customer": ("customer_id", "email_key"),
    "dim_point": ("point_id", "point_code"),
}
FACT_TABLE = "fact_parcel"
# Fact table foreign key -> (dimension name, natural key column in the facts).
FOREIGN_KEYS = {
    "sender_id": ("dim_customer", "sender_key"),
    "recipient_id": ("dim_customer", "recipient_key"),
    "point_id": ("dim_point", "point_code"),
}


def _latest_non_null(value: Column) -> Column:
    """Aggregate to the latest non-null value by event time, breaking ties by smallest value."""
    sort_key = F.struct(F.isnull("event_date"), -epoch_seconds("event_date"), value)
    return F.min_by(value, F.when(value.isNotNull(), sort_key))


def build_parcel_facts(
    parcels: DataFrame, billing: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one fact row per parcel found in any input, with its email keys and point code."""
    return (
        union_by_name(parcels, billing.distinct(), events)
        .dropna(subset=["numero_colis"])
        .groupBy("numero_colis")
        .agg(
            F.min("marque").alias("marque"),
            F.min(email_key("email_expediteur")).alias("sender_key"),
            _latest_non_null(email_key("recipient_email")).alias("recipient_key"),
            _latest_non_null(F.col("delivery_point_code")).alias("point_code"),
            truncate_to_day(first_event_time(DELIVERED)).alias("delivered_on"),
            F.zeroifnull(F.sum("montant_centimes")).alias("amount_cents"),
        )
    )


def build_new_dimension_rows(
    dimension: StoredTable, values: DataFrame, id_column: str
) -> DataFrame:
    """Build rows for natural keys missing from the dimension, assigning the next surrogate keys.

    `values` must have a single column containing the natural keys.
    """
    (natural_key,) = values.columns
    unknown_row = values.sparkSession.range(
        UNKNOWN_ID, UNKNOWN_ID + 1, numPartitions=1
    ).toDF(id_column)
    new_keys = values.dropna().distinct()
    max_id = UNKNOWN_ID
    if dimension.last_batch:
        existing_rows = dimension.read()
        unknown_row = unknown_row.limit(0)
        new_keys = materialize(new_keys).join(existing_rows, natural_key, "left_anti")
        max_id = existing_rows.agg(F.max(id_column)).first()[0]
    key_hash = F.xxhash64(natural_key)
    block = F.shiftright(key_hash, 54)
    numbered = with_running_aggregates(
        new_keys, [], [key_hash, natural_key], block, {"place": F.lit(1)}
    )
    return union_by_name(
        unknown_row,
        numbered.select((F.col("place") + max_id).alias(id_column), natural_key),
    )


def _upsert_customer_dimension(
    customers: StoredTable, parcels: DataFrame, build_id: str
) -> None:
    email_keys = parcels.select(
        F.explode(F.array("sender_key", "recipient_key")).alias("email_key")
    )
    customers.upsert(
        build_new_dimension_rows(customers, email_keys, "customer_id"), build_id
    )


def _refresh_point_dimension(
    points: StoredTable, parcels: DataFrame, locations: DataFrame, build_id: str
) -> None:
    """Fully refresh the point dimension, since any point's type may have changed."""
    point_type = F.when(F.count("*") > 1, BOTH_TYPES).otherwise(F.min("point_type"))
    point_types = (
        get_point_types(locations)
        .groupBy("point_code")
        .agg(point_type.alias("point_type"))
    )
    existing = [points.read().drop("point_type")] if points.last_batch else []
    all_points = union_by_name(
        build_new_dimension_rows(points, parcels.select("point_code"), "point_id"),
        *existing,
    )
    points.replace(lookup_join(all_points, point_types, "point_code"), build_id)


def _iter_dimension_lookups(
    dimensions: dict[str, DataFrame],
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield each foreign key, its natural key, and its dimension with columns renamed to match."""
    for id_column, (name, natural_key) in FOREIGN_KEYS.items():
        column_mapping = dict(zip(DIMENSIONS[name], (id_column, natural_key)))
        yield id_column, natural_key, dimensions[name].withColumnsRenamed(
            column_mapping
        )


def _with_surrogate_keys(
    parcels: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    for id_column, natural_key, dimension in _iter_dimension_lookups(dimensions):
        surrogate_key = F.when(F.isnull(natural_key), UNKNOWN_ID).otherwise(
            F.col(id_column)
        )
        parcels = lookup_join(
            parcels, dimension.select(id_column, natural_key), natural_key
        )
        parcels = parcels.withColumn(id_column, surrogate_key).drop(natural_key)
    return parcels


def verify_references(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Check referential integrity, raising unless every foreign key matches exactly one dimension row."""
    fact_keys = [
        F.struct(F.lit(name).alias("dimension"), F.col(id_column).alias("id"))
        for id_column, (name, _) in FOREIGN_KEYS.items()
    ]
    dimension_keys = [
        df.select(F.lit(name), DIMENSIONS[name][0], F.lit(1)).toDF(
            "dimension", "id", "row"
        )
        for name, df in dimensions.items()
    ]
    all_keys = union_by_name(
        facts.select(F.inline(F.array(*fact_keys))), *dimension_keys
    )
    counts = all_keys.groupBy("dimension", "id").agg(F.count("row").alias("rows"))
    if violation := counts.filter("rows != 1").first():
        raise RuntimeError(
            f"{violation.dimension} has {violation.rows} rows for id {violation.id}"
        )


def parcel_mart_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the parcel fact table and its two dimensions, and return the facts joined to both.

    `fact_parcel`, `dim_customer` and `dim_point` are written under `output` and registered as
    temporary views. Surrogate keys are stable across runs, and id 0 is the unknown member.
    Dimension rows are never deleted and are written before the facts, so referential integrity
    holds even if a run is interrupted.
    """
    folder = resolve_output_folder(spark, output, "parcel_mart_build")
    build_id = uuid.uuid4().hex
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("parcels", "billing", "parcel_events")
    ]
    locations = read_table(spark, data_dir, "pickup_locations")
    fact_table = StoredTable(spark, f"{folder}/{FACT_TABLE}")
    dimension_tables = {
        name: StoredTable(spark, f"{folder}/{name}", [id_column])
        for name, (id_column, _) in DIMENSIONS.items()
    }
    with scratch_scope():
        parcels = materialize(build_parcel_facts(*inputs))
        _upsert_customer_dimension(dimension_tables["dim_customer"], parcels, build_id)
        _refresh_point_dimension(
            dimension_tables["dim_point"], parcels, locations, build_id
        )
        dimensions = {name: table.read() for name, table in dimension_tables.items()}
        facts = materialize(_with_surrogate_keys(parcels, dimensions))
        verify_references(facts, dimensions)
        fact_table.replace(facts, build_id)

    report, dimension_columns = fact_table.read(), []
    for name, df in {**dimensions, FACT_TABLE: report}.items():
        df.createOrReplaceTempView(name)
    for id_column, _, dimension in _iter_dimension_lookups(dimensions):
        report = lookup_join(report, dimension, id_column, "inner")
        dimension_columns += dimension.columns
    return report.select(
        "numero_colis", "marque", *dimension_columns, "delivered_on", "amount_cents"
    )
