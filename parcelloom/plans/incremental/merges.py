"""Incremental batch merges into keyed tables.

Stored rows hold associative, commutative aggregates, so late-arriving data needs no special
handling and the result does not depend on batch boundaries.
"""

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import is_true
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.ordered import with_running_aggregates
from parcelloom.plans.customers.base import with_clean_delivery
from parcelloom.plans.events import AVAILABLE, DELIVERED, PICKED_UP, is_event_type
from parcelloom.sources.consent_files import OPTOUT, to_keyed_records, read_records
from parcelloom.sources.feeds import (
    DELIVERY_FIELDS,
    MANDATORY_FIELDS,
    parse_announcements,
    read_feed,
)
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder, scratch_scope

MILESTONES = {
    "picked_up_at": PICKED_UP,
    "available_at": AVAILABLE,
    "delivered_at": DELIVERED,
}

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def _read_unprocessed_files(
    table: StoredTable, source: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return rows from new or changed files, and receipts that mark those files as processed."""
    try:
        source.metadataColumn("_metadata")
    except AnalysisException:
        return source, {}
    processed = table.receipts("files")
    if processed is not None and (
        file_ids := ", ".join(f"{row.file}L" for row in processed.collect())
    ):
        # Spark applies this filter to the file listing, so pruned files are never opened.
        source = source.filter(f"{_FILE_ID_EXPR} NOT IN ({file_ids})")
    return source, {"files": source.selectExpr(f"{_FILE_ID_EXPR} AS file").distinct()}


def merge_incremental(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    key: str,
    column_aggs: Mapping[str, Column],
    identity: str | None = None,
) -> DataFrame:
    """Merge unprocessed rows from `source` into the table in `folder`, and return that table.

    `transform` prepares source rows for the merge, and `column_aggs` maps each stored column to its
    aggregate. Rows are merged in one batch per year of `loaded_at`, oldest first. There is no
    watermark: previously merged files are skipped and all others are read. Since a file may be
    rewritten, counting aggregates need the unique column `identity` to deduplicate re-read rows.
    """
    table = StoredTable(source.sparkSession, folder, [key])
    aggregates = [aggregate.alias(name) for name, aggregate in column_aggs.items()]
    with scratch_scope():
        unprocessed, file_receipts = _read_unprocessed_files(table, source)
        columns = dict.fromkeys([key, *column_aggs, identity or key])
        rows = transform(unprocessed).select(
            *columns, F.year("loaded_at").alias("year")
        )
        rows = materialize(rows, partition_by="year")
        if identity and table.last_batch:
            rows = materialize(
                table.without_receipt(rows, "rows", identity), partition_by="year"
            )
        years = sorted(year for (year,) in rows.select("year").distinct().collect())
        if not years and (table.last_batch is None or not unprocessed.isEmpty()):
            years = [
                0
            ]  # Merge an empty batch to create the table or mark the files as processed.
        for year in years:
            batch = rows.filter(F.col("year") == year)
            row_receipts = {"rows": batch.select(identity)} if identity else {}
            table.merge(
                batch.select(key, *column_aggs),
                f"{year}-{uuid.uuid4().hex}",
                lambda combined: combined.groupBy(key).agg(*aggregates),
                row_receipts | file_receipts if year == years[-1] else row_receipts,
            )
    return table.read()


def announcement_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each shipment's latest announcement into a stored table.

    An older version that arrives late never replaces a newer one, but it is counted in `messages`.
    """

    def prepare_announcements(messages: DataFrame) -> DataFrame:
        parsed = parse_announcements(
            messages, DELIVERY_FIELDS, required=MANDATORY_FIELDS
        )
        return with_clean_delivery(parsed).withColumn("messages", F.lit(1))

    latest = F.max(F.struct("dateannonce", "message_id", *DELIVERY_FIELDS))
    column_aggs = {
        name: latest[name] for name in ("message_id", "dateannonce", *DELIVERY_FIELDS)
    }
    column_aggs["messages"] = F.sum("messages")
    feed = read_feed(spark, data_dir, "announcements")
    folder = resolve_output_folder(spark, output, "announcement_upsert")
    return merge_incremental(
        feed,
        prepare_announcements,
        folder,
        "idfast",
        column_aggs,
        identity="message_id",
    )


def parcel_state_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored snapshot of each parcel's current state and earliest milestone times.

    A late-arriving event never reverts the state, but it may move a milestone earlier.
    """

    def prepare_states(events: DataFrame) -> DataFrame:
        event_time = F.col("event_date")
        return (
            events.dropna(subset=["numero_colis", "event_type", "event_date"])
            .withColumns(
                {
                    name: F.when(is_event_type(event_type), event_time)
                    for name, event_type in MILESTONES.items()
                }
            )
            .withColumnsRenamed(
                {"event_type": "last_event_type", "event_date": "last_event_date"}
            )
        )

    last_event = F.max(F.struct("last_event_date", "last_event_type"))
    column_aggs = {
        name: last_event[name] for name in ("last_event_type", "last_event_date")
    }
    column_aggs |= {name: F.min(name) for name in MILESTONES}
    folder = resolve_output_folder(spark, output, "parcel_state_merge")
    events = read_table(spark, data_dir, "parcel_events")
    return merge_incremental(
        events, prepare_states, folder, "numero_colis", column_aggs
    )


def _aggregate_optouts(rows: DataFrame) -> DataFrame:
    # Explode the reasons for `collect_set`. Sum requests only at position 0 to avoid overcounting.
    return (
        rows.select("*", F.posexplode_outer("motifs").alias("place", "motif"))
        .groupBy("email_key")
        .agg(
            F.min("first_optout").alias("first_optout"),
            F.max("last_optout").alias("last_optout"),
            F.sum(F.when(F.zeroifnull("place") == 0, F.col("requests"))).alias(
                "requests"
            ),
            F.sort_array(F.collect_set("motif")).alias("motifs"),
        )
    )


def _with_file_versions(records: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Add the earliest file `version`, previously merged or current, that contains each record.

    A version is the sum of its record hashes. If a previously merged file has been appended to,
    the running sum equals the earlier version at that version's last line.
    """
    row_hash = F.xxhash64(F.to_json(F.struct(*OPTOUT.fields))).cast("decimal(28,0)")
    block_id = F.shiftright("line_no", 16)
    rows = materialize(
        with_running_aggregates(
            records,
            ["file_name"],
            ["line_no"],
            block_id,
            {"version": row_hash},
            overall=True,
        )
    )
    version_ends = rows.filter("version = version_overall")
    if receipts is not None:
        version_ends = version_ends.unionByName(
            rows.join(receipts, "version", "left_semi")
        )
    # A file has at most one version per run, which bounds the size of this set.
    versions = F.collect_set(F.struct("line_no", "version")).alias("versions")
    containing_versions = F.filter(
        "versions", lambda end: end.line_no >= F.col("line_no")
    )
    joined = lookup_join(
        rows, version_ends.groupBy("file_name").agg(versions), "file_name"
    )
    return joined.withColumn("version", F.array_min(containing_versions).version)


def merge_optouts(
    table: StoredTable, records: DataFrame, split_on: date | None = None
) -> None:
    """Merge opt-out records, which must include `file_name`, into a table keyed by `email_key`.

    Files are identified by content, not name: previously merged files are skipped, appended files
    add only their new records, and any other file is merged in full. If `split_on` is set, records
    dated before it are merged first as a separate batch.
    """
    with scratch_scope():
        optouts = materialize(
            _with_file_versions(
                to_keyed_records(records, OPTOUT), table.receipts("files")
            ).select(
                "version",
                F.xxhash64("version", "day").alias("receipt"),
                "email_key",
                F.col("day").alias("first_optout"),
                F.col("day").alias("last_optout"),
                F.lit(1).alias("requests"),
                F.array("motif").alias("motifs"),
            )
        )
        new_rows = table.without_receipt(optouts, "files", "receipt")
        before_split = is_true(F.col("first_optout") < F.lit(split_on))
        for batch in (
            (new_rows.filter(before_split), new_rows.filter(~before_split))
            if split_on
            else (new_rows,)
        ):
            if table.last_batch is None or not batch.isEmpty():
                receipts = {"files": batch.select("version", "receipt").distinct()}
                requests = batch.drop("version", "receipt")
                table.merge(requests, uuid.uuid4().hex, _aggregate_optouts, receipts)


def optout_register_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    optout_path: str | None = None,
    split_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Maintain a persistent suppression list that retains emails when source files are replaced.

    Requests dated before `split_on` are merged first, then the rest. Merging a file is idempotent,
    and a file that has been appended to contributes only its new records.
    """
    folder = resolve_output_folder(spark, output, "optout_register_merge")
    table = StoredTable(spark, folder, ["email_key"])
    merge_optouts(table, read_records(spark, data_dir, OPTOUT, optout_path), split_on)
    return table.read()
