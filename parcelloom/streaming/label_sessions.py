"""Incremental sessionization of label creation events.

Spark's session windows require a watermark, which would drop a late label that merges two sessions.
Instead, labels are logged and each batch recomputes only the sessions its labels can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import add_interval
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.ordered import sessionize
from parcelloom.operators.records import union_by_name
from parcelloom.sources.stored_table import StoredTable
from parcelloom.streaming.monthly_log import MonthlyLog
from parcelloom.streaming.runner import StreamRun
from parcelloom.workspace import materialize

_USER = "id_utilisateur"
_TIME = "date_creation"
_PARCEL = "numero_colis"


def _compute_session_changes(
    labels: DataFrame, gap: timedelta, *candidate_starts: DataFrame
) -> DataFrame:
    """Aggregate `labels` into sessions, flagging `candidate_starts` with no session as `absorbed`."""
    sessionized = sessionize(labels, _USER, _TIME, gap)
    return (
        union_by_name(
            sessionized.withColumnRenamed("session_start", "first_label_at"),
            *candidate_starts,
        )
        .groupBy(_USER, "first_label_at")
        .agg(
            F.max(_TIME).alias("last_label_at"),
            F.count(_TIME).alias("labels"),
            F.count_distinct(_PARCEL).alias("parcel_count"),
        )
        .withColumn("absorbed", F.col("labels") == 0)
    )


def update_sessions(
    sessions_table: StoredTable,
    new_labels: DataFrame,
    label_log: MonthlyLog,
    gap: timedelta,
    batch_id: str,
) -> None:
    """Update `sessions_table` from a batch's `new_labels` and the history in `label_log`.

    Sessions more than `gap` outside the time range of their user's new labels are unchanged.
    """
    if sessions_table.last_batch is None:
        sessions_table.upsert(
            _compute_session_changes(new_labels, gap), batch_id, delete_flag="absorbed"
        )
        return
    new_ranges = materialize(
        new_labels.groupBy(_USER).agg(
            F.min(_TIME).alias("since"), F.max(_TIME).alias("until")
        )
    )
    affected_sessions = lookup_join(
        sessions_table.read(only=new_ranges.select(_USER)), new_ranges, _USER, "inner"
    ).filter(
        (add_interval("last_label_at", gap) >= F.col("since"))
        & (F.col("first_label_at") <= add_interval("until", gap))
    )
    # `since` now holds both candidate starts of recomputed sessions and existing session starts.
    affected_ranges = materialize(
        new_ranges.union(
            affected_sessions.select(_USER, "first_label_at", "last_label_at")
        )
    )
    user_bounds = (
        affected_ranges.groupBy(_USER)
        .agg(F.min("since"), F.max("until"))
        .toDF(*new_ranges.columns)
    )
    since, until = F.col("since"), F.col("until")
    history_df = label_log.around(affected_ranges, since, until, batch_id)
    affected_labels = lookup_join(history_df, user_bounds, _USER, "inner")
    affected_labels = affected_labels.filter(F.col(_TIME).between(since, until))
    candidate_starts = affected_ranges.select(_USER, since.alias("first_label_at"))
    changes = _compute_session_changes(
        union_by_name(new_labels, affected_labels), gap, candidate_starts
    )
    sessions_table.upsert(changes, batch_id, delete_flag="absorbed")


def stream_label_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    follow: str | None = None,
    batches: int = 3,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain each web user's label creation sessions to identify bulk senders."""
    run = StreamRun(spark, data_dir, "stream_label_sessions", output, follow, batches)
    labels = run.read("shipments", [_USER, _TIME, _PARCEL]).dropna(
        subset=[_USER, _TIME]
    )
    sessions_table = run.table("sessions", [_USER, "first_label_at"])
    label_log = MonthlyLog(spark, f"{run.folder}/labels", labels.schema, _TIME)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not sessions_table.has_applied(batch_id):
            new_labels = materialize(batch_df)
            label_log.add(new_labels, batch_id)
            update_sessions(
                sessions_table,
                new_labels,
                label_log,
                timedelta(minutes=gap_minutes),
                batch_id,
            )

    run.for_each_batch(labels, "sessions", process_batch)
    run.run()
    return sessions_table.read()
