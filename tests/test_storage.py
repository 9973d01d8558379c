"""Tests for input tables, scratch directories and StoredTable."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from parcelloom.session import temporary_settings
from parcelloom.sources.feeds import parse_announcements, read_feed
from parcelloom.sources.stored_table import StoredTable
from parcelloom.workspace import materialize, scratch_scope, shared_root
from tests.support import collect_sorted_rows


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, n long")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: StoredTable(
        spark, str(tmp_path / "table"), ["key"], **options
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql("CREATE DATABASE carrier")
    spark.range(1).select(
        F.lit(1).alias("MESSAGE_ID"),
        F.parse_json(F.lit('{"idExpedition": 7}')).alias("doc"),
        F.lit("2024-06-01 10:00:00").cast("timestamp").alias("loaded_at"),
    ).write.saveAsTable("carrier.announcements")
    messages_df = parse_announcements(
        read_feed(spark, "catalog:carrier", "announcements"), ["idfast"]
    )
    assert collect_sorted_rows(messages_df.drop("doc")) == [
        (1, datetime(2024, 6, 1, 10), "7")
    ]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_merge_is_idempotent_after_reopening(open_table, counts):
    open_table().merge(counts(("a", 1), ("b", 1)), "one", add_up)
    open_table().merge(counts(("b", 2), ("b", 2), ("c", 3)), "two", add_up)
    open_table().merge(counts(("a", 1), ("b", 1)), "one", add_up)
    assert collect_sorted_rows(open_table().read()) == [("a", 1), ("b", 5), ("c", 3)]


def test_merge_writes_only_keys_in_batch(spark, open_table, counts, tmp_path):
    table = open_table()
    table.merge(counts(("a", 1), ("b", 1)), "one", add_up)
    table.merge(counts(("b", 1)), "two", add_up)
    (batch_dir,) = tmp_path.glob("table/*.two")
    assert collect_sorted_rows(
        spark.read.parquet(str(batch_dir)).select("key", "n")
    ) == [("b", 2)]


def test_failed_write_preserves_last_committed_version(open_table, counts):
    open_table().replace(counts(("a", 1)), "one")
    failing_df = counts(("b", 2)).filter(F.raise_error(F.lit("lost")).isNull())
    with pytest.raises(PySparkException):
        open_table().replace(failing_df, "two")
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    open_table().replace(counts(("b", 2)), "two")
    assert collect_sorted_rows(open_table().read()) == [("b", 2)]


def test_files_without_commit_marker_are_ignored(open_table, counts, tmp_path):
    open_table().merge(counts(("a", 1)), "one", add_up)
    open_table().merge(counts(("a", 1)), "two", add_up)
    next(tmp_path.glob("table/*.two/_COMPLETE")).unlink()
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    open_table().merge(counts(("a", 1)), "two", add_up)
    assert collect_sorted_rows(open_table().read()) == [("a", 2)]


def test_compaction_preserves_deletions_and_null_keys(
    spark, open_table, counts, tmp_path
):
    batches = [
        [("a", 1), (None, 1)],
        [("a", 0), ("b", 2)],
        [(None, 3)],
        [("b", 0), ("c", 4)],
    ]
    for batch_id, rows in enumerate(batches):
        changes_df = counts(*rows).withColumn("gone", F.col("n") == 0)
        open_table(compact_after=1).upsert(
            changes_df, str(batch_id), delete_flag="gone"
        )
    superseded = open_table().superseded_folders()
    assert len(superseded) == 2
    for file in [
        file for folder in superseded for file in Path(folder).glob("*.parquet")
    ]:
        file.unlink()
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path / "table")).read()) == [
        (None, 3),
        ("c", 4),
    ]
    assert open_table().has_applied("0")


def test_minor_compaction_skips_older_folders_and_preserves_deletions(
    open_table, counts, tmp_path
):
    batches = [[("a", 1)], [("b", 1)], [("c", 1)], [("a", 0)], [("b", 2)], [("d", 1)]]
    for batch_id, rows in enumerate(batches):
        changes_df = counts(*rows).withColumn("gone", F.col("n") == 0)
        open_table(compact_after=1).upsert(
            changes_df, str(batch_id), delete_flag="gone"
        )
    assert [folder[-1] for folder in open_table().superseded_folders()] == list("0134")
    assert collect_sorted_rows(open_table().read()) == [("b", 2), ("c", 1), ("d", 1)]


def test_receipts_from_uncommitted_batches_are_ignored(open_table, counts, tmp_path):
    for name in ("a", "b"):
        open_table().merge(counts((name, 1)), name, add_up, {"keys": counts((name, 1))})
    next(tmp_path.glob("table/*.b/_COMPLETE")).unlink()
    pending_df = open_table().without_receipt(counts(("a", 1), ("b", 1)), "keys", "key")
    assert collect_sorted_rows(pending_df) == [("b", 1)]


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.parent.exists() and unscoped_df.count() == 1
