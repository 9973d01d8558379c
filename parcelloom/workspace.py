"""Scratch and output folders on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelloom.session import is_local
from parcelloom.sources.storage import StoragePath

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelloom-"))
    return sc.getCheckpointDir()


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/parcelloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if set, otherwise a unique path on shared storage named after the job."""
    return output or _unique_folder_path(spark, job_name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the `with` block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when its `scratch_scope` exits or else at application exit."""
    folder = StoragePath(spark, _unique_folder_path(spark, "scratch"))
    cleanup = folder.make_temporary_folder()
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(cleanup)
    return str(folder)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a cache or a checkpoint, it also
    gives the planner accurate size statistics, so it picks suitable join strategies inside loops.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)
