"""Sources, sinks and checkpointing shared by the streaming jobs."""

import uuid
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parcelloom.session import local_defaults, temporary_settings
from parcelloom.sources.storage import StoragePath
from parcelloom.sources.stored_table import StoredTable
from parcelloom.sources.tables import (
    CATALOG_PREFIX,
    TABLE_SCHEMAS,
    read_table,
    table_path,
)
from parcelloom.workspace import materialize, resolve_output_folder, scratch_scope


class StreamRun:
    """A single run of a streaming job, with its outputs and checkpoints under one folder.

    By default, the run processes all rows not consumed by earlier runs using that folder, in about
    `batches` micro-batches, then stops. With `follow="once"` it processes them in a single batch.
    With a trigger interval such as `1 minute`, it polls the source folders until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        output: str | None = None,
        follow: str | None = None,
        batches: int = 3,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output, name)
        self._data_dir = data_dir
        self._follow = follow
        self._batches = batches
        self._writers: list[DataStreamWriter] = []

    def read(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        """Stream `columns` from an input table, reading those without a declared type as strings.

        The file source tracks progress per file, so a table stored as a folder is read in place.
        For a single file or a catalog table, new rows are first staged as files in a folder.
        """
        schema = ", ".join(
            f"{column} {TABLE_SCHEMAS[table_name].get(column, 'string')}"
            for column in columns
        )
        reader = self.spark.readStream.schema(schema)
        source_path = table_path(self._data_dir, table_name)
        staging_path = StoragePath(self.spark, f"{self.folder}/replay/{table_name}")
        in_catalog = self._data_dir.startswith(CATALOG_PREFIX)
        if (
            staging_path.exists()
            or in_catalog
            or StoragePath(self.spark, source_path).is_file()
        ):
            if self._follow:
                raise ValueError(
                    f"only a folder can be followed; {table_name} would be read twice"
                )
            df = read_table(self.spark, self._data_dir, table_name, columns).select(
                *columns
            )
            self._copy_new_rows(df, staging_path)
            source_path = f"{staging_path}/*"
        if not self._follow:
            files = self.spark.read.schema(schema).parquet(source_path).inputFiles()
            reader = reader.option(
                "maxFilesPerTrigger", max(len(files) // self._batches, 1)
            )
        # By default, Spark ignores new files timestamped more than a week before the newest file.
        return (
            reader.option("maxFileAge", "36500d").parquet(source_path).select(*columns)
        )

    def _copy_new_rows(self, df: DataFrame, staging_path: StoragePath) -> None:
        """Copy unstaged rows of `df`, preserving duplicates. Also resumes an interrupted copy."""
        with scratch_scope():
            if existing_paths := staging_path.glob("[^_.]*"):
                staged_df = self.spark.read.schema(df.schema).parquet(*existing_paths)
                df = materialize(df.exceptAll(staged_df))
            if (row_count := df.count()) or not existing_paths:
                writer = df.write.option(
                    "maxRecordsPerFile", ceil(row_count / self._batches)
                )
                writer.parquet(str(staging_path / uuid.uuid4().hex))

    def table(self, name: str, keys: Sequence[str]) -> StoredTable:
        """Open the stored table `name` in this run's output folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", keys)

    def for_each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID."""

        def process_with_cleanup(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope():
                process_batch(batch_df, f"batch-{batch_number}")

        self._add(
            df.writeStream.outputMode("update").foreachBatch(process_with_cleanup), name
        )

    def upsert(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str],
        delete_flag: str | None = None,
    ) -> StoredTable:
        """Upsert a streaming aggregate into the stored table `name`, writing only changed rows."""
        table = self.table(name, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            if table.has_applied(batch_id):
                # Spark commits a batch's state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id, delete_flag)

        self.for_each_batch(df, name, upsert_batch)
        return table

    def append(self, df: DataFrame, name: str) -> Callable[[], DataFrame]:
        """Append `df` exactly once to the Parquet sink `name` and return a function that reads it."""
        path = f"{self.folder}/{name}"
        self._add(df.writeStream.format("parquet").option("path", path), name)
        return lambda: self.spark.read.schema(df.schema).parquet(path)

    def _add(self, writer: DataStreamWriter, name: str) -> None:
        if self._follow in (None, "once"):
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self._follow)
        self._writers.append(
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
        )

    def run(self) -> None:
        """Run all queries concurrently until they terminate. If one fails, stop the others."""
        queries = []
        try:
            with temporary_settings(self.spark, local_defaults(self.spark)):
                queries.extend(writer.start() for writer in self._writers)
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
