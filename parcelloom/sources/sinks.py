"""Export writers. Each export has a dedicated folder and overwrites the previous run's output."""

import re
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from parcelloom.session import temporary_settings
from parcelloom.sources.storage import StoragePath
from parcelloom.workspace import materialize

# Matches the files and folders created by an export, including an interrupted one.
_EXPORT_ENTRY_PATTERN = re.compile(
    r"_temporary|part-.*|\w+=.+|\..*\.crc|\w+_[0-9]{8}\.csv"
)


def _check_safe_to_overwrite(folder: StoragePath) -> None:
    """Raise unless the folder is new, empty or written by Spark, to guard against a wrong path."""
    if not folder.exists() or (folder / "_SUCCESS").exists():
        return
    entry_names = [uri.rpartition("/")[2] for uri in folder.glob("*")]
    if folder.is_file() or not all(map(_EXPORT_ENTRY_PATTERN.fullmatch, entry_names)):
        raise FileExistsError(f"{folder} holds something other than an earlier export")


def _create_writer(
    df: DataFrame, folder: str, single_file: bool = False
) -> DataFrameWriter:
    _check_safe_to_overwrite(StoragePath(df.sparkSession, folder))
    if single_file:
        # Unlike `coalesce`, `repartition` adds a shuffle that keeps upstream stages parallel.
        return df.repartition(1).write.option("maxRecordsPerFile", 0).mode("overwrite")
    return df.write.mode("overwrite")


def create_temp_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view, materialized to avoid recomputation."""
    materialize(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_parquet(
    df: DataFrame, folder: str, *, single_file: bool = False
) -> DataFrame:
    """Write `df` as a Parquet table and return the written table."""
    _create_writer(df, folder, single_file).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_partitioned_parquet(df: DataFrame, folder: str, column: str) -> DataFrame:
    """Write `df` as Parquet partitioned by a low-cardinality `column` and return the written table.

    Partitions are written to `<folder>/<column>=<value>` in a single pass and committed together.
    """
    spark = df.sparkSession
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        writer = _create_writer(df, folder).option("partitionOverwriteMode", "static")
        writer.partitionBy(column).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def write_csv(
    df: DataFrame, folder: str, *, single_file: bool = False, trim: bool = False
) -> None:
    """Write `df` as UTF-8 CSV with a header and RFC 4180 quoting.

    `trim` strips leading and trailing whitespace from values.
    """
    _create_writer(df, folder, single_file).csv(
        folder,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
    )


def write_dated_csv(
    df: DataFrame,
    folder: str,
    prefix: str,
    run_date: date,
    *,
    single_file: bool = True,
    trim: bool = False,
) -> None:
    """Write `df` as `<prefix>_<yyyyMMdd>.csv`, or in parts as `<prefix>_<n>_<yyyyMMdd>.csv`.

    Files are renamed only after all rows are written, so a consumer polling for the final name
    never reads a partial file.
    """
    write_csv(df, folder, single_file=single_file, trim=trim)
    spark = df.sparkSession
    target = StoragePath(spark, folder)
    part_files = target.glob("part-*.csv")
    if single_file and len(part_files) != 1:
        raise OSError(f"expected one CSV part in {folder}, found {len(part_files)}")
    for index, part_file in enumerate(part_files):
        base_name = prefix if single_file else f"{prefix}_{index:05d}"
        StoragePath(spark, part_file).rename(
            target / f"{base_name}_{run_date:%Y%m%d}.csv"
        )
