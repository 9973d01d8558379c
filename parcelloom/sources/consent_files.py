"""Readers for the marketing opt-in and opt-out lists, stored as CSV files or raw line tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.periods import try_parse_date
from parcelloom.operators.documents import with_pushdown_barrier
from parcelloom.operators.joins import lookup_join
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, create_scratch_folder

# Header names accepted for the email column in both lists.
ADDRESS_HEADERS = ("email", "email_optout")
# Column of a loaded raw line table that holds each record with its fields in layout order.
STANDARD_LINE = "standard_line"


@dataclass(frozen=True)
class ConsentFileLayout:
    """CSV layout of an opt-in or opt-out list."""

    name: str
    separator: str
    fields: tuple[str, ...]
    address: str
    day: str

    @property
    def table(self) -> str:
        return f"{self.name}_lines"

    @property
    def header(self) -> str:
        return self.separator.join(self.fields)


OPTIN = ConsentFileLayout(
    name="optin",
    separator=",",
    fields=("contact_id", "email", "first_name", "postal_code", "date_optin", "source"),
    address="email",
    day="date_optin",
)
OPTOUT = ConsentFileLayout(
    name="optout",
    separator=";",
    fields=("email_optout", "date_optout", "motif"),
    address="email_optout",
    day="date_optout",
)


def _csv_options(separator: str) -> dict[str, str]:
    return {"sep": separator, "escape": '"', "mode": "PERMISSIVE"}


def _string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"`{field}` string" for field in fields)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    fields: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with headers, using string columns to preserve leading zeros.

    Columns are named by position if `fields` is given. Otherwise names come from the header, and a
    header mismatch between files fails the read to prevent misaligned columns. Missing fields are
    null and extra fields are ignored. With `multiline`, quoted fields may contain line breaks, but
    files can no longer be split across tasks.
    """
    reader = spark.read.options(
        header=True, multiLine=multiline, **_csv_options(separator)
    )
    if fields:
        return reader.csv(path, schema=_string_schema(fields))
    return reader.csv(path, enforceSchema=False)


def is_record() -> Column:
    """Return a predicate that excludes header lines and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def _standard_line(lines: DataFrame) -> Column:
    return (
        F.coalesce(STANDARD_LINE, "line")
        if STANDARD_LINE in lines.columns
        else F.col("line")
    )


def split_lines(lines: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Parse each raw line into the layout's columns, using the same options as `read_csv`."""
    options = _csv_options(layout.separator)
    parsed = F.from_csv(_standard_line(lines), _string_schema(layout.fields), options)
    columns = {field: F.col("_fields")[field] for field in layout.fields}
    return with_pushdown_barrier(lines.withColumn("_fields", parsed), columns).drop(
        "_fields"
    )


def parse_records(lines: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Parse raw data lines into records, keeping `file_name` and `line_no`."""
    return split_lines(lines.filter(is_record()), layout).drop("line", STANDARD_LINE)


def with_key_and_day(records: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Add `email_key` and the parsed `day`, each null if it cannot be derived."""
    return records.withColumns(
        {"email_key": email_key(layout.address), "day": try_parse_date(layout.day)}
    )


def to_keyed_records(records: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Add `email_key` and `day`, dropping records without an email address."""
    return with_key_and_day(records, layout).filter(F.isnotnull("email_key"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or folder into rows of `file_name`, `line_no` and `line`.

    Supports LF and CRLF line endings. Large files are split across tasks, so line numbers are
    derived from the cumulative line counts of the splits.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        raw_lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select("file_name", "block", (running_count - F.col("last")).alias("shift"))
    )
    lines_with_offsets = lookup_join(
        raw_lines, block_offsets, ["file_name", "block"], "inner"
    )
    return materialize(
        lines_with_offsets.selectExpr("file_name", "serial + shift AS line_no", "line")
    )


def split_by_header(lines: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Parse each raw line into the layout's columns, using the positions in its file's header.

    A field is null on header rows and when it is missing from the header. `has_address` indicates
    whether the header contains any of `ADDRESS_HEADERS`; the leftmost match is the email column.
    """
    headers = lines.filter(F.col("line_no") == 1)
    max_fields = (
        headers.agg(F.max(F.size(F.split("line", layout.separator)))).first()[0] or 1
    )
    positional_fields = [f"field{index}" for index in range(max_fields)]
    parsed = F.from_csv(
        "line", _string_schema(positional_fields), _csv_options(layout.separator)
    )
    values = F.array(*[F.col("_fields")[field] for field in positional_fields])

    def find_index(*names: str) -> Column:
        positions = F.array(
            *[F.nullifzero(F.array_position(values, name)) for name in names]
        )
        return (F.array_min(positions) - 1).cast("int")

    field_indexes = headers.withColumn("_fields", parsed).select(
        "file_name",
        *[
            find_index(*ADDRESS_HEADERS if f == layout.address else [f]).alias(f)
            for f in layout.fields
        ],
    )
    lines_with_indexes = lookup_join(
        lines, materialize(field_indexes.distinct()), "file_name"
    )
    return (
        with_pushdown_barrier(lines_with_indexes, {"_fields": parsed})
        .withColumn("has_address", F.isnotnull(layout.address))
        .withColumns(
            {f: F.when(is_record(), F.get(values, F.col(f))) for f in layout.fields}
        )
        .drop("_fields")
    )


def with_standard_lines(lines: DataFrame, layout: ConsentFileLayout) -> DataFrame:
    """Add `STANDARD_LINE` so downstream readers can parse records without each file's header."""
    quoted_fields = [
        F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
        for field in layout.fields
    ]
    record = F.array_join(F.array(*quoted_fields), layout.separator, "")
    standard_line = F.when(is_record() & F.col("has_address"), record)
    return split_by_header(lines, layout).select(
        *lines.columns, standard_line.alias(STANDARD_LINE)
    )


def read_records(
    spark: SparkSession,
    data_dir: str,
    layout: ConsentFileLayout,
    path: str | None = None,
) -> DataFrame:
    """Read records with `file_name` and `line_no` from CSV files at `path` or the raw line table.

    Column order may vary between files. A file without an email column fails the job, since its
    records would otherwise be silently ignored.
    """
    if not path:
        return parse_records(read_table(spark, data_dir, layout.table), layout)
    missing_column_error = F.raise_error(
        F.format_string("%s has no address column", "file_name")
    )
    records = split_by_header(read_lines(spark, path), layout).filter(is_record())
    address = F.when(F.col("has_address"), F.col(layout.address)).otherwise(
        missing_column_error
    )
    return records.withColumn(layout.address, address).drop("line", "has_address")


def read_keyed_records(
    spark: SparkSession,
    data_dir: str,
    layout: ConsentFileLayout,
    path: str | None = None,
) -> DataFrame:
    """Read records and add `email_key` and `day`, dropping those without an email address."""
    return to_keyed_records(read_records(spark, data_dir, layout, path), layout)


def restore_files(lines: DataFrame, layout: ConsentFileLayout) -> str:
    """Write raw lines to a new scratch folder, one CSV with a header per task, and return its path."""
    line = _standard_line(lines)
    # The CSV reader skips whitespace-only records unless they are quoted.
    line = F.when(
        line.rlike(r"\A[\x00- ]+\z"), F.format_string('"%s"', line)
    ).otherwise(line)
    # The lower 33 bits of this id hold the row index within the partition.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    text = F.concat(F.when(is_first_row, f"{layout.header}\n").otherwise(""), line)
    folder = create_scratch_folder(lines.sparkSession)
    writer = lines.filter(is_record()).select(text).write
    writer.mode("append").option("maxRecordsPerFile", 0).text(folder)
    return folder


def read_files(
    spark: SparkSession,
    data_dir: str,
    layout: ConsentFileLayout,
    path: str | None = None,
) -> DataFrame:
    """Read a consent list from CSV files at `path`, or from files restored from its raw line table.

    When `path` is given, column names come from the file header instead of the layout.
    """
    if path:
        return read_csv(spark, path, separator=layout.separator)
    folder = restore_files(read_table(spark, data_dir, layout.table), layout)
    return read_csv(spark, folder, separator=layout.separator, fields=layout.fields)
