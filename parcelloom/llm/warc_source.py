"""The `warc` Spark data source for reading and writing web archives.

Each row is one WARC record. `file` and `offset` give its location, `headers` holds all its WARC
headers, and `http_head` and `payload` hold its content block. Every other column maps to a single
header, either through `_HEADER_BY_COLUMN` or by prefixing the column name with `WARC-`, so that
`ip_address` maps to `WARC-IP-Address`.

A corrupt archive fails the read unless the schema has a string column named `damage`. In that case
the records before the error are returned, and the rest of the task's byte range is reported as one
row with only `file` and `damage` set.

Headers are parsed first, and filters on them are pushed down to the reader. It skips the content
block of filtered-out records, and skips all blocks if the schema has no block columns.
"""

import io
import math
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from parcelloom.llm.warc_records import (
    Record,
    WarcError,
    encode_record,
    read_records,
    split_http,
)
from parcelloom.llm.workers import ship_library
from parcelloom.sources.storage import StoragePath

SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date string, "
    "target_uri string, content_type string, content_length bigint, payload_digest string, "
    "refers_to string, headers map<string, string>, http_head string, payload binary"
)

_HEADER_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_BLOCK_COLUMNS = ("http_head", "payload")

_SUFFIXES = (".warc", ".warc.gz")
# Sidecar file listing record start offsets in bytes, so an archive can be split across tasks.
_OFFSETS_SUFFIX = ".offsets"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def _header_name(column: str) -> str:
    return _HEADER_BY_COLUMN.get(column) or "WARC-" + column.replace("_", "-").title()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an unescaped Hadoop-style URI."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _get_filter_column(predicate: source.Filter) -> tuple[str, ...]:
    negated = isinstance(predicate, source.Not)
    return _get_filter_column(predicate.child) if negated else predicate.attribute


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter on a row, returning None where SQL would return null."""
    if isinstance(predicate, source.Not):
        return (
            None
            if (result := _evaluate_filter(predicate.child, row)) is None
            else not result
        )
    value = row.get(predicate.attribute[0])
    match predicate:
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe(value=expected):
            return value == expected
        case _ if value is None or predicate.value is None:
            return None
        case source.In(value=allowed_values):
            return value in allowed_values or (
                None if None in allowed_values else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


class _FileRange(NamedTuple):
    path: str
    start: int
    end: int
    file_size: int


@dataclass
class _Partition(source.InputPartition):
    ranges: list[_FileRange] = field(default_factory=list)


class WarcReader(source.DataSourceReader):
    """WARC reader with the options `path`, `max_partition_bytes`, `min_partitions` and `pushdown`.

    Spark 4.1 reuses one reader per `load`, so filters pushed down for one query would also apply to
    every other query on the same DataFrame. `pushdown` is therefore disabled by default. It is only
    safe if all queries on that load push down the same filters, which `read_warc` ensures.
    """

    def __init__(self, options: dict, schema: StructType):
        self.uri, self.schema = options["path"], schema
        self.max_partition_bytes = int(options.get("max_partition_bytes", 128 << 20))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.pushdown = options.get("pushdown", "false").lower() == "true"
        self.filters: list[source.Filter] = []
        self.header_columns = {
            column.name: (
                _header_name(column.name).lower(),
                column.dataType == LongType(),
            )
            for column in schema
            if column.name
            not in ("file", "offset", "headers", "damage", *_BLOCK_COLUMNS)
        }

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        scalar_columns = {
            (c.name,) for c in self.schema if c.dataType in (StringType(), LongType())
        }
        for predicate in filters:
            if self.pushdown and _get_filter_column(predicate) in scalar_columns - {
                ("http_head",)
            }:
                self.filters.append(predicate)
            else:
                yield predicate

    def _listing(self) -> dict[str, FileInfo]:
        fs, root = _resolve_file_system(self.uri)
        if fs.get_file_info(root).type == FileType.File:
            file_infos = fs.get_file_info([root, root + _OFFSETS_SUFFIX])
        else:
            file_infos = fs.get_file_info(FileSelector(root, recursive=True))

        def is_visible(path: str) -> bool:
            return not any(
                part.startswith(("_", ".")) for part in path.split("/")[root_depth:]
            )

        root_depth = len(root.rstrip("/").split("/"))
        return {
            info.path: info
            for info in file_infos
            if info.is_file and is_visible(info.path)
        }

    def partitions(self) -> list[_Partition]:
        """Split archives that have an offsets file and pack the ranges into balanced partitions."""
        listing = self._listing()
        sizes = {
            path: listing[path].size
            for path in sorted(listing)
            if path.endswith(_SUFFIXES)
        }
        bytes_per_partition = math.ceil(sum(sizes.values()) / self.min_partitions)
        target_bytes = max(1, min(self.max_partition_bytes, bytes_per_partition))
        partitions, current_bytes = [_Partition()], 0
        for path, size in sizes.items():
            split_bytes = (
                target_bytes if path + _OFFSETS_SUFFIX in listing else max(size, 1)
            )
            for start in range(0, size, split_bytes):
                end = min(start + split_bytes, size)
                if current_bytes and current_bytes + end - start > target_bytes:
                    partitions.append(_Partition())
                    current_bytes = 0
                partitions[-1].ranges.append(_FileRange(path, start, end, size))
                current_bytes += end - start
        return partitions

    def _records(self, fs: FileSystem, split: _FileRange) -> Iterator[Record]:
        offsets = [0, split.file_size]
        if [split.start, split.end] != offsets:
            with fs.open_input_stream(split.path + _OFFSETS_SUFFIX) as offsets_file:
                offsets += map(int, offsets_file.read().split())
        start, end = (
            min(pos for pos in offsets if pos >= bound)
            for bound in (split.start, split.end)
        )
        with io.BufferedReader(fs.open_input_file(split.path), 1 << 20) as file:
            yield from read_records(file, start, end)

    def _wanted(self, row: dict) -> bool:
        return all(_evaluate_filter(predicate, row) for predicate in self.filters)

    def _intact_rows(self, fs: FileSystem, split: _FileRange) -> Iterator[dict]:
        needs_block = any(name in self.schema.names for name in _BLOCK_COLUMNS)
        for record in self._records(fs, split):
            row = {
                "file": split.path,
                "offset": record.offset,
                "headers": record.headers,
            }
            for column, (header, is_numeric) in self.header_columns.items():
                value = record.headers.get(header)
                row[column] = int(value) if is_numeric and value is not None else value
            if not self._wanted(row):
                continue
            is_http = record.headers.get("content-type", "").startswith(
                "application/http"
            )
            if needs_block and is_http:
                row["http_head"], row["payload"] = split_http(record.block())
            elif needs_block:
                row["payload"] = record.block()
            yield row

    def _rows(self, fs: FileSystem, split: _FileRange) -> Iterator[dict]:
        try:
            yield from self._intact_rows(fs, split)
        except (ValueError, zlib.error) as error:
            if "damage" not in self.schema.names:
                raise WarcError(f"{split.path}: {error}") from error
            if self._wanted(error_row := {"file": split.path, "damage": str(error)}):
                yield error_row

    def read(self, partition: _Partition) -> Iterator[pa.RecordBatch]:
        fs = _resolve_file_system(self.uri)[0]
        schema = to_arrow_schema(self.schema)
        batch, size = [], 0
        for split in partition.ranges:
            for row in self._rows(fs, split):
                batch.append(row)
                if (
                    size := size + _ROW_BYTES + len(row.get("payload", b""))
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(batch, schema)
                    batch, size = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, schema)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """WARC writer with the options `path`, `compression`, `max_file_bytes` and `split_bytes`.

    `compression` is `gzip` or `none`. Each task attempt writes its own hidden staging files. On job
    commit, only files from the attempts Spark accepted are renamed to their final names, so retries
    never duplicate records.
    """

    def __init__(self, options: dict):
        self.uri = options["path"]
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.max_file_bytes = int(options.get("max_file_bytes", 1 << 30))
        self.split_bytes = int(options.get("split_bytes", 1 << 20))

    def _encode(self, row: dict) -> bytes:
        http_head = row.pop("http_head", None)
        payload = row.pop("payload", None) or b""
        block = (
            payload if http_head is None else http_head.encode() + b"\r\n\r\n" + payload
        )
        extra_headers = dict(row.pop("headers", None) or ())
        headers = {
            _header_name(column): str(value)
            for column, value in row.items()
            if value is not None and column not in ("file", "offset", "content_length")
        }
        reserved = {"content-length", *(_header_name(column).lower() for column in row)}
        headers |= {
            name: value
            for name, value in extra_headers.items()
            if name.lower() not in reserved
        }
        return encode_record(headers, block, self.compress)

    def _write_file(
        self, first_record: bytes, remaining_records: Iterator[bytes]
    ) -> list[str]:
        fs, root = _resolve_file_system(self.uri)
        fs.create_dir(root)
        archive_name = f"part-{uuid.uuid4().hex}{_SUFFIXES[self.compress]}"
        file_names = [archive_name + _OFFSETS_SUFFIX, archive_name]
        with ExitStack() as stack:
            offsets_file, archive_file = (
                stack.enter_context(
                    fs.open_output_stream(f"{root}/.{name}", None, 1 << 20)
                )
                for name in file_names
            )
            size, last_split_offset = archive_file.write(first_record), 0
            while size < self.max_file_bytes and (
                record := next(remaining_records, None)
            ):
                if size - last_split_offset >= self.split_bytes:
                    offsets_file.write(b"%d\n" % (last_split_offset := size))
                size += archive_file.write(record)
        return file_names

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        return _WarcCommitMessage(
            [name for first in records for name in self._write_file(first, records)]
        )

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = _resolve_file_system(self.uri)
        fs.create_dir(root)
        for name in (name for message in messages for name in message.names):
            fs.move(f"{root}/.{name}", f"{root}/{name}")


class WarcSource(source.DataSource):
    """The `warc` format for any file system Arrow supports. Writes are append-only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"every record needs {', '.join(sorted(missing))}")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format in this session and enable the filter pushdown it requires."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Writers resolve the format in the thread's active session, not the DataFrame's session.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists("warc")
    ):
        spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read records matching `where` from an archive or all `.warc` and `.warc.gz` under a folder.

    Predicates in `where` that compare a header column with a literal are pushed down to the reader.
    Missing headers are null. A corrupt file raises an error naming the file, or is reported in the
    `damage` column if `schema` includes it. A folder with no archives yields an empty DataFrame.
    """
    register_warc(spark)
    partition_options = {
        "max_partition_bytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "min_partitions": spark.sparkContext.defaultParallelism,
    }
    uri = StoragePath(spark, path).qualified().rstrip("/")
    records = spark.read.load(
        uri, "warc", schema, pushdown=True, **partition_options | options
    ).where(where)
    # Pushdown barrier: later filters cannot move past this one, so the reader only gets `where`.
    return records.where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, **options) -> None:
    """Append records to `output_dir`, omitting null headers and writing null payloads as empty."""
    register_warc(records.sparkSession)
    uri = StoragePath(records.sparkSession, output_dir).qualified().rstrip("/")
    records.write.save(uri, "warc", "append", **options)
