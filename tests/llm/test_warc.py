"""Tests for WARC round trips, third-party files, partition planning and filter pushdown.

All pages are synthetic.
"""

import gzip
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from parcelloom.definitions import get_sql_definition
from parcelloom.llm.archive import archive_pages, read_pages
from parcelloom.llm.queries import page_archive
from parcelloom.llm.warc_records import (
    MAX_INFLATED_BYTES,
    WarcError,
    encode_record,
    split_http,
)
from parcelloom.llm.warc_source import (
    SCHEMA,
    WarcReader,
    WarcWriter,
    read_warc,
    write_warc,
)
from tests.llm.corpus import (
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


def build_raw_record(record_type, block, extra_headers=""):
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return headers.encode() + block + b"\r\n\r\n"


def make_records(count):
    return [
        {
            "record_type": ["response", "request", "metadata"][n % 3],
            "record_id": f"<urn:made-up:{n:03d}>",
            "date": "2024-01-01T00:00:00Z",
            "target_uri": f"https://site{n % 4}.example/{n}" if n % 5 else None,
            "payload": generate_text(n, 5 * n).encode(),
        }
        for n in range(count)
    ]


def write_without_spark(output_dir, rows, **options):
    writer = WarcWriter({"path": str(output_dir), **options})
    writer.commit([writer.write([pa.RecordBatch.from_pylist(rows)])])


def read_all_partitions(reader):
    return [
        row
        for part in reader.partitions()
        for b in reader.read(part)
        for row in b.to_pylist()
    ]


@pytest.fixture
def reader(spark, tmp_path):
    def create_reader(schema=SCHEMA, **options):
        return WarcReader(
            {"path": str(tmp_path), **options}, StructType.fromDDL(schema)
        )

    return create_reader


def test_page_archive_matches_sql_definition(spark, sample_dir, tmp_path):
    pages = query_corpus(sample_dir, "SELECT page_id, url, html FROM pages")
    pages += [(1000 + n, None, pages[n % 3][2]) for n in range(200)]
    texts = [None, "", "é" * 500, "é" * 499 + "e", "\r\n\r\nWARC/1.1\r\n\0" * 99]
    pages += [(-1 - n, "a\r\nWARC-Type: x", text) for n, text in enumerate(texts * 2)]
    corpus_dir = write_corpus(tmp_path, pages=pages)
    report = page_archive(spark, corpus_dir)
    assert [
        dtype for _, dtype in report.dtypes
    ] == "bigint bigint string string bigint".split()
    assert_same_rows(report, query_corpus(corpus_dir, get_sql_definition(page_archive)))


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    large = generate_text("large", 300)
    huge = "😀 " * 2_000_000
    rows = [
        (1, "u1", large),
        *[(2, "ü2", large)] * 2,
        (None, None, large),
        (3, "u", huge),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    )
    archive_dir = tmp_path / "a folder"
    archive_pages(pages, str(archive_dir), captured_at=datetime(2024, 5, 6, tzinfo=UTC))
    restored = read_pages(spark, str(archive_dir))
    assert_same_rows(restored.select("page_id", "url", "html"), rows)
    assert collect_sorted_rows(restored.filter("refers_to = 2").select("page_id")) == [
        (None,),
        (1,),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert archive_bytes.count(large.encode()) == 2
    assert archive_bytes.count(b"WARC-Date: 2024-05-06T00:00:00Z") == 5


def test_page_archive_handles_empty_input_from_worker_thread(spark, tmp_path):
    with ThreadPoolExecutor() as pool:
        report = pool.submit(page_archive, spark, write_corpus(tmp_path)).result()
    assert report.collect() == []


@pytest.mark.parametrize("packing", ["plain", "by record", "whole"])
def test_reads_third_party_warc_files(reader, tmp_path, packing):
    body = gzip.compress(b"coded twice")
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunks = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (body[:5], len(body) - 5, body[5:])
    content_type = "Content-Type: application/http\r\n"
    nested = build_raw_record("resource", b"x" * 200_000)
    records = [
        build_raw_record(
            "warcinfo", b"", "WARC-IP-Address: one\r\n two\r\nWARC-IP-Address:three\n"
        ),
        build_raw_record("response", http_headers + chunks, content_type),
        build_raw_record("resource", nested),
        build_raw_record("response", http_headers + b"stored as decoded", content_type),
    ]
    content = b"".join(
        map(gzip.compress, records) if packing == "by record" else records
    )
    name = "crawl.warc" if packing == "plain" else "crawl.warc.gz"
    (tmp_path / name).write_bytes(
        gzip.compress(content) if packing == "whole" else content
    )
    payloads = [
        row["payload"] for row in read_all_partitions(reader(max_partition_bytes="100"))
    ]
    assert payloads == [b"", b"coded twice", nested, b"stored as decoded"]
    addresses = read_all_partitions(
        reader("ip_address string", path=str(tmp_path / name))
    )
    assert [row["ip_address"] for row in addresses] == [
        "one two, three",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("compression", ["gzip", "none"])
@pytest.mark.parametrize("target", [300, 5000, 10**9])
def test_every_record_is_in_exactly_one_partition(
    reader, tmp_path, compression, target
):
    rows = make_records(60)
    write_without_spark(
        tmp_path, rows, compression=compression, split_bytes=900, max_file_bytes=12_000
    )
    sizes = [
        file.stat().st_size for file in tmp_path.iterdir() if file.suffix != ".offsets"
    ]
    warc_reader = reader(max_partition_bytes=target)
    assert len(sizes) > 1
    assert (
        sum(sizes) / target
        <= len(warc_reader.partitions())
        <= 2 * sum(sizes) / target + 1
    )
    assert sorted(
        (row["record_id"], row["payload"]) for row in read_all_partitions(warc_reader)
    ) == [(row["record_id"], row["payload"]) for row in rows]


def test_column_pruning_and_filter_pushdown_skip_payload_decompression(
    reader, tmp_path
):
    # The middle record is deliberately corrupted, well after its headers.
    record_types = ("response", "request", "response")
    records = [
        bytearray(encode_record({"WARC-Type": t}, generate_text(t, 9000).encode()))
        for t in record_types
    ]
    records[1][5000:] = b"\xff" * (len(records[1]) - 5000)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    assert [
        row["record_type"] for row in read_all_partitions(reader("record_type string"))
    ] == list(record_types)

    pushdown_reader = reader(pushdown="true")
    payload_filter = source.IsNotNull(("payload",))
    filters = [source.EqualTo(("record_type",), "response"), payload_filter]
    assert list(pushdown_reader.pushFilters(filters)) == [payload_filter]
    assert [row["payload"] for row in read_all_partitions(pushdown_reader)] == [
        generate_text("response", 9000).encode()
    ] * 2
    with pytest.raises(WarcError, match="a.warc.gz"):
        read_all_partitions(reader())


@pytest.mark.parametrize("schema", [SCHEMA, "record_type string"])
@pytest.mark.parametrize(
    "content",
    [
        b"not an archive",
        b"WARC/1.1\r\n\r\n",
        build_raw_record("resource", b"x" * 50)[:-20],
        gzip.compress(build_raw_record("resource", generate_text(0, 900).encode()))[
            :-20
        ],
        encode_record({}, generate_text(0, 900).encode())[:-20],
    ],
    ids=["other content", "no length", "cut off", "gzip cut off", "sized gzip cut off"],
)
def test_corrupt_file_error_includes_filename(reader, tmp_path, content, schema):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(WarcError, match="bad.warc"):
        read_all_partitions(reader(schema))


def test_corrupt_records_can_be_reported_alongside_valid_records(spark, tmp_path):
    # The second record is deliberately corrupted: its Content-Length is far too large to allocate.
    corrupt_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % 10**18
    (tmp_path / "bad.warc").write_bytes(
        build_raw_record("resource", b"before") + corrupt_record
    )
    (tmp_path / "good.warc").write_bytes(build_raw_record("resource", b"elsewhere"))

    def read_records(condition):
        schema = "file string, payload binary, damage string"
        records = read_warc(spark, str(tmp_path), schema, condition)
        return [(row.file.rpartition("/")[2], *row[1:]) for row in records.collect()]

    offset = len(build_raw_record("resource", b"before"))
    error_row = ("bad.warc", None, f"the record at byte {offset} is cut off")
    assert read_records("damage IS NOT NULL") == [error_row]
    assert [payload for _, payload, _ in read_records("damage IS NULL")] == [
        b"before",
        b"elsewhere",
    ]


@pytest.mark.parametrize(
    "header, body, decoded",
    [
        (
            b"Transfer-Encoding: chunked",
            b"2\r\nab\r\n1\nc\n0\r\nExpires: never\r\n\r\n",
            b"abc",
        ),
        (
            b"Transfer-Encoding: chunked",
            b"0\nis the first line of a decoded body",
            None,
        ),
        (b"Transfer-Encoding: chunked", b"1\nor two\n0\n", None),
        (b"Transfer-Encoding: chunked", b"f" * 40 + b"\nis a checksum", None),
        (b"Content-Encoding: deflate", zlib.compress(b"wrapped"), b"wrapped"),
        (b"Content-Encoding: deflate", zlib.compress(b"bare", wbits=-15), b"bare"),
        (b"Content-Encoding: deflate", b"stored as decoded", None),
        (b"Content-Encoding: gzip", gzip.compress(b"cut off", mtime=0)[:-4], None),
        (b"Content-Encoding: gzip", gzip.compress(b"twice", mtime=0) * 2, None),
    ],
)
def test_http_body_is_fully_decoded_or_left_unchanged(header, body, decoded):
    assert split_http(b"HTTP/1.1 200\r\n%b\r\n\r\n%b" % (header, body))[1] == (
        decoded or body
    )


def test_decompression_bomb_stays_compressed():
    bomb = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    assert (
        split_http(b"HTTP/1.1 200\r\nContent-Encoding: gzip\r\n\r\n" + bomb)[1] == bomb
    )


def test_ignores_uncommitted_files(reader, tmp_path):
    WarcWriter({"path": str(tmp_path)}).write(
        [pa.RecordBatch.from_pylist(make_records(3))]
    )
    write_without_spark(tmp_path, make_records(3))
    assert len(read_all_partitions(reader())) == 3


def test_pushed_filters_match_spark_sql_semantics(spark, tmp_path):
    write_without_spark(tmp_path, make_records(40))
    all_records = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    for condition in (
        "record_type IN ('response', 'request') AND content_length BETWEEN 300 AND 1000",
        "NOT contains(target_uri, 'site1') AND target_uri LIKE 'https:%' AND length(payload) > 500",
        "NOT target_uri <=> 'https://site1.example/1' AND record_id LIKE '%1>'",
        "target_uri IS NULL AND record_type != 'request'",
        "target_uri NOT IN ('a', 'b', NULL)",
    ):
        result = read_warc(spark, str(tmp_path), where=condition).select("record_id")
        assert collect_sorted_rows(result) == collect_sorted_rows(
            all_records.filter(condition).select("record_id")
        )


def test_filters_on_derived_dataframes_are_independent(spark, tmp_path):
    write_without_spark(tmp_path, make_records(30))
    responses = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert "= response" not in executed_plan(
        responses
    ), "the reader should apply this filter"
    subsets = [responses.filter(f"content_length {op} 400") for op in ("<", ">=")]
    assert (
        subsets[0].count(),
        responses.count(),
        subsets[0].union(subsets[1]).count(),
    ) == (4, 10, 10)
    all_records = spark.read.format("warc").load(str(tmp_path))
    assert (
        all_records.filter("record_type = 'request'").count(),
        all_records.count(),
    ) == (10, 30)


def test_records_round_trip_and_overwrite_is_rejected(spark, tmp_path):
    extra_headers = "WARC-Record-ID: <a>\r\nWARC-Date: 2024\r\nX-Note: kept\r\n"
    extra_headers += "Content-Type: application/http\r\n"
    record = build_raw_record("response", b"HTTP/1.1 200\r\n\r\nbody", extra_headers)
    (tmp_path / "in.warc").write_bytes(record)
    records = read_warc(spark, str(tmp_path / "in.warc"))
    write_warc(records, str(tmp_path / "out"))
    restored = read_warc(spark, str(tmp_path / "out"))
    assert restored.drop("file").collect() == records.drop("file").collect()
    with pytest.raises(PySparkException, match="never overwritten"):
        records.write.save(str(tmp_path / "out"), "warc", "overwrite")
