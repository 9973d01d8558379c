"""WARC archiving of web pages, with deduplication of large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.llm.warc_source import read_warc, write_warc
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import union_by_name
from parcelloom.workspace import materialize

MIN_REVISIT_BYTES = 1000

# Profile URI defined by the WARC standard for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same record IDs."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Write one WARC record per row from `page_id`, `url` and `html`, ignoring other columns.

    The payload is `html` encoded as UTF-8, or empty if `html` is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written as a
    `response`, and the rest as `revisit` records that reference it.

    A null `page_id` ranks lowest, and a null `url` omits the target URI header. Duplicate rows
    produce identical records, and empty input produces an empty directory. `captured_at` sets the
    record timestamp and defaults to the current time.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = (
        pages.select(
            "page_id", F.col("url").alias("target_uri"), payload.alias("payload")
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", _record_id("page_id", "target_uri", "digest"))
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
    )
    # Keep only duplicated digests so that the join can usually avoid shuffling the pages.
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("last"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("content", F.col("last.record_id").alias("original"))
    )
    is_revisit = F.col("original") != F.col("record_id")
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = lookup_join(hashed_pages, originals, "content").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "page_id",
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def read_pages(spark: SparkSession, path: str, *payload_exprs: Column) -> DataFrame:
    """Read `archive_pages` output as `page_id`, `url`, `record_type`, `refers_to` and `html`.

    Each revisit resolves to the payload of the response it references, with that response's
    `page_id` in `refers_to`. Both are null if the response is missing. `payload_exprs` replaces
    `html` with named expressions over the binary `payload`, which are evaluated before any
    materialisation or shuffle.
    """
    header_ddl = (
        "record_type string, page_id bigint, target_uri string, record_id string"
    )
    page_cols = ["page_id", F.col("target_uri").alias("url"), "record_type"]
    payload_exprs = payload_exprs or (F.col("payload").cast("string").alias("html"),)
    responses = read_warc(
        spark, path, f"{header_ddl}, payload binary", "record_type = 'response'"
    )
    responses = materialize(responses.select(*page_cols, "record_id", *payload_exprs))
    revisits = read_warc(
        spark, path, f"{header_ddl}, refers_to string", "record_type = 'revisit'"
    )
    revisits = materialize(
        revisits.select(*page_cols, F.col("refers_to").alias("record_id"))
    )
    originals = (
        lookup_join(
            responses, revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .drop("url", "record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    return union_by_name(responses, lookup_join(revisits, originals, "record_id")).drop(
        "record_id"
    )
