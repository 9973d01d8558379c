"""Corpus jobs, each applying one operator to a full table as it runs in production."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.llm.archive import archive_pages, read_pages
from parcelloom.llm.corpus import stratified_sample, read_corpus
from parcelloom.llm.decontamination import Benchmark, find_leaks
from parcelloom.llm.extraction import extract_main_text
from parcelloom.llm.licenses import scan_licenses, train_license_model
from parcelloom.llm.packing import DEFAULT_LENGTHS, pack_documents, sequence_costs
from parcelloom.llm.resampling import fit_log_ratios, importance_resample
from parcelloom.llm.search import quantize, top_k_search
from parcelloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from parcelloom.llm.simhash import near_duplicate_groups
from parcelloom.llm.tokens import token_count
from parcelloom.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from parcelloom.workspace import create_scratch_folder


def page_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write `pages` to WARC files in `output`, then read them back and return record metadata.

    Size and SHA-1 are computed from the payload as read; a revisit record uses the payload of the
    response it `refers_to`. Without `output`, the archives are kept until the application exits.
    """
    folder = output or create_scratch_folder(spark)
    archive_pages(read_corpus(spark, data_dir, "pages"), folder)
    payload_size = F.length("payload").cast("bigint").alias("payload_bytes")
    pages = read_pages(
        spark, folder, payload_size, F.sha1("payload").alias("payload_digest")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(formatted, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document without exposing their values.

    `spans` lists all findings as `kind:start:end`. The counts and `base_sha256`, the digest of the
    span list, cover only the base rules, so they stay comparable when rules are added. A base
    rule's span covers its full match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, with_context=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, rules=rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def quality_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float | None = None,
    target_rows: int = 50_000,
) -> DataFrame:
    """Return each document's importance weight and whether it is selected by resampling.

    The target model is fitted on at most `target_rows` documents labelled high quality, and the raw
    model on all documents. `share` is the sampling fraction and defaults to the fraction of
    labelled documents that are high quality.
    """
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = stratified_sample(docs, labels, "quality", target_rows, classes=[1])
    # Each task emits a full set of counts, so coalesce the sample to avoid many tiny partitions.
    target = target.coalesce(spark.sparkContext.defaultParallelism)
    if share is None:
        is_high_quality = (F.col("quality").cast("int") == 1).cast("int")
        share = labels.agg(F.coalesce(F.avg(is_high_quality), F.lit(1))).first()[0]
    return importance_resample(docs, fit_log_ratios(target, docs), share=share)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the amount of overlap."""
    benchmark = Benchmark(read_corpus(spark, data_dir, "benchmark"))
    return find_leaks(read_corpus(spark, data_dir, "documents"), benchmark)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose ID is a multiple of `query_step`.

    Self-matches are excluded. The score is the inner product after quantizing each component `x`
    to `floor(256 * x)`.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: tuple[int, ...] = DEFAULT_LENGTHS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return a plan for packing all documents into training sequences of the allowed `lengths`."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        docs, token_count("text", tokenizer), costs=sequence_costs(lengths)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the `spans` of the matching paragraphs.

    `families` and `licenses` are comma-separated, and empty if nothing is found. `probability` and
    `similarity` are each the minimum across the document's findings.
    """

    def format_distinct(field: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"found.{field}")), ",")

    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs, train_license_model(docs)).withColumnRenamed(
        "licenses", "found"
    )
    return scanned.select(
        "doc_id",
        F.size("found").alias("n_statements"),
        format_distinct("family").alias("families"),
        format_distinct("license").alias("licenses"),
        F.array_min("found.probability").alias("probability"),
        F.array_min("found.similarity").alias("similarity"),
        _format_spans(F.col("found"), "family").alias("spans"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out 20% for evaluation."""
    labels = read_corpus(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Training excludes labels of `held_out` rows."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_corpus_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    pages = extract_main_text(pages)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
