"""Corpus table schemas and loading, plus bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.operators.records import union_by_name
from parcelloom.sources.tables import read_typed
from parcelloom.workspace import materialize

CORPUS_TABLES = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

_HASH_RANGE = 1 << 52


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Declared columns are required and extra columns are allowed."""
    return read_typed(spark, data_dir, name, CORPUS_TABLES[name], CORPUS_TABLES[name])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows out of `total_rows`, independent of partitioning."""
    sample_key = hash_to_uniform(*df.columns)
    # Pre-filter so the final selection stays small regardless of the number of input partitions.
    candidates_df = df.filter(sample_key < (2 * max_rows + 100) / max(total_rows, 1))
    return candidates_df.distinct().orderBy(sample_key).limit(max_rows)


def stratified_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str,
    rows_per_class: int,
    *,
    classes: Sequence[int] = (0, 1),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample the `text` and `label` of up to `rows_per_class` documents for each of `classes`.

    `weight` is the number of labelled documents that a sampled row represents. Bounding the sample
    allows its keys to be broadcast, so the corpus is scanned once and never shuffled. Null keys and
    labels are dropped. Duplicate keys are reduced to one row with the highest label and the
    alphabetically first text.
    """
    deduped_df = materialize(
        labels_df.select(
            F.col(key).alias("key"), F.col(label).cast("int").alias("label")
        )
        .dropna()
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    counts = dict(
        deduped_df.filter(F.col("label").isin(*classes))
        .groupBy("label")
        .count()
        .collect()
    )
    sampled_keys_df = union_by_name(
        *[
            bounded_sample(
                deduped_df.filter(F.col("label") == value),
                rows_per_class,
                counts.get(value, 0),
            ).withColumn(
                "weight", F.lit(max(1.0, counts.get(value, 0) / rows_per_class))
            )
            for value in classes
        ]
    )
    return (
        docs_df.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_keys_df), "key")
        .groupBy("key", "label", "weight")
        .agg(F.min("text").alias("text"))
        .drop("key")
    )
