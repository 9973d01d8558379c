"""Helpers for building small test corpora. All texts, toxic words and credentials are synthetic."""

import random
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
_WORDS = random.Random(0).sample(
    ["".join(parts) for parts in product(_SYLLABLES, repeat=3)], 3000
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

TOXIC_WORDS = ("zzyglow", "vrexpog", "qwopfyx")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key label weight score count size start copy identity changed member fingerprint group leaks "
    "secrets licenses id shard block payload digest content tokens _salt _copy"
).split()

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def insert_toxic_words(text: str, toxic_words: tuple[str, ...] = TOXIC_WORDS) -> str:
    """Return the text with three toxic words inserted at random positions."""
    words, rng = text.split(), random.Random(text)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in `CONFLICTING_COLUMNS` to `df`, set to the literal `kept`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("kept")))


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(data_dir: Path, **tables) -> str:
    """Write all corpus tables from tuples. Missing values are null and missing tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in _SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in `data_dir` and return its rows."""
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
