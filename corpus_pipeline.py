"""Pipeline that cleans raw documents and packs them into a training sequence plan.

Each stage is a function of `(spark, docs, sf_dir)`. It processes the full output of the previous
stage and reads labels and benchmark items from the `sf_dir` directory. Every stage except the last
preserves its input columns, regardless of their names, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from parcelloom.llm.corpus import read_corpus
from parcelloom.llm.decontamination import Benchmark, drop_leaks
from parcelloom.llm.packing import pack_documents
from parcelloom.llm.queries import train_corpus_toxicity_model
from parcelloom.llm.secret_scan import redact_secrets
from parcelloom.llm.simhash import drop_near_duplicates
from parcelloom.llm.tokens import token_count
from parcelloom.llm.toxicity import drop_toxic
from parcelloom.session import build_session
from parcelloom.sources.sinks import write_parquet
from parcelloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Keep null, empty and duplicate texts."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group of exact or near duplicates.

    Null and empty texts form a single group. A null `doc_id` is kept only if its group has no
    non-null ID.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep null, empty and duplicate texts."""
    return drop_leaks(docs, Benchmark(read_corpus(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for modified texts. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text counts as one end-of-text token."""
    return pack_documents(docs, token_count())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    Results are saved under `output`, in a subdirectory named after each stage. If `output` is not
    set, they are stored in the shared directory until the application exits.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            write_parquet(result, f"{output}/{name}") if output else materialize(result)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data_dir, output=args.output)


if __name__ == "__main__":
    main()
