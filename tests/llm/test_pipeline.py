"""Tests for the corpus pipeline on injected cases. The toxic words and credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelloom.llm import decontamination
from parcelloom.llm.__main__ import build_corpus_parser
from parcelloom.llm.bm25 import BlockMaxIndex
from parcelloom.llm.corpus import read_corpus
from parcelloom.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    insert_toxic_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

ITEM = generate_text("item", 25)
LONG = generate_text("long", 100_000)
CLEAN = {n: generate_text(n) for n in range(200)} | {200: LONG, 201: None}
TOXIC = {n: insert_toxic_words(generate_text(n)) for n in range(300, 360)}
DUPLICATES = {400: CLEAN[0], 401: CLEAN[1].upper(), 402: f"{LONG} more", 403: ""}
CONTAMINATED = {500: f"{generate_text(500)} {ITEM} {generate_text(-500)}"}
SECRETS = {600: f"{generate_text(600)} password=made-up-for-a-test"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = list((CLEAN | TOXIC | DUPLICATES | CONTAMINATED | SECRETS).items())
    texts += [(5, CLEAN[5]), (None, generate_text("no id"))]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ],
        labels=[
            (doc_id, 1, int(doc_id in TOXIC))
            for doc_id in (*range(150), *range(300, 345))
        ],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs_df = with_conflicting_columns(read_corpus(spark, folder, "documents"))
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    stage_ids = [
        [row.doc_id for row in df.select("doc_id").collect()] for df in results
    ]

    dropped_ids = [
        set(before) - set(after) for before, after in zip(stage_ids, stage_ids[1:])
    ]
    assert dropped_ids == [
        TOXIC.keys(),
        DUPLICATES.keys(),
        CONTAMINATED.keys(),
        set(),
        set(),
    ]
    assert [doc_ids.count(5) for doc_ids in stage_ids] == [2, 2, 1, 1, 1, 1]
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    redacted_text = f"{generate_text(600)} password=[REDACTED]"
    assert collect_sorted_rows(results[-2].exceptAll(docs_df)) == [
        (
            600,
            redacted_text,
            None,
            "web",
            len(redacted_text),
            *["kept"] * len(CONFLICTING_COLUMNS),
        )
    ]


def test_run_packs_exactly_the_retained_documents(spark, folder, tmp_path):
    plan_df = corpus_pipeline.run(spark, folder, output=str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
    token_totals = (
        plan_df.groupBy("doc_id", "doc_tokens").agg(F.sum("n_tokens")).collect()
    )
    assert {row.doc_id for row in token_totals} == {*CLEAN, *SECRETS, None}
    assert all(
        packed_tokens == doc_tokens for _, doc_tokens, packed_tokens in token_totals
    )


def test_near_duplicate_removal_does_not_broadcast_per_document_data(
    spark, tmp_path, event_log
):
    data_dir = write_corpus(
        tmp_path, documents=[(n, generate_text(n % 300)) for n in range(400)]
    )
    docs_df = read_corpus(spark, data_dir, "documents")
    with event_log:
        actual = collect_sorted_rows(
            corpus_pipeline.remove_near_duplicates(spark, docs_df, data_dir)
        )
    assert actual == collect_sorted_rows(docs_df.filter("doc_id < 300"))
    assert event_log.largest_broadcast < 300


def test_decontamination_depends_on_retrieval_scores(spark, tmp_path, monkeypatch):
    rows = [(1, CLEAN[1]), *CONTAMINATED.items()]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    assert (
        collect_sorted_rows(
            corpus_pipeline.remove_benchmark_leaks(spark, docs_df, data_dir)
        )
        == rows[:1]
    )

    def build_downweighted_index(terms, entries, weights):
        return BlockMaxIndex(terms, entries, weights / 1000)

    monkeypatch.setattr(decontamination, "BlockMaxIndex", build_downweighted_index)
    assert (
        collect_sorted_rows(
            corpus_pipeline.remove_benchmark_leaks(spark, docs_df, data_dir)
        )
        == rows
    )


def test_handles_empty_corpus(spark, tmp_path):
    with pytest.warns(UserWarning, match="scores 0"):
        assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_cli_parses_job_and_options():
    args = build_corpus_parser().parse_args(
        "packed_sequences in --lengths 128 256".split()
    )
    assert (args.job.__name__, args.lengths) == ("packed_sequences", [128, 256])
