"""End-to-end tests that each pipeline stage's filtering is reflected in the packed output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text, words
from tests.support import create_df

FOOTER = "\nThis footer is in many documents."
CLEAN_DOCS = [(doc_id, generate_text(doc_id) + FOOTER) for doc_id in range(100, 160)]

# Synthetic test data: low-quality text, a near-duplicate with different line breaks, and a benchmark leak.
BAD_DOCS_BY_STAGE = {
    "quality": [
        (doc_id, "!!! ".join(words(doc_id, 60)).upper()) for doc_id in range(200, 205)
    ],
    "near_dedup": [(300, generate_text(100).replace("\n", " ") + " More.")],
    "decontamination": [
        (400, f"{generate_text(400)} {generate_text('exam', 20)} {generate_text(401)}")
    ],
}


def data_dir(spark, directory, rows):
    corpus_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus_df.write.parquet(f"{directory}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id BIGINT, text STRING", [(1, generate_text("exam", 20))]
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture
def inputs(monkeypatch):
    """Record each stage's input schema and rows in execution order."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, docs_df, sf_dir):
            stage_inputs[name] = docs_df.dtypes, docs_df.collect()
            return stage(spark, docs_df, sf_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path, inputs):
    rows = (
        EDGE_CASE_ROWS
        + CLEAN_DOCS
        + [row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs]
    )
    pieces = corpus_pipeline.run(spark, data_dir(spark, tmp_path, rows)).collect()

    remaining_ids = {doc_id for doc_id, _ in rows if doc_id in range(100, 500)}
    for stage_name, (dtypes, input_rows) in inputs.items():
        assert dtypes == inputs["quality"][0]
        assert {
            row.doc_id for row in input_rows if row.doc_id in range(100, 500)
        } == remaining_ids
        remaining_ids -= {doc_id for doc_id, _ in BAD_DOCS_BY_STAGE.get(stage_name, [])}

    _, packing_input = inputs["packing"]
    assert [row.doc_id for row in packing_input if FOOTER in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in packing_input)
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in packing_input}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_dir(spark, tmp_path, [])).isEmpty()
