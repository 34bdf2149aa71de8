"""End-to-end tests for the corpus CLI commands."""

import pytest

from reeltally.llm.cli import main
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows, create_df


@pytest.fixture
def corpus(spark, tmp_path):
    df = create_df(spark, DOCUMENTS_SCHEMA, [(1, "abba baba"), (2, None)])
    df.coalesce(1).write.parquet(f"{tmp_path}/documents")
    return f"{tmp_path}/documents"


def test_reads_second_input_and_refuses_to_overwrite_output(
    spark, corpus, tmp_path, capsys
):
    examples_path = f"{tmp_path}/examples"
    output_path = f"{tmp_path}/languages"
    rows = [(1, "ab ba", "first"), (2, "xy yx", "second")]
    create_df(spark, f"{DOCUMENTS_SCHEMA}, lang STRING", rows).write.parquet(
        examples_path
    )
    assert main(["languages", corpus, examples_path, output_path]) == 0
    assert main(["secrets", corpus, output_path]) == 1
    assert "already exists" in capsys.readouterr().err
    assert_same_rows(
        spark.read.parquet(output_path).drop("score"), [(1, "first"), (2, "und")]
    )


def test_pack_writes_sequences_or_reports_missing_tokenizer(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    assert main(["pack", corpus, f"{tmp_path}/packed"]) == 0
    assert [
        len(row.offsets) for row in spark.read.parquet(f"{tmp_path}/packed").collect()
    ] == [2]
    monkeypatch.delenv("TOKENIZER_DIR")
    assert main(["pack", corpus, f"{tmp_path}/again"]) == 1
    assert "TOKENIZER_DIR" in capsys.readouterr().err
