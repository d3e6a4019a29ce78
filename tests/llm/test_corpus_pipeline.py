"""End-to-end pipeline tests that run each stage on the previous stage's output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    pack_token_ids,
    generate_text,
)
from tests.support import create_df
from vaultwright.session import materialize

QUESTION = generate_text(100, 11)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    boilerplate = "subscribe to our newsletter for more stories like this one"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 96)}\n{boilerplate}"),
        (2, f"{boilerplate} today\n{generate_text(2, 96)}"),
        (3, generate_text(1, 96)),
        (4, generate_text(2, 96).replace("\n", " ")),
        (5, f"{generate_text(5, 96)} {QUESTION}"),
        (6, "again and " * 60),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    schema = docs.schema.simpleString()
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.schema.simpleString() == schema
        removed_df = input_docs.select("doc_id").subtract(docs.select("doc_id"))
        removed_by_stage[name] = {row.doc_id for row in removed_df.collect()}
    assert removed_by_stage == {
        "quality_rules": {6, 9001, 9002, 9003, 9004, 9005, 9006, 9008},
        "line_dedup": {3},
        "near_duplicates": {4},
        "decontamination": {5},
    }
    text = generate_text(2, 96)
    assert tuple(docs.filter("doc_id = 2").select("text", "n_chars").first()) == (
        text,
        len(text),
    )
    (piece,) = (
        corpus_pipeline.packing(spark, docs, folder).filter("doc_id = 2").collect()
    )
    assert piece.ids == pack_token_ids([*reference_token_ids(text), 0])


def test_empty_corpus_produces_no_sequences(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).select("sequence_id", "offset").isEmpty()
