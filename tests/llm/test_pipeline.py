"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from stargauge.llm.tables import SCHEMAS
from stargauge.runtime import scratch
from tests.interruptions import patch_with_executor_loss
from tests.llm.rows import generate_text, table

CLEAN_DOCS = {seed: generate_text(seed, 80) for seed in range(100)} | {
    100: generate_text(100, 4000),
    101: None,
}
# "grumpo" is a made-up insult.
TOXIC_DOCS = {
    seed: f"{generate_text(seed, 60)} grumpo grumpo" for seed in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[100].upper() + " extra", 302: ""}
REPEATED_PASSAGE_DOCS = {400: f"{generate_text(400, 90)}\n{CLEAN_DOCS[2]}\nThe end."}
QUESTION = generate_text(999, 15)
CONTAMINATED_DOCS = {500: f"{generate_text(500, 70)} {QUESTION}"}


def write_data_folder(spark, folder, texts):
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ],
        "labels": [
            (doc_id, 1, int(doc_id in TOXIC_DOCS))
            for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS][::2]
        ],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
        (None, "no id"),
    ]
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_filters_only_its_target_cases_despite_executor_loss(
    spark, folder, tokenizer
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    trimmed_docs = {400: f"{generate_text(400, 90)}\nThe end."}
    expected_by_stage = [
        CLEAN_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
        | {None: "no id"},
        CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        with patch_with_executor_loss(spark, scratch, "scratch_folder"):
            docs_df = scratch.materialize_table(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes, name
        assert dict(docs_df.select("doc_id", "text").collect()) == expected, name

    token_ids_by_doc = {}
    for chunk in pack_stage(spark, docs_df, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1]) or None
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected_by_stage[-1]


def test_handles_empty_corpus_and_reuses_completed_stages(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(spark, tmp_path / "data", [])
    output_dir = tmp_path / "output"
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 0
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert "sequence_id" in corpus_pipeline.run(spark, data_dir, output_dir).columns
