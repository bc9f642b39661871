"""Test that each corpus pipeline stage removes only the rows it is meant to filter out."""

import corpus_pipeline
from murmurlake.llm.token_records import read_token_records
from tests.llm.support import (
    make_edge_case_documents,
    read_stored_rows,
    table,
    write_corpus,
)
from tests.support import dataset_path


def test_each_stage_removes_its_injected_rows(spark, tmp_path):
    data_dir = dataset_path("sf0.01")
    documents = read_stored_rows(
        data_dir, "documents", "doc_id", "text", "lang", "source"
    )
    quality_labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    (_, question), *_ = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    # Reverse the words of distinct documents to preserve their features but avoid benchmark overlap.
    clean_rows = [
        (doc_id, " ".join(text.split(" ")[::-1]), *rest)
        for doc_id, text, *rest in {row[1][200:230]: row for row in documents}.values()
        if quality_labels.get(doc_id) and len(text) > 4000
    ][:30]
    (_, first_text, *_), (_, second_text, *_), (_, third_text, *_) = (
        clean_rows[0],
        clean_rows[1],
        clean_rows.pop(),
    )
    # Synthetic low-quality, duplicate and contaminated documents.
    injected_by_stage = {
        "quality_classifier": [(5000, "BUY!! NOW!! " * 80), (5001, "spam " * 500)],
        "near_dedup": [(5002, first_text), (5003, second_text + " One more line.")],
        "decontamination": [(5004, f"{third_text}\n{question}")],
    }
    docs_df = table(
        spark, clean_rows + [row for rows in injected_by_stage.values() for row in rows]
    )
    columns = docs_df.columns
    remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        previous_ids = remaining_ids
        remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        assert docs_df.count() == len(remaining_ids)
        assert name == "token_output" or docs_df.columns == columns
        if name == "source_mixing":
            assert set() < remaining_ids < previous_ids
        else:
            assert previous_ids - remaining_ids == {
                doc_id for doc_id, _ in injected_by_stage.get(name, [])
            }


def test_pipeline_writes_output_files_for_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_edge_case_documents())
    output_path = str(tmp_path / "tokens")
    manifest = corpus_pipeline.run(spark, data_dir, output_path).collect()
    assert (
        0
        < len(manifest)
        == read_token_records(spark, output_path).count()
        < len(make_edge_case_documents())
    )


def test_pipeline_returns_no_records_for_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
