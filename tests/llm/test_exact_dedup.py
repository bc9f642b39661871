"""Test the digest index: duplicate resolution, incremental loads and the join plan."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from murmurlake.llm.exact_dedup import DigestIndex, exact_copies, compute_text_digests
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    get_executed_plan,
    run_corpus_sql,
    table,
    collect_sorted_tuples,
    write_corpus,
)
from tests.support import assert_tables_equal


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, tmp_path):
    texts = [
        "ab",
        "a b",
        "a\tb",
        "AB",
        "a b",
        None,
        "",
        " ",
        "😀",
        "😀" + " " * 500,
        "😀\n",
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    duplicates_df = exact_copies(spark, data_dir)
    keep_id_by_doc = dict(collect_sorted_tuples(duplicates_df, "doc_id", "keep_id"))
    assert [keep_id_by_doc[doc_id] for doc_id in range(11)] == [
        1,
        1,
        1,
        3,
        4,
        7,
        7,
        7,
        9,
        9,
        9,
    ]
    assert_tables_equal(duplicates_df, run_corpus_sql("exact_copies", data_dir))


def test_deduplicates_edge_case_texts_and_preserves_columns(spark, tmp_path):
    documents_df = table(spark, make_edge_case_documents())
    deduped_df = DigestIndex(spark, str(tmp_path)).deduplicate(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = {
        (doc_id, text, "mine") for doc_id, text in make_edge_case_documents() if text
    }
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "key") == sort_rows(
        expected
    )


def test_index_persists_across_sessions_and_loads_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "the index")
    with DigestIndex(spark, path, buckets=3) as index:
        index.deduplicate(table(spark, [(5, "old")]))

    session = spark.newSession()
    index = DigestIndex(session, path, buckets=7)
    batch_df = table(session, [(1, "o l d"), (2, "new"), (3, "new"), (None, "new")])
    for _ in range(2):
        assert collect_sorted_tuples(index.deduplicate(batch_df), "doc_id") == [(2,)]
        assert collect_sorted_tuples(index.entries(), "keeper.doc_id") == [(2,), (5,)]
    assert index.buckets == 3


def test_buckets_are_sorted_and_joined_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    digests_df = compute_text_digests(
        spark.range(200).selectExpr("id AS doc_id", "string(id) AS text")
    )
    index.add(digests_df)
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(tmp_path).rglob("part-*")
    ]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)

    join_plan, _, child_plans = get_executed_plan(index.unseen(digests_df)).partition(
        "LeftAnti"
    )
    index_plan = child_plans.rpartition("Range")[2]
    assert "SortMergeJoin" in join_plan
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    documents_df = spark.range(201).selectExpr("id AS doc_id", "string(id) AS text")
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for end in (100, 200):
        index.add(compute_text_digests(documents_df.filter(f"doc_id < {end}")))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), buckets)

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("new/*/part-*")
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert collect_sorted_tuples(
        compacted_index.entries(), "*"
    ) == collect_sorted_tuples(index.entries(), "*")
    assert collect_sorted_tuples(
        compacted_index.unseen(compute_text_digests(documents_df)), "keeper.doc_id"
    ) == [(200,)]
