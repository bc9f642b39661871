"""Test deduplication of line windows against a brute-force Python reference."""

import random

import pytest

from murmurlake.llm import corpus
from murmurlake.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    table,
    collect_sorted_tuples,
)


def brute_force_line_dedup(documents, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(documents):
        lines = text.split("\n") if text else []
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices) - window_size + 1):
            window_indices = nonblank_indices[start : start + window_size]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_indices))
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    ("width", "broadcast_rows"), [(3, corpus.MAX_BROADCAST_ROWS), (2, 0)]
)
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, width, broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "é", " a", "b\r", "", "\t"]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)
    ]
    documents.append((150, "\n".join(str(rng.randrange(45)) for _ in range(100_000))))
    deduped_df = remove_repeated_lines(table(spark, documents), width)
    actual = collect_sorted_tuples(deduped_df, "doc_id", "text", "n_lines", "n_removed")
    assert actual == brute_force_line_dedup(documents, width)


def test_merges_overlapping_windows_into_spans_and_orders_null_ids_last(spark):
    documents = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
    ]
    deduped_df = remove_repeated_lines(table(spark, documents))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_spans") == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [(1, 5), (7, 9)]),
        (None, "", [(0, 2)]),
    ]


def test_preserves_edge_case_rows_duplicate_rows_and_input_columns(spark):
    rows = make_edge_case_documents() + [(7, "one\ntwo\nthree")] * 2
    documents_df = table(spark, rows).withColumnRenamed("n_chars", "n_lines")
    deduped_df = remove_repeated_lines(documents_df)
    assert sorted(deduped_df.columns) == sorted(
        [*documents_df.columns, "n_removed", "removed_spans"]
    )
    expected = sort_rows((*row, 0, "mine") for row in rows)
    assert (
        collect_sorted_tuples(deduped_df, "doc_id", "text", "n_removed", "spans")
        == expected
    )
