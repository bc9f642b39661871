"""Test that winnowing matches exactly the same words as a brute-force comparison of all windows."""

import random
import re

import pytest

from murmurlake.llm import corpus
from murmurlake.llm.decontamination import (
    benchmark_overlap,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    sort_rows,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
    table,
    collect_sorted_tuples,
    write_corpus,
)
from tests.support import assert_tables_equal


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_overlap(documents, items):
    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for window in zip(*(words[start:] for start in range(min(len(words), 10)))):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    results = []
    for doc_id, text in documents:
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    ("gram_words", "broadcast_rows"), [(5, 10**6), (2, 0), (10, 10**6)]
)
def test_finds_all_shared_windows(spark, monkeypatch, gram_words, broadcast_rows):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(gram_words)
    # A two-word vocabulary produces frequent hash ties and near matches.
    items = [
        (n, generate_text(n, length, 2))
        for n, length in enumerate([7, 9, 10, 11, 25, 40])
    ]
    items += [
        items[0],
        (None, generate_text(7, 12, 2)),
        (8, None),
        (9, "?!"),
        (10, "Greatest"),
    ]
    items.append((11, " ".join(generate_text(904, 60_000).split()[-12:])))
    documents = [
        (n, generate_text(100 + n, rng.randrange(60), 2)) for n in range(200)
    ] + make_edge_case_documents()
    contamination_df = find_contamination(
        table(spark, documents), table(spark, items, "benchmark"), gram_words=gram_words
    )
    expected = brute_force_overlap(documents, items)
    assert (
        collect_sorted_tuples(
            contamination_df, "doc_id", "n_words", "n_hit", "item_ids"
        )
        == expected
    )
    assert 50 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < 200


def test_short_items_match_in_full_but_not_by_prefix(spark):
    items = [(length, generate_text(length, length)) for length in range(1, 12)]
    documents = [(n, f"before {text} after") for n, text in items]
    documents += [(-n, " ".join([*text.split()[:-1], "other"])) for n, text in items]
    contamination_df = find_contamination(
        table(spark, documents), table(spark, items, "benchmark")
    )
    expected = brute_force_overlap(documents, items)
    assert (
        collect_sorted_tuples(
            contamination_df, "doc_id", "n_words", "n_hit", "item_ids"
        )
        == expected
    )
    assert {doc_id for doc_id, _, n_hit, _ in expected if n_hit} == {-11, *range(1, 12)}


def test_ignores_ascii_case_and_punctuation_and_sorts_item_ids_as_strings(
    spark, tmp_path
):
    question = "one two three four five six seven eight nine één"
    documents = [
        (1, "Intro: ONE, two-three_four\nfive (six) seven... eight  nine één!"),
        (2, question.replace("één", "ÉÉN")),
        (3, question.partition(" ")[2]),
        (4, None),
    ]
    items = [(9, question), (10, question)]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=items)
    overlap_df = benchmark_overlap(spark, data_dir)
    assert collect_sorted_tuples(
        overlap_df.filter("contaminated"), "doc_id", "n_hit", "n_items"
    ) == [(1, 10, 2)]
    assert_tables_equal(overlap_df, run_corpus_sql("benchmark_overlap", data_dir))


@pytest.mark.parametrize("items", [[], [(1, generate_text(905, 30))]])
def test_keeps_clean_documents_and_preserves_columns(spark, items):
    documents_df = table(spark, make_edge_case_documents())
    clean_df = decontaminate(documents_df, table(spark, items, "benchmark"))
    benchmark_texts = {text for _, text in items}
    assert clean_df.columns == documents_df.columns
    expected = sort_rows(
        row for row in make_edge_case_documents() if row[1] not in benchmark_texts
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == expected
