"""Test near deduplication and connected components against a brute-force Python reference."""

import random
from itertools import combinations

import pytest

from murmurlake.llm import corpus, near_dedup
from murmurlake.llm.components import connected_components
from murmurlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from murmurlake.sources.storage import save
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    split_lowercase_words,
    generate_text,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)
from tests.support import dataset_path

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(documents, shingle_size):
    def hash_shingles(text):
        words = split_lowercase_words(text)
        return set(
            map(
                hash,
                zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
            )
        )

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    shingles = {doc_id: hash_shingles(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    component_ids = find_component_ids(shingles, edges)
    return sort_rows(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def edited(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts():
    """Generate near-threshold pairs, a long chain, boilerplate, and subsets at the size boundary."""
    rng = random.Random(0)
    texts = [None, "", "One two", "one\tTWO", "one two three", "É", "é"]
    for seed, length in enumerate([30, 100, 130, 160, 400, 3000] * 4):
        original = generate_text(seed, length)
        texts += [
            original,
            *(edited(original, max(length // n, 1), rng) for n in (30, 36, 42)),
        ]
    texts.append(generate_text(100, 200))
    for _ in range(40):
        texts.append(edited(texts[-1], 4, rng))
    texts += [
        f"{generate_text(101, 150)} {generate_text(200 + n, rng.randrange(5, 60))}"
        for n in range(80)
    ]
    for seed, size in ((102, 100), (103, 1000)):
        texts += [generate_text(seed, size + 3), generate_text(seed, size * 4 // 5 + 3)]
        texts += [
            generate_text(seed + 10, size + 4),
            generate_text(seed + 10, size * 4 // 5 + 3),
        ]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_groups_match_brute_force(spark):
    data_dir = dataset_path("sf0.01")
    expected = brute_force_near_dedup(
        read_stored_rows(data_dir, "documents", "doc_id", "text"), 4
    )
    assert (
        collect_sorted_tuples(near_duplicate_groups(spark, data_dir), *COLUMNS)
        == expected
    )


def test_matches_brute_force_with_repeated_pivots_sliced_lists_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SLICE_MEMBERS", 7)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_MEMBER", 0)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    documents = list(enumerate(make_edge_case_texts()))
    groups_df = find_near_duplicates(
        table(spark, documents), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_near_dedup(
        documents, 4
    )


def test_large_group_needs_linear_number_of_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(*args):
        comparison_counts.append(args[-1].count())
        return original_confirm(*args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = random.Random(0)
    original = generate_text(0, 300)
    texts = [edited(original, 5, rng) for _ in range(600)] + [original] * 600
    groups_df = find_near_duplicates(table(spark, enumerate(texts)))
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count(), "*") == [
        (0, 1200)
    ]
    assert sum(comparison_counts) < 3 * 600


def test_keeps_one_row_per_edge_case_group_and_preserves_columns(spark):
    duplicates = [
        (950, generate_text(904, 59_000)),
        (None, generate_text(906, 30)),
        (951, generate_text(905, 30).upper()),
    ]
    documents_df = table(spark, make_edge_case_documents() + duplicates)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = sort_rows({(*row, "mine") for row in make_edge_case_documents()})
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == expected


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((499, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    component_ids = find_component_ids(range(800), edges)
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = sort_rows(
        (node, root) for node, root in component_ids.items() if root < node
    )
    assert collect_sorted_tuples(result.frame, "node", "component") == expected


@pytest.mark.parametrize(
    "options", [{"min_percent": 0}, {"min_percent": 10}, {"shingle_words": 0}]
)
def test_rejects_config_that_would_miss_duplicates(options):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(**options)


def test_cleans_up_intermediate_scratch_data(spark, monkeypatch):
    saved_datasets = []

    def save_spy(df, **metrics):
        saved_datasets.append(save(df, **metrics))
        return saved_datasets[-1]

    monkeypatch.setattr(corpus, "save", save_spy)
    rows = [
        (n, f"{generate_text(0, 200)} {generate_text(n, 8 * n)}") for n in range(1, 6)
    ]
    groups_df = find_near_duplicates(table(spark, rows))
    assert [
        dataset.frame.columns for dataset in saved_datasets if dataset.folder.exists()
    ] == [groups_df.columns]
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_near_dedup(rows, 5)
