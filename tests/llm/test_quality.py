"""Test boosted trees on known functions and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pytest

from murmurlake.llm.boosting import BoostingParams, fit_boosted_trees
from murmurlake.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    quality_scores,
    extract_text_features,
)
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    collect_sorted_tuples,
    write_corpus,
)
from tests.support import dataset_path


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 3] > -0.3)).astype(float)
    model = fit_boosted_trees(features[:3000], labels[:3000])
    assert ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def traverse_tree(row, tree, node=0):
        if node >= 15:
            return model.leaves[tree, node - 15]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + goes_right)

    margins = [
        model.prior + sum(traverse_tree(row, tree) for tree in range(60))
        for row in features[:20]
    ]
    assert model.predict(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([0, 1], 0.5), ([1] * 50, 1)]
)
def test_trees_predict_base_rate_when_no_split_exists(labels, expected):
    model = fit_boosted_trees(np.ones((len(labels), 2)), np.array(labels, float))
    assert model.predict(np.zeros((1, 2))) == pytest.approx([expected], abs=0.01)


def test_features_are_extracted_from_full_text():
    features = extract_text_features(b"Fine words.\n" * 50_000 + b"spam " * 100_000)
    assert features["commonest_word"] == 0.5
    assert features["doubled_words"] == pytest.approx(0.5, abs=1e-4)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    documents = read_stored_rows(dataset_path("sf0.01"), "documents", "doc_id", "text")
    labels = dict(
        read_stored_rows(dataset_path("sf0.01"), "labels", "doc_id", "quality")
    )
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    scores = quality_scores(spark, dataset_path("sf0.01")).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    test_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) >= 0.97

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    rescored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=documents[::-1], labels=flipped_labels)
    )
    assert sorted(rescored_df.collect()) == sorted(scores)


def test_caps_training_sample_and_handles_edge_case_labels_and_documents(spark):
    # The low-quality documents are synthetic.
    rows = [
        (n, generate_text(n, 50) + "." if n % 2 else "BUY!!! " * (40 + n))
        for n in range(100)
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (1, 1),
        (1, 0),
        (2, 1),
        (3, None),
        (None, 1),
    ]
    labels += [(n, 1) for n in range(2000, 3000)] + [(901, 7)]
    documents_df = table(spark, rows + make_edge_case_documents())
    assert (
        fit_quality_classifier(
            documents_df, table(spark, labels, "labels")
        ).training_rows
        == 99
    )

    classifier = fit_quality_classifier(
        documents_df, table(spark, labels, "labels"), 60, BoostingParams(20)
    )
    assert classifier.training_rows == 60
    scores = dict(
        collect_sorted_tuples(
            documents_df, "text", classifier.score(documents_df["text"])
        )
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = classifier.keep_good(documents_df)
    assert filtered_df.columns == documents_df.columns
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            filtered_df.filter("doc_id BETWEEN 0 AND 99"), "doc_id"
        )
    }
    assert retained_ids == set(range(1, 100, 2))


def test_keeps_all_documents_when_labels_are_empty(spark):
    documents_df = table(spark, make_edge_case_documents())
    classifier = fit_quality_classifier(documents_df, table(spark, [], "labels"))
    assert set(
        collect_sorted_tuples(documents_df, classifier.score(documents_df["text"]))
    ) == {(0.5,)}
    assert classifier.keep_good(documents_df).count() == len(make_edge_case_documents())


@pytest.mark.parametrize("labelled", [40, 0])
def test_saved_classifier_round_trips_and_rejects_overwrite(
    spark, tmp_path, monkeypatch, labelled
):
    documents_df = table(
        spark, [(n, generate_text(n, 50, 3 + n % 2 * 100)) for n in range(40)]
    )
    labels_df = table(spark, [(n, n % 2) for n in range(labelled)], "labels")
    fitted = fit_quality_classifier(documents_df, labels_df)
    fitted.save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    scores_df = documents_df.select(
        *(model.score(documents_df["text"]) for model in (fitted, loaded))
    )
    assert loaded.training_rows == labelled and all(
        a == b for a, b in scores_df.collect()
    )

    with pytest.raises(FileExistsError):
        fitted.save(spark, str(tmp_path))
    monkeypatch.setattr("murmurlake.llm.quality.FEATURES", ("log_bytes",))
    with pytest.raises(ValueError, match="other features"):
        QualityClassifier.load(spark, str(tmp_path))
