"""Tests for the sentiment scorers, checked against plain Python reference calculations."""

import math
import os
import sys
import uuid

import pandas as pd
import pytest

from murmurlake.scoring import lexicon, linear
from murmurlake.scoring.lexicon import build_lexicon_scorer
from murmurlake.scoring.linear import build_linear_scorer
from murmurlake.scoring.samples import score_latest_posts
from murmurlake.scoring.transformer import TransformerModel
from murmurlake.scoring.trials import scorer_settings_trial, transformer_sentiment
from murmurlake.scoring.workers import MAX_TOKENS, ModelScorer
from murmurlake.streaming.sentiment import start_scoring
from tests.fakes import transformers
from tests.odd_tables import WORDS, make_edge_case_tables
from tests.support import (
    add,
    catch_up,
    frame,
    collect_by_offset,
    post,
    texts,
    values,
    words,
    write_tables,
)

TABLES = make_edge_case_tables()
TEXTS = [
    *WORDS,
    None,
    "",
    "good bad",
    "good, good; bad",
    "café " * 5000,
    "x " * 5000 + "bad",
]
LONG_TEXT = "fun " * MAX_TOKENS + "bad " * 3 * MAX_TOKENS


@pytest.mark.parametrize("term_lookup", ["ship", "join"])
def test_linear_scorer_matches_reference_in_both_lookup_modes(spark, term_lookup):
    weights = {row["term"]: row for row in TABLES["model_weights"]}

    def compute_expected_score(text):
        matched_weights = [
            weights[word] for word in words(text or "") if word in weights
        ]
        logits = {
            label: sum(row[f"{label}_weight"] for row in matched_weights)
            for label in ("neutral", "negative", "positive")
        }
        label = max(logits, key=logits.get)
        return label, 1 / sum(
            math.exp(logit - logits[label]) for logit in logits.values()
        )

    scorer = build_linear_scorer(
        frame(spark, TABLES["model_weights"], "model_weights"), term_lookup
    )
    scored = scorer(texts(spark, TEXTS))
    labels, confidences = zip(*map(compute_expected_score, TEXTS))
    assert collect_by_offset(scored, "sentiment") == list(labels)
    assert collect_by_offset(scored, "sentiment_score") == pytest.approx(confidences)


@pytest.mark.parametrize("term_lookup", ["ship", "join"])
def test_lexicon_scores_match_in_both_lookup_modes(spark, term_lookup):
    lexicon_df = frame(spark, TABLES["sentiment_lexicon"], "sentiment_lexicon")
    posts = texts(
        spark, ["GOOD good bad", "both", "both bad", "delta lake 😀 café", None]
    )
    scored = build_lexicon_scorer(lexicon_df, term_lookup)(posts)
    columns = (
        "offset",
        "positive_hits",
        "negative_hits",
        "sentiment",
        "sentiment_score",
    )
    assert values(scored, *columns) == [
        (0, 2, 1, "positive", 2 / 3),
        (1, 1, 1, "neutral", 0.5),
        (2, 1, 2, "negative", 2 / 3),
        (3, 0, 0, "neutral", 0.5),
        (4, 0, 0, "neutral", 0.5),
    ]


@pytest.mark.parametrize("whole_texts", [True, False])
def test_lookup_modes_tokenize_identically(spark, whole_texts):
    # The last letter of the first text is newer than some runtimes' Unicode tables.
    posts = texts(spark, ["good\U0001e4d0", LONG_TEXT])
    weights = frame(spark, TABLES["model_weights"], "model_weights")
    ship_df, join_df = (
        build_linear_scorer(weights, mode, whole_texts)(posts)
        for mode in ("ship", "join")
    )
    assert collect_by_offset(ship_df, "sentiment") == collect_by_offset(
        join_df, "sentiment"
    )
    assert collect_by_offset(ship_df, "sentiment")[1] == (
        "negative" if whole_texts else "neutral"
    )


@pytest.mark.parametrize("scorer", ["linear", "lexicon"])
def test_exceeding_term_limit_requires_join_lookup(lake, monkeypatch, scorer):
    monkeypatch.setattr(linear, "MAX_SHIPPED_TERMS", 1)
    monkeypatch.setattr(lexicon, "MAX_INLINED_TERMS", 1)
    for name in ("model_weights", "sentiment_lexicon"):
        add(lake, name, TABLES[name])
    add(lake, "tech_events", [post(1, "good")])
    with pytest.raises(ValueError, match="term_lookup"):
        start_scoring(lake.with_settings(scorer=scorer))
    catch_up(lake.with_settings(scorer=scorer, term_lookup="join"), start_scoring)
    assert values(lake.table("sentiment_events").read(), "sentiment") == ["positive"]


def test_model_is_loaded_once_per_worker_not_per_task(spark):
    def load_model():
        label = f"{os.getpid()} {uuid.uuid4()}"
        return lambda batch: ([label] * len(batch), [1.0] * len(batch))

    scored = ModelScorer(spark, load_model)(
        spark.range(64, numPartitions=64).selectExpr("'a' AS text")
    )
    load_ids = set(values(scored, "sentiment"))
    assert len(load_ids) == len({load_id.split()[0] for load_id in load_ids}) < 64


def test_latest_posts_are_scored_on_full_text_not_preview(spark):
    scorer = build_linear_scorer(frame(spark, TABLES["model_weights"], "model_weights"))
    scored = score_latest_posts(
        texts(spark, ["older", "😀" * 400 + "good"]), scorer, count=1
    )
    assert values(scored, "text_preview", "sentiment", "sentiment_score") == [
        ("😀" * 300, "positive", 0.5761)
    ]


@pytest.mark.parametrize(
    ("whole_texts", "label"), [(True, "Negative"), (False, "Positive")]
)
def test_transformer_chunks_or_truncates_long_texts(monkeypatch, whole_texts, label):
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    model = TransformerModel("any", whole_texts=whole_texts)
    labels, confidences = model(
        pd.Series(["bad bad fun", LONG_TEXT, "", "bad bad fun"])
    )
    assert list(labels) == ["Negative", label, "Positive", "Negative"]
    assert confidences == pytest.approx([2 / 3, 0.75 if whole_texts else 1, 1, 2 / 3])


def test_settings_select_model_and_propagate_to_workers(spark, tmp_path):
    spark.sparkContext.addPyFile(transformers.__file__)
    posts = [post(0, LONG_TEXT), *(post(n, f"bad bad {n}") for n in range(1, 100))]
    data_dir = write_tables(
        tmp_path, tech_events=posts, model_weights=TABLES["model_weights"]
    )
    assert set(values(transformer_sentiment(spark, data_dir), "model")) == {
        "linear stand-in"
    }

    config = tmp_path / "lake.toml"
    config.write_text(
        f"root = '{data_dir}'\nscorer = 'transformer'\ntransformer_model = 'fake'"
    )
    scored = transformer_sentiment(spark, str(config))
    assert collect_by_offset(scored, "sentiment") == ["positive"] + ["negative"] * 99
    assert set(values(scored, "model")) == {"fake"}

    columns = (
        "batch_size",
        "truncation",
        "changed_labels",
        "model_calls",
        "largest_batch",
    )
    for settings_path in (data_dir, str(config)):
        assert values(scorer_settings_trial(spark, settings_path), *columns) == [
            (16, False, 0, 7, 16),
            (16, True, 1, 7, 16),
            (64, False, 0, 2, 64),
            (64, True, 1, 2, 64),
        ]


def test_missing_transformers_library_raises_with_install_hint(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(RuntimeError, match="Install"):
        TransformerModel("any")
