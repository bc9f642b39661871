"""Tests for analytics queries on small datasets with known results."""

import pytest

from murmurlake.insights.edits import compute_edit_impact
from murmurlake.insights.technologies import detect_surges
from murmurlake.insights.threads import aggregate_reply_sentiment
from murmurlake.operators.firehose import POST_TYPE
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.scoring.agreement import compare_scorers
from murmurlake.scoring.lexicon import build_lexicon_scorer
from tests.support import at, frame, messages, payload, post, values

STANDARD_VOCABULARY = Vocabulary.standard()


@pytest.fixture(scope="module")
def score(spark):
    terms = [
        {"term": "good", "polarity": "positive"},
        {"term": "bad", "polarity": "negative"},
    ]
    return build_lexicon_scorer(frame(spark, terms, "sentiment_lexicon"))


def test_detects_multi_author_surge_and_ignores_single_author_and_global_spikes(spark):
    def make_posts(hour, text, authors, **columns):
        arrival = at(hours=hour)
        return [
            post(
                0,
                text,
                author_id=f"{text} {author}",
                kafka_timestamp=arrival,
                **columns,
            )
            for author in authors
        ]

    rows = []
    for hour in range(48):
        authors = range(40 if hour == 30 else 4)
        rows += [
            row
            for text in ("aws", "java", "grok", "llm")
            for row in make_posts(hour, text, authors)
        ]
    rows += make_posts(5, "java", ["bot"] * 200)
    for hour in (10, 11):
        rows += make_posts(hour, "aws", range(4, 40), sentiment="negative")
    surges = detect_surges(frame(spark, rows), STANDARD_VOCABULARY).drop("times_usual")
    assert values(surges) == [("aws", at(hours=10), at(hours=12), 80, -0.9)]


def test_edits_reclassify_posts_and_deletes_remove_them(spark, score):
    payloads = [
        payload(key, "good aws")
        for key in ("kept", "kept", "reworded", "moved", "gone")
    ]
    payloads += [
        payload("reworded", "aws is good", operation="update", time_us=2),
        payload("moved", "bad java", operation="update", time_us=2),
        payload("gone", operation="delete", time_us=2),
        payload("never created", "good aws", operation="update"),
    ]
    changes = frame(spark, messages(payloads), "firehose_messages")
    assert values(compute_edit_impact(changes, STANDARD_VOCABULARY, score)) == [
        ("aws", "positive", 4, 1, 1, 0, 2),
        ("java", "negative", 0, 0, 0, 1, 1),
    ]


def test_replies_are_attributed_to_thread_technology(spark, score):
    def make_reply(key, text, parent):
        return payload(
            key, text, reply={"parent": {"uri": f"at://a/{POST_TYPE}/{parent}"}}
        )

    payloads = [
        payload("root", "good aws"),
        make_reply("1", "bad", "root"),
        make_reply("2", "java", "1"),
    ]
    payloads += [payload("other", "weather"), make_reply("3", "good aws", "other")]
    threads = frame(spark, messages(payloads), "firehose_messages")
    assert values(aggregate_reply_sentiment(threads, STANDARD_VOCABULARY, score)) == [
        ("aws", 1, 2, 1, 0, 1, 1, -0.5)
    ]


def test_kappa_corrects_for_chance_agreement(spark, score):
    texts_by_language = {"en": ["good", "bad"], "de": ["good", "good"], "fr": ["good"]}
    rows = [
        post(0, text, language=language, sentiment=label)
        for language, texts in texts_by_language.items()
        for text, label in zip(texts, ["positive", "negative"])
    ]
    actual = compare_scorers(frame(spark, rows), {"words": score})
    assert values(actual, "language", "agreement", "kappa") == [
        ("de", 0.5, 0.0),
        ("en", 1.0, 1.0),
        ("fr", 1.0, None),
    ]
