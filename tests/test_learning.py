"""Tests for learned lexicons and models: reference results, held-out accuracy, synthetic topics."""

import math
import random
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F

from murmurlake.learning.language import language_fill_model
from murmurlake.learning.lexicon import propagate_polarity
from murmurlake.learning.themes import (
    discover_topics,
    discussion_topics,
    build_bags_of_words,
)
from murmurlake.operators import lookup
from murmurlake.operators.vocabulary import Vocabulary
from tests.odd_tables import make_edge_case_tables
from tests.support import at, dataset_path, frame, post, values, words, write_tables

SUNDAY = at(days=6)


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 0])
def test_polarity_propagation_matches_python_reference(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    tables = make_edge_case_tables()
    bags = [
        set(words(row["text"])) for row in tables["tech_events"] if words(row["text"])
    ]
    seeds = {"good": 1.0, "好": 1.0, "bad": 0.0}
    positivity = {term: seeds.get(term, 0.5) for bag in bags for term in bag}
    for _ in range(5):
        post_scores = [mean(positivity[term] for term in bag) for bag in bags]
        for term in positivity.keys() - seeds.keys():
            positivity[term] = mean(
                score for score, bag in zip(post_scores, bags) if term in bag
            )

    posts = frame(spark, tables["tech_events"])
    lexicon = frame(spark, tables["sentiment_lexicon"], "sentiment_lexicon")
    assert values(propagate_polarity(posts, lexicon)) == [
        (term, sum(term in bag for bag in bags), term in seeds, pytest.approx(score))
        for term, score in sorted(positivity.items())
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_language_detection_accuracy_on_held_out_posts(spark, scale):
    held_out = (
        language_fill_model(spark, dataset_path(scale))
        .filter("role = 'held_out'")
        .collect()
    )
    assert mean(row.predicted_language == row.language for row in held_out) >= 0.85


def test_discovers_synthetic_topics_across_languages(spark):
    rng = random.Random(0)
    topic_words = {
        "positive": "release feature launch demo preview upgrade".split(),
        "negative": "outage incident downtime crash pager rollback".split(),
    }
    stopwords = {
        "en": "the and is of to in it".split(),
        "de": "der und ist von zu im es".split(),
    }
    rows = []
    for offset in range(1200):
        label = rng.choice(list(topic_words))
        language = rng.choice(list(stopwords))
        tokens = [
            "aws",
            *rng.sample(topic_words[label], 3),
            *rng.sample(stopwords[language], 4),
        ]
        rows.append(post(offset, " ".join(tokens), sentiment=label, language=language))
    rows += [
        post(0, "", language=None),
        post(0, "😀 https://example.org", sentiment=None),
    ]

    posts = frame(spark, rows)
    topics = discover_topics(posts, Vocabulary.standard(), themes=2)
    assert sum(values(topics, "post_count")) == len(rows)
    assert values(topics.filter("topic = -1"), "post_count") == [2]
    actual = (
        topics.filter("topic >= 0")
        .select(F.slice("top_words", 1, 6), "net_sentiment")
        .collect()
    )
    assert {
        frozenset(top_words): net_sentiment for top_words, net_sentiment in actual
    } == {
        frozenset(topic_words["positive"]): 1.0,
        frozenset(topic_words["negative"]): -1.0,
    }
    assert values(
        discover_topics(posts.repartition(3), Vocabulary.standard(), 2)
    ) == values(topics)


def test_discovers_rare_term_topic_in_large_multilingual_vocabulary(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic terms: 21,000 that each occur in four posts, and 40 that each occur in only three.
    terms = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    rows = []
    for language_index in range(42):
        language_terms = terms[500 * language_index : 500 * (language_index + 1)]
        for _ in range(4):
            rng.shuffle(language_terms)
            texts = (" ".join(language_terms[start::25]) for start in range(25))
            rows += [post(0, text, language=terms[language_index]) for text in texts]
    rare_terms = terms[-40:]
    for excluded_group in range(4):
        text = " ".join(
            term for i, term in enumerate(rare_terms) if i % 4 != excluded_group
        )
        rows.append(post(0, text, language=terms[41], sentiment="negative"))

    topics = discussion_topics(
        spark, write_tables(tmp_path, sentiment_events=rows)
    ).collect()
    assert sum(row.post_count for row in topics if row.topic >= 0) == len(rows)
    assert [row.negative for row in topics if row.negative] == [4]


def test_language_tags_drop_region_without_truncating_language_code(spark):
    posts = frame(
        spark, [post(0, language=tag) for tag in ("fi", "fil", "FIL-PH", "pt_BR", None)]
    )
    assert values(build_bags_of_words(posts), "language") == ["", "fi", "fil", "pt"]
