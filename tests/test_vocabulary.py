"""Tests for keyword matching and the underlying text functions."""

import pytest

from murmurlake.functions.text import MAX_INLINED_KEYWORDS, hashtags, is_blank, tokens
from murmurlake.operators import vocabulary
from murmurlake.operators.vocabulary import (
    Keyword,
    Vocabulary,
    read_vocabulary,
    with_whole_words,
)
from tests.odd_tables import KEYWORDS, WORDS
from tests.support import dataset_path, collect_by_offset, texts, words

STANDARD_VOCABULARY = Vocabulary.standard()


def test_standard_vocabulary_matches_sample_dataset(spark):
    stored_vocabulary = read_vocabulary(spark, dataset_path("sf0.001"))
    assert [entry[:2] for entry in STANDARD_VOCABULARY.entries] == [
        entry[:2] for entry in stored_vocabulary.entries
    ]
    assert STANDARD_VOCABULARY.technologies == stored_vocabulary.technologies


def test_missing_keyword_table_falls_back_to_standard_vocabulary(spark, tmp_path):
    assert read_vocabulary(spark, str(tmp_path)).entries == STANDARD_VOCABULARY.entries


def test_from_table_rejects_oversized_keyword_table(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_KEYWORDS", 5)
    with pytest.raises(ValueError, match="at most 5"):
        Vocabulary.from_table(STANDARD_VOCABULARY.to_frame(spark))


def test_admit_filters_posts_by_keyword_substring(spark):
    matching_texts = ["new LAWS", "Sparkle", "an LLM"]
    non_matching_texts = [None, "", "   ", "Chat GPT", "delta  lake", "spärk"]
    assert (
        collect_by_offset(
            STANDARD_VOCABULARY.admit(
                texts(spark, matching_texts + non_matching_texts)
            ),
            "text",
        )
        == matching_texts
    )


def test_technology_is_selected_by_precedence_not_text_position(spark):
    expected = {
        "Kafka and PySpark": "spark",
        "JavaScript": "java",
        "an LLM": None,
        None: None,
    }
    tagged_df = STANDARD_VOCABULARY.with_technology(texts(spark, expected))
    assert collect_by_offset(tagged_df, "technology") == list(expected.values())


@pytest.mark.parametrize("padding", [0, MAX_INLINED_KEYWORDS])
def test_small_and_large_vocabularies_match_like_substring_search(spark, padding):
    padding_keywords = [
        Keyword(f"unused {index}", "none", 99) for index in range(padding)
    ]
    edge_case_vocabulary = Vocabulary(
        [*(Keyword(*entry) for entry in KEYWORDS), *padding_keywords]
    )
    input_texts = [*WORDS, " ".join(WORDS)]
    posts_df = edge_case_vocabulary.with_technology(
        edge_case_vocabulary.with_keywords(texts(spark, input_texts))
    )

    def find_substring_matches(keywords):
        return [
            [keyword for keyword in keywords if keyword.lower() in text.lower()]
            for text in input_texts
        ]

    assert collect_by_offset(posts_df, "keywords") == find_substring_matches(
        edge_case_vocabulary.keywords
    )
    assert collect_by_offset(posts_df, "technology") == [
        [*matches, None][0]
        for matches in find_substring_matches(edge_case_vocabulary.technologies)
    ]


@pytest.mark.parametrize("padding", [0, MAX_INLINED_KEYWORDS])
def test_whole_word_match_requires_no_adjacent_letter_or_digit(spark, padding):
    whole_word_texts = ["aws", "#AWS", "_aws_", "laws, aws", "😀aws😀", "a aws"]
    substring_texts = ["laws", "aws3", "aws٣", "éaws", "𝒜aws", "aws𝒜", "awsaws"]
    result_df = with_whole_words(
        texts(spark, whole_word_texts + substring_texts), ["aws", *["unused"] * padding]
    )
    assert collect_by_offset(result_df, "whole_words") == [["aws"]] * len(
        whole_word_texts
    ) + [[]] * len(substring_texts)


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    posts_df = texts(spark, [None, "", "  ", "\t", "\n", " "])
    assert collect_by_offset(posts_df, is_blank("text")) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_tokens_are_runs_of_letters(spark):
    input_texts = [*WORDS, "", "ΟΔΟΣ İki 1st"]
    assert collect_by_offset(texts(spark, input_texts), tokens("text")) == [
        words(text) for text in input_texts
    ]
    assert collect_by_offset(texts(spark, [None]), tokens("text")) == [[]]


def test_hashtags_are_extracted_after_any_hash_sign(spark):
    posts_df = texts(spark, ["#Big_Data2! a#Été ##x # #😀"])
    assert collect_by_offset(posts_df, hashtags("text")) == [["big_data2", "été", "x"]]
