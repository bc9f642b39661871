"""Audit keyword match quality, since keywords also match as substrings of other words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.operators.vocabulary import (
    Vocabulary,
    read_vocabulary,
    with_whole_words,
)
from murmurlake.sources.inputs import read_table


def audit_keyword_matches(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the rows each keyword matches: in total, as a whole word, and as the only match."""
    matches = with_whole_words(posts, vocabulary.keywords).select(
        F.explode("found").alias("keyword"),
        "whole_words",
        F.size("found").alias("matches"),
    )
    counts = matches.groupBy("keyword").agg(
        F.count("*").alias("matched_rows"),
        F.expr("count_if(array_contains(whole_words, keyword)) AS whole_word_rows"),
        F.expr("count_if(matches = 1) AS sole_match_rows"),
    )
    keywords = vocabulary.to_frame(posts.sparkSession).select("keyword")
    share = F.expr("try_divide(matched_rows - whole_word_rows, matched_rows)")
    return (
        keywords.join(counts, "keyword", "left")
        .fillna(0)
        .withColumn("inside_word_share", share)
    )


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's matches in Bronze and the share that are substring-only."""
    posts = read_table(spark, data_dir, "bronze_events")
    return audit_keyword_matches(posts, read_vocabulary(spark, data_dir))
