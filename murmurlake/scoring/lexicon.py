"""Lightweight lexicon scorer that counts positive and negative words entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.text import sql_string
from murmurlake.schemas import KAFKA_POSITION_COLUMNS
from murmurlake.scoring.terms import (
    tokenize_for_scoring,
    collect_terms_for_broadcast,
    add_term_sums,
)
from murmurlake.scoring.workers import Scorer
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

# Maximum lexicon size that can be inlined into the query plan as two hash sets.
MAX_INLINED_TERMS = 20_000

_HIT_COLUMNS = ("positive_hits", "negative_hits")


def get_term_polarities(lexicon: DataFrame) -> DataFrame:
    """Return one row per lowercased term, with 0/1 flags for positive and negative polarity."""
    polar_terms = lexicon.filter(F.col("polarity").isin("positive", "negative"))
    return polar_terms.groupBy(F.lower("term").alias("term")).agg(
        F.expr("max(int(polarity = 'positive')) AS positive_hits"),
        F.expr("max(int(polarity = 'negative')) AS negative_hits"),
    )


def build_lexicon_scorer(
    lexicon: DataFrame, term_lookup: str = "ship", whole_texts: bool = True
) -> Scorer:
    """Build a lexicon scorer that also adds `positive_hits` and `negative_hits`.

    The larger count sets the label, and its share of all hits is the score. Ties are neutral (0.5).
    The "join" lookup supports a lexicon of any size, but only batch DataFrames.
    """
    terms = get_term_polarities(lexicon)
    if term_lookup == "join":
        saved_terms = save(terms)
        return lambda posts: _add_sentiment_columns(
            add_term_sums(posts, saved_terms, whole_texts)
        )
    rows = collect_terms_for_broadcast(
        terms.filter("term IS NOT NULL"), MAX_INLINED_TERMS
    ).to_pylist()
    hit_counts = {
        name: _count_occurrences([row["term"] for row in rows if row[name]])
        for name in _HIT_COLUMNS
    }
    text_tokens = tokenize_for_scoring("text", whole_texts)
    return lambda posts: _add_sentiment_columns(
        posts.withColumn("_tokens", text_tokens).withColumns(hit_counts).drop("_tokens")
    )


def sentiment_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every Silver post with the lexicon instead of the model."""
    scorer = build_lexicon_scorer(read_table(spark, data_dir, "sentiment_lexicon"))
    scored = scorer(read_table(spark, data_dir, "tech_events"))
    return scored.select(
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        *_HIT_COLUMNS,
        "sentiment",
        "sentiment_score",
    )


def _count_occurrences(terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(0)
    term_literals = ", ".join(sql_string(term) for term in terms)
    return F.expr(f"size(filter(_tokens, token -> token IN ({term_literals})))")


def _add_sentiment_columns(posts: DataFrame) -> DataFrame:
    pos = F.col("positive_hits")
    neg = F.col("negative_hits")
    label = (
        F.when(pos > neg, "positive").when(pos < neg, "negative").otherwise("neutral")
    )
    score = F.when(pos == neg, 0.5).otherwise(F.greatest(pos, neg) / (pos + neg))
    hit_counts = {name: F.col(name).cast("int") for name in _HIT_COLUMNS}
    return posts.withColumns(
        {**hit_counts, "sentiment": label, "sentiment_score": score}
    )
