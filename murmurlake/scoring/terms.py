"""Tokenization for scorers, and join-based sums for term tables too large to broadcast."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.functions.text import tokens
from murmurlake.operators.lookup import join_lookup
from murmurlake.scoring.workers import MAX_TOKENS
from murmurlake.sources.storage import Saved, save


def tokenize_for_scoring(text: Column | str, whole_texts: bool) -> Column:
    return tokens(text) if whole_texts else F.slice(tokens(text), 1, MAX_TOKENS)


def collect_terms_for_broadcast(terms: DataFrame, max_terms: int) -> pa.Table:
    """Collect a term table for broadcast, raising ValueError if it exceeds `max_terms` rows."""
    table = terms.limit(max_terms + 1).toArrow()
    if table.num_rows > max_terms:
        raise ValueError(
            f'Over {max_terms} terms are too many to ship; set term_lookup = "join"'
        )
    return table


def add_term_sums(posts: DataFrame, terms: Saved, whole_texts: bool) -> DataFrame:
    """For each column of `terms` except `term`, add its sum over the tokens of the post's text.

    Texts are deduplicated and keyed by digest, so exploded token rows don't carry the full text.
    """
    value_columns = [name for name in terms.frame.columns if name != "term"]
    keyed_posts = posts.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    unique_texts = keyed_posts.select("_digest", "text").distinct()
    text_tokens = tokenize_for_scoring("text", whole_texts)
    occurrences = unique_texts.select("_digest", F.explode(text_tokens).alias("term"))
    matched = join_lookup(occurrences, terms, ["term"])
    sums = save(
        matched.groupBy("_digest").agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
    )
    joined = join_lookup(keyed_posts, sums, ["_digest"], how="left")
    return joined.fillna(0, value_columns).select(*posts.columns, *value_columns)
