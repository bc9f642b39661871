"""Language detection for untagged posts, using naive Bayes over hashed character n-grams.

Feature hashing bounds the model size regardless of the number of posts or words: at most 2 ** 15
buckets for each of the 26 * 26 possible tags (89 MB), or 2 MB for a typical fifteen languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.learning.sentiment import is_held_out
from murmurlake.schemas import INT, LONG, KAFKA_POSITION_COLUMNS, STRING, record
from murmurlake.scoring.workers import cache_per_worker
from murmurlake.sources.inputs import read_table

BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS
MAX_NGRAM_LENGTH = 3
# Interpolation weight of the global n-gram distribution in each language's distribution.
SMOOTHING = 0.02

_COUNTS_SCHEMA = record(language=STRING, bucket=INT, count=LONG)
# The odd multiplier for Fibonacci hashing: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)


def has_language_tag() -> Column:
    """Return whether a post's language is a lowercase two-letter code."""
    return F.col("language").rlike(r"\A[a-z]{2}\z")


def hash_ngrams(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all n-grams, one pair of arrays per length."""
    padded = " " + texts.str.lower() + " "
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), padded.str.len())
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:] + 1) * _HASH_MULTIPLIER
        within_one_text = text_ids[offset:] == text_ids[: len(hashes)]
        yield text_ids[offset:][within_one_text], hashes[within_one_text] >> (
            32 - BUCKET_BITS
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a row of log-likelihoods and a log-prior per language."""

    languages: np.ndarray
    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: pd.Series) -> pd.Series:
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for text_ids, buckets in hash_ngrams(texts):
            starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            buckets = buckets.astype(np.intp)
            for language_scores, weights in zip(scores, self.log_likelihoods):
                language_scores[text_ids[starts]] += np.add.reduceat(
                    weights[buckets], starts
                )
        return pd.Series(self.languages[scores.argmax(axis=0)])


def train(posts: DataFrame) -> LanguageModel | None:
    """Train on posts with a two-letter `language`, or return None if there are none."""

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                bucket_counts = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                for _, buckets in hash_ngrams(texts):
                    bucket_counts += np.bincount(buckets, minlength=BUCKETS)
        for language, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pd.DataFrame(
                {
                    "language": language,
                    "bucket": nonzero,
                    "count": bucket_counts[nonzero],
                }
            )

    examples = posts.where(has_language_tag() & F.col("text").isNotNull()).select(
        "language", "text"
    )
    partial_counts = examples.mapInPandas(count_ngrams, _COUNTS_SCHEMA)
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    if not totals.num_rows:
        return None
    language_ids, languages = pd.factorize(totals["language"].to_numpy(), sort=True)
    counts = np.zeros((len(languages), BUCKETS))
    counts[language_ids, totals["bucket"].to_numpy()] = totals["count"].to_numpy()

    language_totals = counts.sum(axis=1)
    global_probs = (counts.sum(axis=0) + 1) / (language_totals.sum() + BUCKETS)
    likelihoods = (1 - SMOOTHING) * counts / language_totals[
        :, None
    ] + SMOOTHING * global_probs
    priors = language_totals / language_totals.sum()
    return LanguageModel(
        languages, np.log(likelihoods).astype(np.float32), np.log(priors)
    )


def with_predicted_language(posts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `predicted_language` based on the text alone, or null if there is no model."""
    if model is None:
        return posts.withColumn("predicted_language", F.lit(None).cast(STRING))
    get_model = cache_per_worker(posts.sparkSession, lambda: model)

    @F.pandas_udf(STRING)
    def predict(texts: pd.Series) -> pd.Series:
        return get_model().predict(texts)

    return posts.withColumn(
        "predicted_language", predict(F.coalesce("text", F.lit("")))
    )


def language_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of untagged posts, and of held-out tagged posts for evaluation."""
    posts = read_table(spark, data_dir, "sentiment_events")
    model = train(posts.where(~is_held_out()))
    role = F.when(F.col("language").isNull(), "untagged")
    role = role.when(has_language_tag() & is_held_out(), "held_out")
    posts_to_predict = posts.withColumn("role", role).where("role IS NOT NULL")
    predictions = with_predicted_language(posts_to_predict, model)
    return predictions.select(
        *KAFKA_POSITION_COLUMNS, "role", "language", "predicted_language"
    )
