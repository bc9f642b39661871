"""Score subsets of posts for spot checks and random-sample estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts
from murmurlake.lake import read_scorer
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.ranking import with_position
from murmurlake.schemas import ARRIVAL_ORDER, LABELS, KAFKA_POSITION_COLUMNS
from murmurlake.scoring.workers import Scorer
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

PREVIEW_CHARACTERS = 300

_HASH_RANGE = 2**53


def score_latest_posts(posts: DataFrame, scorer: Scorer, count: int = 50) -> DataFrame:
    """Score the latest posts for manual review. Only the preview is truncated, not the input."""
    latest_posts = posts.orderBy(*(F.desc(name) for name in ARRIVAL_ORDER)).limit(count)
    # Without the coalesce, Spark applies the limit after the model and sorts the whole table.
    return scorer(latest_posts.coalesce(1)).select(
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        "language",
        F.substring("text", 1, PREVIEW_CHARACTERS).alias("text_preview"),
        "sentiment",
        F.round("sentiment_score", 4).alias("sentiment_score"),
    )


def sample_per_language(posts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `sample_size` texts per language, with the language's `post_count`.

    Each post gets a sort key hashed from the seed and its identity, and the lowest keys are kept.
    A prefilter limits the shuffle to an expected 2 * sample_size + 200 rows per language; the
    probability that it leaves fewer than `sample_size` is below 1e-40.
    """
    tagged_posts = posts.filter(F.col("language").isNotNull())
    totals = save(
        tagged_posts.groupBy("language").agg(F.count("*").alias("post_count"))
    )
    sort_key = (
        F.pmod(
            F.xxhash64(F.lit(seed), "event_id", *KAFKA_POSITION_COLUMNS),
            F.lit(_HASH_RANGE),
        )
        / _HASH_RANGE
    )
    keyed_posts = tagged_posts.select("language", "text", sort_key.alias("lot"))
    keyed_posts = join_lookup(keyed_posts, totals, ["language"])
    candidates = keyed_posts.filter(
        F.col("lot") * F.col("post_count") < 2 * sample_size + 200
    )
    ranked = with_position(candidates, ["lot", "text"], within=["language"])
    return ranked.filter(F.col("position") <= sample_size).select(
        "language", "post_count", "text"
    )


def estimate_sentiment(
    posts: DataFrame, scorer: Scorer, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each language's sentiment distribution by scoring a sample of its posts."""
    # The sample is small but expensive to score, so repartition it across all cores.
    parallelism = posts.sparkSession.sparkContext.defaultParallelism
    scored = scorer(
        sample_per_language(posts, sample_size, seed).repartition(parallelism)
    )
    counts = scored.groupBy("language", "post_count").agg(
        F.count("*").alias("sampled"), *label_counts()
    )
    shares = (
        (F.col(label) / F.col("sampled")).alias(f"{label}_share") for label in LABELS
    )
    return counts.select("language", "post_count", "sampled", *shares)


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's predictions for the 50 latest Silver posts."""
    posts = read_table(spark, data_dir, "tech_events")
    return score_latest_posts(posts, read_scorer(spark, data_dir))


def sampled_sentiment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment shares from a sample of up to 2,000 Silver posts per language."""
    posts = read_table(spark, data_dir, "tech_events")
    return estimate_sentiment(posts, read_scorer(spark, data_dir))
