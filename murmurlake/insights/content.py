"""Content reports per technology: highest-confidence posts and top hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.text import hashtags, string_array
from murmurlake.operators.columns import compute_once
from murmurlake.operators.ranking import top_n_per_group
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.schemas import ARRIVAL_ORDER
from murmurlake.sources.inputs import read_table


def get_most_confident_posts(
    posts: DataFrame, vocabulary: Vocabulary, n: int = 5
) -> DataFrame:
    """Return each technology's top `n` positive and top `n` negative posts by model confidence."""
    valid_posts = posts.filter(
        "sentiment IN ('positive', 'negative') AND sentiment_score BETWEEN 0 AND 1"
    )
    tagged = vocabulary.with_technology(valid_posts).filter("technology IS NOT NULL")
    keys = ["technology", "sentiment"]
    ranked = top_n_per_group(
        tagged, n, [F.desc("sentiment_score"), *ARRIVAL_ORDER], within=keys
    )
    return ranked.select(
        *keys, "position", "event_id", "author_id", "text", "sentiment_score"
    )


def get_top_hashtags(
    posts: DataFrame, vocabulary: Vocabulary, n: int = 10
) -> DataFrame:
    """Return each technology's top `n` hashtags by post count, excluding vocabulary keywords."""
    keywords = string_array(keyword.lower() for keyword in vocabulary.keywords)
    hashtag_posts = posts.filter(F.col("text").contains("#"))
    hashtag_posts = compute_once(
        hashtag_posts, "hashtags", F.array_except(hashtags("text"), keywords)
    )
    mentions = vocabulary.mentions(hashtag_posts.filter("size(hashtags) > 0"))
    mentions = mentions.withColumn("hashtag", F.explode("hashtags"))
    by_author = mentions.groupBy("technology", "hashtag", "author_id").count()
    counts = by_author.groupBy("technology", "hashtag").agg(
        F.sum("count").alias("post_count"), F.count("author_id").alias("authors")
    )
    ranked = top_n_per_group(
        counts, n, [F.desc("post_count"), "hashtag"], within=["technology"]
    )
    return ranked.select("technology", "hashtag", "position", "post_count", "authors")


def technology_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five positive and top five negative posts per technology by confidence."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return get_most_confident_posts(posts, read_vocabulary(spark, data_dir))


def technology_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten hashtags per technology as candidates for new keywords."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return get_top_hashtags(posts, read_vocabulary(spark, data_dir))
