"""Exact author-level metrics.

Each report aggregates by author first, and map-side partial aggregation limits skew: even a bot
with a third of all posts is reduced to one row per technology.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts, polarity
from murmurlake.functions.text import string_map
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.ranking import top_n_per_group
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.schemas import LABELS
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save


def count_by_category(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate posts, authors and sentiment by keyword category.

    A post is counted once in each category it matches.
    """
    category_map = string_map(
        {entry.keyword: entry.category for entry in vocabulary.entries}
    )
    categories = F.array_distinct(
        F.transform("keywords", lambda keyword: category_map[keyword])
    )
    tagged = vocabulary.with_keywords(posts.filter("sentiment IS NOT NULL"))
    by_author = (
        tagged.withColumn("category", F.explode(categories))
        .groupBy("category", "author_id")
        .agg(F.count("*").alias("post_count"), *label_counts())
    )
    counts = by_author.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in ("post_count", *LABELS)),
        F.count("author_id").alias("authors"),
    )
    all_categories = (
        vocabulary.to_frame(posts.sparkSession).select("category").distinct()
    )
    net_sentiment = F.expr("try_divide(positive - negative, post_count)")
    return (
        all_categories.join(counts, "category", "left")
        .fillna(0)
        .withColumn("net_sentiment", net_sentiment)
    )


def compute_opinion_share(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute author counts and percentages per technology by each author's net sentiment."""
    valid_posts = posts.filter(
        F.col("author_id").isNotNull() & F.col("sentiment").isin(*LABELS)
    )
    by_author = vocabulary.mentions(valid_posts).groupBy("technology", "author_id")
    by_author = by_author.agg(F.sum(polarity()).alias("balance"))
    counts = by_author.groupBy("technology").agg(
        F.count("*").alias("authors"),
        F.expr("count_if(balance > 0) AS positive_authors"),
        F.expr("count_if(balance = 0) AS neutral_authors"),
        F.expr("count_if(balance < 0) AS negative_authors"),
    )
    return counts.selectExpr(
        "*",
        "100 * positive_authors / authors AS positive_pct",
        "100 * negative_authors / authors AS negative_pct",
    )


def get_top_authors(posts: DataFrame, vocabulary: Vocabulary, n: int = 10) -> DataFrame:
    """Return each technology's top `n` authors with post share, distinct texts and net sentiment.

    Authors are ranked by post count first, so only the top authors' texts are shuffled for the
    distinct count.
    """
    valid_posts = posts.filter("author_id IS NOT NULL AND sentiment IS NOT NULL")
    keys = ["technology", "author_id"]
    # Each technology's subtotal row has a null author, so it ranks just ahead of the top authors.
    counts = vocabulary.mentions(valid_posts).groupingSets(
        [keys, ["technology"]], *keys
    )
    counts = counts.agg(
        F.count("*").alias("post_count"), F.sum(polarity()).alias("balance")
    )
    ranked = top_n_per_group(
        counts, n + 1, [F.desc("post_count"), "author_id"], within=["technology"]
    )
    total_posts = F.max("post_count").over(Window.partitionBy("technology"))
    top_authors = ranked.withColumn("all_posts", total_posts).filter(
        "author_id IS NOT NULL"
    )
    ranking = F.struct("technology", "position", "post_count", "balance", "all_posts")
    # An author has at most one ranking per technology.
    top_authors = save(
        top_authors.groupBy("author_id").agg(F.collect_list(ranking).alias("places"))
    )

    author_posts = join_lookup(valid_posts, top_authors, ["author_id"])
    author_posts = vocabulary.with_technologies(author_posts).select(
        "*", F.inline("places")
    )
    return (
        author_posts.filter("array_contains(technologies, technology)")
        .groupBy(*keys, "position", "post_count", "balance", "all_posts")
        .agg(F.count_distinct("text").alias("distinct_texts"))
        .selectExpr(
            *keys,
            "position - 1 AS position",
            "post_count",
            "distinct_texts",
            "post_count / all_posts AS share",
            "balance / post_count AS net_sentiment",
        )
    )


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment per keyword category, including posts that mention no technology."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return count_by_category(posts, read_vocabulary(spark, data_dir))


def author_opinion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment per technology, counting each author once so that bots can't dominate."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return compute_opinion_share(posts, read_vocabulary(spark, data_dir))


def technology_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten authors per technology by post count."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return get_top_authors(posts, read_vocabulary(spark, data_dir))
