"""Multi-label reports that count a post for every technology it mentions, not just the first."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR, utc_floor, utc_week
from murmurlake.functions.measures import polarity
from murmurlake.functions.text import string_array
from murmurlake.operators.marts import with_event_date
from murmurlake.operators.runs import merge_consecutive_hours
from murmurlake.operators.vocabulary import (
    Vocabulary,
    read_vocabulary,
    with_whole_words,
)
from murmurlake.schemas import KAFKA_POSITION_COLUMNS
from murmurlake.sources.inputs import read_table

ROLLING_DAYS = 7


def tag_posts(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tag each post with its primary technology, all matches and whole-word matches."""
    return with_whole_words(posts, vocabulary.technologies).select(
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        F.get("found", 0).alias("technology"),
        F.col("found").alias("technologies"),
        F.col("whole_words").alias("whole_word_technologies"),
    )


def multi_label_counts(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count posts per mentioned technology and sentiment, plus the mart's first-match count."""
    tagged = vocabulary.with_technologies(posts.filter("sentiment IS NOT NULL"))
    mentions = tagged.select(
        "sentiment", F.posexplode("technologies").alias("place", "technology")
    )
    return mentions.groupBy("technology", "sentiment").agg(
        F.count("*").alias("post_count"),
        F.expr("count_if(place = 0) AS first_match_count"),
    )


def compute_daily_trend(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute post share, net sentiment and rolling metrics per technology and event date."""
    valid_posts = with_event_date(posts.filter("sentiment IS NOT NULL")).filter(
        "event_date IS NOT NULL"
    )
    daily = _explode_mentions_with_totals(valid_posts, vocabulary).groupBy(
        "technology", "event_date"
    )
    daily = daily.agg(
        F.count("*").alias("post_count"), F.sum(polarity()).alias("balance")
    )
    daily = daily.withColumn(
        "day_posts", F.max("post_count").over(Window.partitionBy("event_date"))
    )

    rolling_window = Window.partitionBy("technology").orderBy(F.unix_date("event_date"))
    rolling_window = rolling_window.rangeBetween(1 - ROLLING_DAYS, 0)
    rolling_count = F.sum("post_count").over(rolling_window)
    return daily.filter("technology IS NOT NULL").select(
        "technology",
        "event_date",
        "post_count",
        F.expr("post_count / day_posts AS share_of_day"),
        F.expr("balance / post_count AS net_sentiment"),
        rolling_count.alias("post_count_7d"),
        (F.sum("balance").over(rolling_window) / rolling_count).alias(
            "net_sentiment_7d"
        ),
    )


def compute_weekly_rank_changes(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rank technologies by post count per ingestion week, with week-over-week comparisons."""
    weekly = posts.withColumn("week_start", utc_week("kafka_timestamp"))
    counts = (
        _explode_mentions_with_totals(weekly, vocabulary)
        .groupBy("week_start", "technology")
        .count()
    )
    # Explode each weekly total into a zero-count row per technology to include unmentioned ones.
    is_total = F.col("technology").isNull()
    technologies = F.when(is_total, string_array(vocabulary.technologies)).otherwise(
        F.array("technology")
    )
    counts = counts.select(
        "week_start",
        F.explode(technologies).alias("technology"),
        F.when(is_total, 0).otherwise(F.col("count")).alias("count"),
    )
    counts = counts.groupBy("week_start", "technology").agg(
        F.sum("count").alias("post_count")
    )
    rank = F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("post_count")))

    def lag_one_week(col_name: str) -> Column:
        window = Window.partitionBy("technology").orderBy(F.unix_date("week_start"))
        return F.max(col_name).over(window.rangeBetween(-7, -7))

    return (
        counts.withColumn("position", rank)
        .withColumn("previous_count", lag_one_week("post_count"))
        .withColumn("previous_position", lag_one_week("position"))
        .withColumn(
            "growth", F.expr("try_divide(post_count - previous_count, previous_count)")
        )
    )


def detect_surges(
    posts: DataFrame,
    vocabulary: Vocabulary,
    min_ratio: float = 2,
    min_z_score: float = 3.5,
) -> DataFrame:
    """Find consecutive hours with at least `min_ratio` times a technology's baseline author share.

    Using shares removes daily seasonality, and counting distinct authors prevents a single spam
    account from triggering a surge. Each hour must also reach `min_z_score` to rule out noise;
    twice the square root of a Poisson count has a standard deviation of about 1.
    """
    posts_with_hour = posts.withColumn(
        "hour", utc_floor("kafka_timestamp", SECONDS_PER_HOUR)
    )
    hourly = _explode_mentions_with_totals(posts_with_hour, vocabulary).groupBy(
        "technology", "hour"
    )
    hourly = hourly.agg(
        F.count_distinct("author_id").alias("authors"),
        F.count("*").alias("post_count"),
        F.sum(polarity()).alias("balance"),
    )
    hourly = hourly.withColumn(
        "overall", F.sum("authors").over(Window.partitionBy("technology"))
    )
    hour_window = Window.partitionBy("hour")
    baseline_share = F.try_divide("overall", F.max("overall").over(hour_window))
    hourly = hourly.withColumn(
        "expected", baseline_share * F.max("authors").over(hour_window)
    )

    surge_hours = hourly.filter(
        F.col("technology").isNotNull()
        & (F.col("authors") >= min_ratio * F.col("expected"))
        & (2 * (F.sqrt("authors") - F.sqrt("expected")) >= min_z_score)
    )
    sum_cols = ("post_count", "authors", "expected", "balance")
    return merge_consecutive_hours(
        surge_hours, "technology", "surge", sum_cols
    ).selectExpr(
        "technology",
        "surge_start",
        "surge_end",
        "post_count",
        "authors / expected AS times_usual",
        "balance / post_count AS net_sentiment",
    )


def compute_cooccurrence(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute co-occurrence counts, lift and net sentiment for pairs of technologies.

    Posts are pre-aggregated by technology set, so pairs are generated per distinct set rather than
    per post. A null is appended to each set, and its pairs provide the marginal and total counts.
    """
    tagged = vocabulary.with_technologies(posts.filter("sentiment IS NOT NULL"))
    set_counts = tagged.groupBy("technologies").agg(
        F.count("*").alias("posts"), F.sum(polarity()).alias("balance")
    )
    technologies_with_null = F.expr("array_append(technologies, NULL)")
    pairs = (
        set_counts.withColumn("technology_a", F.explode(technologies_with_null))
        .withColumn("technology_b", F.explode(technologies_with_null))
        .filter("(technology_a < technology_b) IS NOT FALSE")
        .groupBy("technology_a", "technology_b")
        .agg(F.sum("posts").alias("post_count"), F.sum("balance").alias("balance"))
    )
    max_count = F.max("post_count")
    pairs = pairs.withColumns(
        {
            "all_posts": max_count.over(Window.partitionBy()),
            "count_a": max_count.over(Window.partitionBy("technology_a")),
            "count_b": max_count.over(Window.partitionBy("technology_b")),
        }
    )
    return pairs.filter("technology_a < technology_b").selectExpr(
        "technology_a",
        "technology_b",
        "post_count",
        "count_a",
        "count_b",
        "double(post_count) * all_posts / (double(count_a) * count_b) AS lift",
        "balance / post_count AS net_sentiment",
    )


def technology_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag Silver posts with the technologies they mention."""
    return tag_posts(
        read_table(spark, data_dir, "tech_events"), read_vocabulary(spark, data_dir)
    )


def technology_multi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report technology trends, counting each post for every technology it mentions."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return multi_label_counts(posts, read_vocabulary(spark, data_dir))


def technology_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each technology's daily share and net sentiment, with seven-day rolling metrics."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return compute_daily_trend(posts, read_vocabulary(spark, data_dir))


def technology_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly technology rankings and week-over-week changes."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return compute_weekly_rank_changes(posts, read_vocabulary(spark, data_dir))


def technology_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a technology's share of authors spiked, with their net sentiment."""
    return detect_surges(
        read_table(spark, data_dir, "sentiment_events"),
        read_vocabulary(spark, data_dir),
    )


def technology_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of technologies mentioned in the same post."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return compute_cooccurrence(posts, read_vocabulary(spark, data_dir))


def _explode_mentions_with_totals(
    posts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Explode each post by technology, adding a null `technology` row for single-pass totals."""
    tagged = vocabulary.with_technologies(posts)
    return tagged.withColumn(
        "technology", F.expr("explode(array_append(technologies, NULL))")
    )
