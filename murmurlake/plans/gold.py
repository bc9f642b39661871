"""The Gold batch job, and queries that return individual marts in display order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.operators.marts import (
    compute_base_counts,
    build_mart_from_posts,
    compute_daily_counts,
    union_marts,
    with_event_date,
)
from murmurlake.operators.ranking import with_position
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.sources.gold import GoldStore
from murmurlake.sources.inputs import read_table
from murmurlake.sources.versions import Commit

# `post_count` sorts descending; all other columns sort ascending.
_DISPLAY_ORDER = {
    "sentiment_summary": ("post_count", "sentiment"),
    "sentiment_by_language": ("language", "post_count", "sentiment"),
    "sentiment_over_time": ("event_date", "post_count", "sentiment"),
    "technology_trends": ("post_count", "technology", "sentiment"),
}


def add_display_position(mart: DataFrame, name: str) -> DataFrame:
    """Add `position` and sort the mart for display, since stored marts are unordered."""
    order_by = [
        F.desc(key) if key == "post_count" else key for key in _DISPLAY_ORDER[name]
    ]
    return with_position(mart, order_by).orderBy("position")


def build_gold(lake: Lake) -> Commit:
    """Overwrite all four marts in a single pass over one snapshot of the scored table."""
    posts = lake.source("sentiment_events").read()
    return lake.gold.overwrite(compute_daily_counts(posts, lake.vocabulary))


def show_marts(gold: GoldStore, num_rows: int = 5, version: int | None = None) -> None:
    """Print the first `num_rows` rows of each mart."""
    for name, mart in gold.read(version).items():
        print(name)
        add_display_position(mart, name).show(num_rows, truncate=False)


def create_sentiment_view(posts: DataFrame) -> DataFrame:
    """Register the scored posts as the temp view `sentiment_events` and return it."""
    posts.createOrReplaceTempView("sentiment_events")
    return posts.sparkSession.table("sentiment_events")


def create_technology_view(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Register posts that have a `technology` as the temp view `technology_events` and return it."""
    tagged_df = vocabulary.with_technology(posts).filter(
        F.col("technology").isNotNull()
    )
    tagged_df.createOrReplaceTempView("technology_events")
    return posts.sparkSession.table("technology_events")


def gold_batch_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold batch job, show each mart's first rows, and return the union of the marts."""
    lake = Lake.scratch(spark, data_dir, ["sentiment_events"])
    build_gold(lake)
    show_marts(lake.gold)
    return union_marts(lake.gold.read())


def gold_base_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down table: post counts by event date, language, technology and sentiment."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return compute_base_counts(posts, read_vocabulary(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by sentiment, most frequent first."""
    return _build_display_mart(
        read_table(spark, data_dir, "sentiment_events"), "sentiment_summary"
    )


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by language tag and sentiment."""
    posts = create_sentiment_view(read_table(spark, data_dir, "sentiment_events"))
    return _build_display_mart(posts, "sentiment_by_language")


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by event date and sentiment."""
    posts = with_event_date(read_table(spark, data_dir, "sentiment_events"))
    return _build_display_mart(posts, "sentiment_over_time")


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by technology and sentiment, attributing each post to a single technology."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return _build_display_mart(
        create_technology_view(posts, read_vocabulary(spark, data_dir)),
        "technology_trends",
    )


def _build_display_mart(posts: DataFrame, name: str) -> DataFrame:
    return add_display_position(build_mart_from_posts(posts, name), name)
