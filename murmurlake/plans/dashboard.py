"""Dashboard panels. Each is derived from a mart, so its cost doesn't grow with post volume."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import label_counts, divide_or_zero, total
from murmurlake.lake import Lake
from murmurlake.operators.marts import build_mart_from_posts, with_event_date
from murmurlake.operators.ranking import top_n_per_group, with_position
from murmurlake.operators.vocabulary import read_vocabulary
from murmurlake.plans.gold import build_gold
from murmurlake.schemas import LABELS
from murmurlake.sources.inputs import read_table

TOP_N = 10


def pivot_by_sentiment(mart: DataFrame, *keys: str) -> DataFrame:
    """Pivot to one column per sentiment label, plus a `total` that includes nonstandard labels."""
    count_exprs = label_counts(F.col("post_count"))
    return mart.groupBy(*keys).agg(*count_exprs, total("post_count").alias("total"))


def build_summary_panel(summary: DataFrame) -> DataFrame:
    """Return the total post count and each sentiment's count and percentage.

    The result always has one row, even if there are no posts.
    """
    kpis = _add_percentage_columns(pivot_by_sentiment(summary).select("total", *LABELS))
    return kpis.withColumnRenamed("total", "total_posts")


def get_top_keys(mart: DataFrame, key: str, limit: int = TOP_N) -> DataFrame:
    """Return the top `limit` values of `key` by post count, broken down by sentiment."""
    ranked_df = top_n_per_group(
        pivot_by_sentiment(mart, key), limit, [F.desc("total"), key]
    )
    return ranked_df.select(key, "position", *LABELS, "total")


def build_panels(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Build all panels as a single DataFrame with one row per `panel` and `label`."""
    overall_counts = pivot_by_sentiment(marts["sentiment_summary"])
    daily_counts = pivot_by_sentiment(marts["sentiment_over_time"], "event_date")
    panel_specs = (
        ("kpi", F.lit("all"), overall_counts.withColumn("position", F.lit(1))),
        (
            "timeline",
            F.col("event_date").cast("string"),
            with_position(daily_counts, ["event_date"]),
        ),
        (
            "language",
            F.col("language"),
            get_top_keys(marts["sentiment_by_language"], "language"),
        ),
        (
            "technology",
            F.col("technology"),
            get_top_keys(marts["technology_trends"], "technology"),
        ),
    )
    aligned_dfs = (
        df.select(
            F.lit(name).alias("panel"),
            label.alias("label"),
            "position",
            *LABELS,
            "total",
        )
        for name, label, df in panel_specs
    )
    return _add_percentage_columns(reduce(DataFrame.union, aligned_dfs))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, then build every panel using only the stored marts."""
    lake = Lake.versioned_scratch(spark, data_dir, ["sentiment_events"])
    build_gold(lake)
    return build_panels(lake.gold.read())


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for the scored posts."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return build_summary_panel(build_mart_from_posts(posts, "sentiment_summary"))


def timeline_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline chart data: one row per event date and one column per sentiment."""
    posts = with_event_date(read_table(spark, data_dir, "sentiment_events"))
    return pivot_by_sentiment(
        build_mart_from_posts(posts, "sentiment_over_time"), "event_date"
    ).drop("total")


def language_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten languages with the most scored posts."""
    posts = read_table(spark, data_dir, "sentiment_events")
    return get_top_keys(
        build_mart_from_posts(posts, "sentiment_by_language"), "language"
    )


def technology_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten technologies with the most scored posts."""
    posts = read_table(spark, data_dir, "sentiment_events")
    tagged_df = read_vocabulary(spark, data_dir).with_technology(posts)
    return get_top_keys(
        build_mart_from_posts(tagged_df, "technology_trends"), "technology"
    )


def _add_percentage_columns(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            f"{label}_pct": divide_or_zero(100 * F.col(label), "total")
            for label in LABELS
        }
    )
