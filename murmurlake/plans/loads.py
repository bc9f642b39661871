"""Helpers for splitting a table into incremental loads by arrival time."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.functions.dates import utc_week
from murmurlake.operators.marts import compute_base_counts
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.sources.storage import save


def arrived_in_range(start_date: date, days: int) -> Column:
    """Return a predicate for posts that arrived in the `days` UTC days beginning on `start_date`.

    A plain range comparison allows predicate pushdown to the file scan.
    """
    start_time = datetime.combine(start_date, time.min, UTC)
    arrival_time = F.col("kafka_timestamp")
    return (arrival_time >= F.lit(start_time)) & (
        arrival_time < F.lit(start_time + timedelta(days))
    )


def split_into_weekly_loads(posts: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return the start date (Monday) and posts of each non-empty UTC arrival week, oldest first."""
    week_starts = collect_distinct_weeks(posts.select(utc_week("kafka_timestamp")))
    return [
        (week_start, posts.filter(arrived_in_range(week_start, days=7)))
        for week_start in week_starts
    ]


def compute_weekly_counts(
    posts: DataFrame, vocabulary: Vocabulary
) -> tuple[list[date], DataFrame]:
    """Return the arrival weeks' start dates (Mondays) and the materialized base counts per `week`.

    The posts are read once, regardless of the number of weeks.
    """
    posts_with_week = posts.withColumn("week", utc_week("kafka_timestamp"))
    counts = save(compute_base_counts(posts_with_week, vocabulary, "week")).frame
    return collect_distinct_weeks(counts.select("week")), counts


def collect_distinct_weeks(weeks: DataFrame) -> list[date]:
    return sorted(week_start for (week_start,) in weeks.distinct().collect())
