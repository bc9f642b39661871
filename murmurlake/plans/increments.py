"""Incremental mart updates from loads of scored posts, without rereading earlier posts.

A load contains all posts for a set of arrival dates. The base counts already applied for each date
are stored alongside the marts, so a load applies only the delta. This makes loads idempotent:
rerunning one adds only the posts that have appeared for its dates since the previous run.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import sums_by
from murmurlake.lake import Lake
from murmurlake.operators.marts import compute_daily_counts, union_marts
from murmurlake.plans.loads import collect_distinct_weeks
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save
from murmurlake.sources.versions import Commit

_TIMELINE_MART = "sentiment_over_time"


def merge_incremental_load(
    lake: Lake, counts: DataFrame, date_filter: Column, label: str
) -> Commit | None:
    """Merge `compute_daily_counts` output into the marts for arrival dates matching `date_filter`.

    The marts may be empty or come from a batch build or earlier loads. Marts maintained by a stream
    are rejected, since it would double-count the posts. No version is committed if nothing changed.
    """
    gold = lake.gold.with_weeks()
    latest_commit = gold.versions.latest()
    load_df = counts.filter(date_filter)
    if latest_commit:
        previous_counts = gold.counts(latest_commit)
        if "covered" not in previous_counts.columns:
            raise ValueError(
                "A stream keeps these marts; stop it and rebuild them before loading"
            )
        retraction = F.when(date_filter, -F.col("covered")).otherwise(0)
        remaining_count = F.col("covered") + retraction
        previous_counts = previous_counts.withColumns(
            {"post_count": retraction, "covered": remaining_count}
        )
        load_df = load_df.unionByName(previous_counts.select(*load_df.columns))
    measures = ["post_count", "covered"]
    changes = sums_by(
        load_df, [name for name in load_df.columns if name not in measures], measures
    )
    arrival_week = F.when(F.col("post_count") > 0, F.trunc("arrival_date", "week"))
    changes = changes.filter("post_count != 0 OR covered != 0")
    changes_with_weeks = changes.withColumns(
        {"first_week": arrival_week, "last_week": arrival_week}
    )
    return gold.add(changes_with_weeks, latest_commit, label=label)


def merge_weekly_loads(lake: Lake, posts: DataFrame) -> list[Commit]:
    """Merge complete weeks of posts as one load per week, oldest first. Posts are read once."""
    commits = []
    with save(compute_daily_counts(posts, lake.vocabulary)) as counts:
        for week_start in collect_distinct_weeks(
            counts.frame.select(F.trunc("arrival_date", "week"))
        ):
            date_filter = F.col("arrival_date").between(
                week_start, week_start + timedelta(days=6)
            )
            commits.append(
                merge_incremental_load(
                    lake, counts.frame, date_filter, f"week {week_start}"
                )
            )
    return [commit for commit in commits if commit]


def restate_day(lake: Lake, counts: DataFrame, arrival_date: date) -> Commit | None:
    """Merge a single arrival date, updating only the event dates of its posts."""
    return merge_incremental_load(
        lake, counts, F.col("arrival_date") == arrival_date, f"day {arrival_date}"
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scored posts into empty marts week by week, and return the union of the marts."""
    lake = Lake.versioned_scratch(spark, data_dir)
    merge_weekly_loads(lake, read_table(spark, data_dir, "sentiment_events"))
    return union_marts(lake.gold.with_weeks().read())


def gold_restate_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the timeline before and after the last arrival date's load, flagging restated dates."""
    lake = Lake.versioned_scratch(spark, data_dir)
    posts = read_table(spark, data_dir, "sentiment_events")
    counts = save(compute_daily_counts(posts, lake.vocabulary)).frame
    last_day = counts.agg(F.max("arrival_date")).first()[0] or date.today()

    merge_incremental_load(
        lake, counts, F.col("arrival_date") < last_day, f"before {last_day}"
    )
    previous_timeline = lake.gold.read()[_TIMELINE_MART].withColumnRenamed(
        "post_count", "previous_count"
    )
    restate_day(lake, counts, last_day)

    last_day_counts = counts.filter(
        (F.col("arrival_date") == last_day) & F.col("sentiment").isNotNull()
    )
    restated_dates = last_day_counts.select(
        "event_date", F.lit(True).alias("restated")
    ).distinct()
    return (
        lake.gold.read()[_TIMELINE_MART]
        .join(previous_timeline, ["event_date", "sentiment"], "left")
        .join(restated_dates, "event_date", "left")
        .fillna({"previous_count": 0, "restated": False})
        .select("event_date", "sentiment", "previous_count", "post_count", "restated")
    )
