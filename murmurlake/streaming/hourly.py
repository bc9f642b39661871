"""Streaming sentiment counts per event-time hour."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_floor,
    week_number,
    parse_iso_timestamp,
)
from murmurlake.functions.measures import label_counts, sums_by
from murmurlake.lake import Lake
from murmurlake.operators.columns import compute_once
from murmurlake.schemas import (
    LABELS,
    LONG,
    SCORED_POST_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from murmurlake.sources.partitioned import PartitionedTable
from murmurlake.sources.tables import LakeTable
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_append_stream, start_stream

# A post is counted only if it arrived at most this long after or before its event time.
MAX_LATE_SECONDS = 3600
MAX_EARLY_SECONDS = 300

_HOURLY_SENTIMENT_SCHEMA = record(
    window_start=TIMESTAMP, post_count=LONG, **dict.fromkeys(LABELS, LONG)
)


def flag_untimely_posts(posts: DataFrame) -> DataFrame:
    """Return scored posts with `event_time` and an exclusion `reason` (null for on-time posts).

    Event time is compared with the post's own arrival time, so batching cannot affect the result.
    """
    scored_posts = posts.filter(F.col("sentiment").isNotNull())
    delay_micros = micros_between("event_time", "kafka_timestamp")
    reason = (
        F.when(delay_micros.isNull(), "no_event_time")
        .when(delay_micros > MAX_LATE_SECONDS * MICROS_PER_SECOND, "too_late")
        .when(delay_micros < -MAX_EARLY_SECONDS * MICROS_PER_SECOND, "in_the_future")
    )
    posts_with_event_time = compute_once(
        scored_posts, "event_time", parse_iso_timestamp("timestamp")
    )
    return posts_with_event_time.withColumn("reason", reason)


def get_hourly_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(
        lake.folder("hourly_sentiment"),
        _HOURLY_SENTIMENT_SCHEMA,
        week_number("window_start"),
    )


def get_untimely_posts_table(lake: Lake) -> LakeTable:
    return lake.table("untimely_posts", record(SCORED_POST_SCHEMA, reason=STRING))


def start_hourly_counts(lake: Lake) -> Stream:
    """Merge each batch's counts into the hourly table.

    The stream is stateless and has no watermark, so an on-time post is counted even if it is
    processed long after other posts from the same hour, for example in a backfill.
    """
    hourly_table = get_hourly_table(lake)
    sum_counts = partial(
        sums_by, keys=["window_start"], measures=["post_count", *LABELS]
    )

    def merge_counts(batch_df: DataFrame, batch_key: Batch) -> Commit | None:
        hourly_counts = batch_df.groupBy("window_start").agg(
            F.count("*").alias("post_count"), *label_counts()
        )
        return hourly_table.merge(hourly_counts, sum_counts, batch_key)

    on_time_posts = flag_untimely_posts(
        lake.stream("sentiment_events", "hourly")
    ).filter("reason IS NULL")
    window_start = utc_floor("event_time", SECONDS_PER_HOUR).alias("window_start")
    return start_stream(
        lake, "hourly", on_time_posts.select(window_start, "sentiment"), merge_counts
    )


def start_set_aside(lake: Lake) -> Stream:
    """Append posts excluded from the hourly counts to `untimely_posts`, in full with the reason."""
    posts = flag_untimely_posts(lake.stream("sentiment_events", "set_aside"))
    untimely_posts = posts.filter(F.col("reason").isNotNull())
    return start_append_stream(
        lake, "set_aside", untimely_posts, get_untimely_posts_table(lake)
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scored posts and return the final counts per event-time hour (UTC)."""
    lake = Replay(spark, data_dir, "sentiment_events").through(
        start_hourly_counts, start_set_aside
    )
    return get_hourly_table(lake).read()
