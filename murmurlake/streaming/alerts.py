"""Alerts for periods of predominantly negative sentiment about a technology."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR, utc_floor, week_number
from murmurlake.functions.measures import sums_by
from murmurlake.lake import Lake
from murmurlake.operators.runs import merge_consecutive_hours
from murmurlake.schemas import LONG, STRING, TIMESTAMP, record
from murmurlake.sources.partitioned import PartitionedTable
from murmurlake.sources.tables import VersionedTable
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_stream

_COUNT_FIELDS = {"post_count": LONG, "negative_count": LONG}
_HOURLY_COUNTS_SCHEMA = record(technology=STRING, hour=TIMESTAMP, **_COUNT_FIELDS)
_ALERT_SCHEMA = record(
    technology=STRING, alert_start=TIMESTAMP, alert_end=TIMESTAMP, **_COUNT_FIELDS
)


def detect_alert_periods(
    hourly_counts: DataFrame, min_posts: int, negative_percent: float
) -> DataFrame:
    """Return one alert per technology and run of consecutive hours that meet both thresholds."""
    alert_hours = hourly_counts.filter(
        (F.col("post_count") >= min_posts)
        & (100 * F.col("negative_count") >= negative_percent * F.col("post_count"))
    )
    return merge_consecutive_hours(alert_hours, "technology", "alert", _COUNT_FIELDS)


def get_alerts_table(lake: Lake) -> VersionedTable:
    return lake.table("negative_alerts", _ALERT_SCHEMA)


def start_alerts(lake: Lake) -> Stream:
    """Maintain hourly counts per technology and publish the alerts derived from them.

    Alerts are recomputed from the stored counts, which have one row per technology and hour
    regardless of post volume. As a result, a restart cannot split or duplicate an alert, an open
    alert is extended in place, and an alert is retracted if its hour drops back below the negative
    threshold. Late posts are always counted.
    """
    settings = lake.settings
    hourly_table = PartitionedTable(
        lake.folder("technology_hours"), _HOURLY_COUNTS_SCHEMA, week_number("hour")
    )
    alerts_table = get_alerts_table(lake)
    sum_counts = partial(
        sums_by, keys=["technology", "hour"], measures=list(_COUNT_FIELDS)
    )

    def publish_alerts(batch_df: DataFrame, batch_key: Batch) -> Commit:
        hourly_table.merge(sum_counts(batch_df), sum_counts, batch_key)
        alerts = detect_alert_periods(
            hourly_table.read(),
            settings.alert_min_posts,
            settings.alert_negative_percent,
        )
        return alerts_table.overwrite(alerts)

    posts = lake.stream("sentiment_events", "alerts").filter(
        F.col("sentiment").isNotNull()
    )
    mentions = lake.vocabulary.mentions(posts).select(
        "technology",
        utc_floor("kafka_timestamp", SECONDS_PER_HOUR).alias("hour"),
        F.lit(1).alias("post_count"),
        (F.col("sentiment") == "negative").cast("int").alias("negative_count"),
    )
    return start_stream(lake, "alerts", mentions, publish_alerts)


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scored posts and return all alerts, including any that are still open."""
    columns = ["kafka_timestamp", "text", "sentiment"]
    lake = Replay(spark, data_dir, "sentiment_events", columns=columns).through(
        start_alerts
    )
    return get_alerts_table(lake).read()
