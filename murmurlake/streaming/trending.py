"""Streaming job that ranks technologies over a six-hour window that slides hourly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR, utc_floor, week_number
from murmurlake.functions.measures import sums_by
from murmurlake.lake import Lake
from murmurlake.operators.ranking import with_position
from murmurlake.schemas import INT, LONG, STRING, TIMESTAMP, record
from murmurlake.sources.partitioned import PartitionedTable
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_stream

WINDOW_DURATION = "6 hours"
SLIDE_DURATION = "1 hour"
TOP_N = 5

_WINDOW_COLUMNS = ["window_start", "window_end"]
_RANKING_SCHEMA = record(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    technology=STRING,
    position=INT,
    post_count=LONG,
)


def trending_technologies(lake: Lake) -> DataFrame:
    """Return the top N per window. All ranks are stored, as any technology may move up later."""
    return _get_rankings_table(lake).read().filter(F.col("position") <= TOP_N)


def rerank(counts: DataFrame) -> DataFrame:
    totals_df = sums_by(counts, [*_WINDOW_COLUMNS, "technology"], ["post_count"])
    return with_position(
        totals_df, [F.desc("post_count"), "technology"], within=_WINDOW_COLUMNS
    )


def start_trending(lake: Lake) -> Stream:
    """Merge each micro-batch's mention counts into the stored windows and rerank those windows.

    The stream is stateless and has no watermark, so posts are counted however late they arrive.
    """
    table = _get_rankings_table(lake)

    def merge_mention_counts(batch_df: DataFrame, batch_key: Batch) -> Commit | None:
        hour = utc_floor("kafka_timestamp", SECONDS_PER_HOUR).alias("hour")
        hourly_df = batch_df.groupBy(hour, "technology").agg(
            F.count("*").alias("post_count")
        )
        windowed_df = hourly_df.withColumn(
            "window", F.window("hour", WINDOW_DURATION, SLIDE_DURATION)
        ).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        return table.merge(windowed_df.to(_RANKING_SCHEMA), rerank, batch_key)

    mentions_df = lake.vocabulary.mentions(lake.stream("tech_events", "trending"))
    mentions_df = mentions_df.select("kafka_timestamp", "technology")
    return start_stream(lake, "trending", mentions_df, merge_mention_counts)


def stream_trending_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return the five most mentioned technologies in each window."""
    replay = Replay(spark, data_dir, "tech_events", columns=["kafka_timestamp", "text"])
    return trending_technologies(replay.through(start_trending))


def _get_rankings_table(lake: Lake) -> PartitionedTable:
    folder = lake.folder("trending_technologies")
    return PartitionedTable(folder, _RANKING_SCHEMA, week_number("window_start"))
