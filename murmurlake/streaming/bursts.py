"""Detect accounts that flood the stream by sessionizing their posts.

Open sessions are stored in a snapshot that each batch overwrites. A streaming session window would
put every session in the state store, whose scans get slower with each eviction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import MICROS_PER_SECOND, micros_between, utc_floor
from murmurlake.lake import Lake
from murmurlake.schemas import LONG, STRING, TIMESTAMP, record
from murmurlake.sources.storage import save
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_stream

_SESSION_SCHEMA = record(
    author_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, post_count=LONG
)
_BURSTS = "author_bursts"
_LATE = "late_sessions"
_OPEN = "open_sessions"


def extend_sessions(
    sessions: DataFrame, posts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new posts into sessions, splitting only on inactivity longer than `gap_seconds`.

    Posts are pre-aggregated into buckets of `gap_seconds`, which can never span two sessions. This
    happens map-side before the shuffle, reducing a high-volume bot to a few rows per hour. Posts
    flagged `is_late` form separate sessions that keep the flag.
    """
    buckets = posts.groupBy(
        "author_id", "is_late", utc_floor("kafka_timestamp", gap_seconds)
    ).agg(
        F.min("kafka_timestamp").alias("session_start"),
        F.max("kafka_timestamp").alias("session_end"),
        F.count("*").alias("post_count"),
    )
    duration_seconds = (
        micros_between("session_start", "session_end").cast("decimal(20)")
        / MICROS_PER_SECOND
    )
    session_window = F.session_window(
        "session_start", F.make_interval(secs=duration_seconds + gap_seconds)
    )
    return (
        sessions.withColumn("is_late", F.lit(False))
        .unionByName(buckets.select(*_SESSION_SCHEMA.names, "is_late"))
        .groupBy("author_id", "is_late", session_window)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("post_count").alias("post_count"),
        )
        .select(*_SESSION_SCHEMA.names, "is_late")
    )


def start_bursts(lake: Lake) -> Stream:
    """Append each batch's closed bursts and overwrite the snapshot of open sessions.

    The watermark trails the latest post by the out-of-order tolerance, and a session closes once
    the watermark is more than the session gap past its end. Posts older than the watermark may
    belong to a closed session, so they are routed to `late_sessions`. The snapshot is written last
    so that a retry starts from the same state.
    """
    settings = lake.settings
    bursts_table, late_table, open_table = (
        lake.table(name, _SESSION_SCHEMA) for name in (_BURSTS, _LATE, _OPEN)
    )
    gap_micros = settings.burst_gap_seconds * MICROS_PER_SECOND
    arrival_micros = F.unix_micros("kafka_timestamp")
    end_micros = F.unix_micros("session_end")

    def update_sessions(batch_df: DataFrame, batch_key: Batch) -> Commit | None:
        # The snapshot's label stores the watermark: the earliest arrival time it still accepts.
        last_commit = open_table.versions.latest()
        is_late = (
            arrival_micros < int(last_commit.label) if last_commit else F.lit(False)
        )
        flagged_posts = batch_df.withColumn("is_late", is_late)
        merged_sessions = extend_sessions(
            open_table.read(), flagged_posts, settings.burst_gap_seconds
        )
        with save(
            merged_sessions, newest=F.max(end_micros), late=F.count_if("is_late")
        ) as sessions:
            if not sessions.rows:
                return None
            watermark = (
                sessions.measures["newest"]
                - settings.disorder_seconds * MICROS_PER_SECOND
            )
            on_time_sessions = sessions.frame.filter("NOT is_late")
            is_open = end_micros + gap_micros >= watermark
            if sessions.measures["late"]:
                late_table.append(sessions.frame.filter("is_late"), batch_key)
            bursts = on_time_sessions.filter(
                ~is_open & (F.col("post_count") >= settings.burst_min_posts)
            )
            commit = bursts_table.append(bursts, batch_key)
            open_table.overwrite(
                on_time_sessions.filter(is_open), batch_key, label=str(watermark)
            )
            return commit

    posts = (
        lake.stream("tech_events", "bursts")
        .select("author_id", "kafka_timestamp")
        .dropna()
    )
    return start_stream(
        lake, "bursts", posts, update_sessions, done=open_table.versions
    )


def read_closed_bursts(lake: Lake) -> DataFrame:
    return lake.table(_BURSTS, _SESSION_SCHEMA).read()


def late_sessions(lake: Lake) -> DataFrame:
    """Return the sessions built from posts that arrived too late to merge into regular sessions."""
    return lake.table(_LATE, _SESSION_SCHEMA).read()


def open_sessions(lake: Lake) -> DataFrame:
    """Return the sessions that a new post could still extend. These are the job's only state."""
    return lake.table(_OPEN, _SESSION_SCHEMA).read()


def read_open_bursts(lake: Lake) -> DataFrame:
    """Return the bursts that are still open. Accounts that post continuously appear only here."""
    return open_sessions(lake).filter(
        F.col("post_count") >= lake.settings.burst_min_posts
    )


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return all bursts, both closed and open."""
    replay = Replay(
        spark, data_dir, "tech_events", columns=["kafka_timestamp", "author_id"]
    )
    lake = replay.through(start_bursts)
    return read_closed_bursts(lake).unionByName(read_open_bursts(lake))
