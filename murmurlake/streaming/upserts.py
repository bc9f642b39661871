"""Streaming upsert job that applies the feed's edits and deletes to a table of current posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.operators.firehose import POST_KEY, extract_post_changes
from murmurlake.operators.ranking import top_n_per_group
from murmurlake.schemas import LONG, STRING, record
from murmurlake.sources.partitioned import PartitionedTable
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_stream

_CHANGE_SCHEMA = record(
    author_id=STRING,
    event_id=STRING,
    operation=STRING,
    time_us=LONG,
    timestamp=STRING,
    text=STRING,
    message_id=LONG,
)


def get_posts_table(lake: Lake) -> PartitionedTable:
    """Return the hash-bucketed table, one row per post. Deletes leave tombstones with no content."""
    folder = lake.folder("current_posts")
    default_buckets = (
        lake.settings.state_partitions or lake.spark.sparkContext.defaultParallelism
    )
    num_buckets = int(folder.remember("buckets", lambda: str(default_buckets)))
    return PartitionedTable(
        folder, _CHANGE_SCHEMA, F.pmod(F.xxhash64(*POST_KEY), F.lit(num_buckets))
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each post, by the feed's event time rather than arrival order."""
    latest_first = [F.desc("time_us"), F.desc("message_id")]
    return top_n_per_group(changes, 1, latest_first, within=POST_KEY).drop("position")


def start_upserts(lake: Lake) -> Stream:
    """Reduce each micro-batch to the latest change per post and upsert into the affected buckets."""
    table = get_posts_table(lake)

    def upsert_batch(changes: DataFrame, batch_key: Batch) -> Commit | None:
        return table.merge(winning_changes(changes), winning_changes, batch_key)

    is_not_delete = F.col("operation") != "delete"
    changes = extract_post_changes(
        lake.stream("firehose_messages", "upserts")
    ).withColumns(
        {name: F.when(is_not_delete, F.col(name)) for name in ("timestamp", "text")}
    )
    return start_stream(lake, "upserts", changes, upsert_batch)


def current_posts(lake: Lake) -> DataFrame:
    """Return non-deleted posts. Tombstones stay stored so a replayed create can't undo a delete."""
    return (
        get_posts_table(lake)
        .read()
        .filter(F.col("operation") != "delete")
        .drop("message_id")
    )


def stream_post_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the firehose through the upsert job in several batches; return the current posts."""
    return current_posts(
        Replay(spark, data_dir, "firehose_messages").through(start_upserts)
    )
