"""Gold streams: snapshot and incremental mart refreshes, neither of which rereads old posts."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from murmurlake.lake import Lake
from murmurlake.operators.marts import compute_base_counts, union_marts
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_stream

_AGGREGATION_INPUT_COLUMNS = (
    "kafka_timestamp",
    "timestamp",
    "language",
    "text",
    "sentiment",
)


def start_gold(lake: Lake) -> Stream:
    """Overwrite the marts with a snapshot of the full scored table after each non-empty batch.

    The base counts for the full table are kept in streaming state, so a refresh is idempotent and
    never depends on the stored marts.
    """
    vocabulary = lake.vocabulary
    lake, check_source_generation = _prepare_aggregation(lake, "gold")
    gold = lake.gold

    def publish_snapshot(counts: DataFrame, batch_key: Batch) -> Commit | None:
        check_source_generation()
        last_commit = gold.versions.last_by(batch_key.writer)
        refresh = gold.begin(counts)
        if refresh.posts == (last_commit.rows_total if last_commit else 0):
            refresh.draft.discard()
            return None
        return gold.finish(refresh, batch_key)

    return start_stream(
        lake,
        "gold",
        compute_base_counts(lake.stream("sentiment_events", "gold"), vocabulary),
        publish_snapshot,
        mode="complete",
        done=gold.versions,
        every_seconds=lake.settings.refresh_seconds,
    )


def start_incremental_gold(lake: Lake) -> Stream:
    """Add each batch's counts to the stored marts. The stream itself is stateless.

    Counts are added to the last version this stream wrote, so an intervening batch rebuild does
    not cause double counting.
    """
    vocabulary = lake.vocabulary
    lake, check_source_generation = _prepare_aggregation(lake, "gold_incremental")
    gold = lake.gold

    def merge_counts(batch_df: DataFrame, batch_key: Batch) -> Commit | None:
        check_source_generation()
        if gold.versions.holds(batch_key):
            return None
        return gold.add(
            compute_base_counts(batch_df, vocabulary),
            gold.versions.last_by(batch_key.writer),
            batch_key,
        )

    posts = lake.stream("sentiment_events", "gold_incremental")
    refresh_seconds = lake.settings.refresh_seconds
    return start_stream(
        lake, "gold_incremental", posts, merge_counts, every_seconds=refresh_seconds
    )


def gold_stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scored posts through the snapshot stream and return the union of the marts."""
    return union_marts(
        _create_scored_posts_replay(spark, data_dir).through(start_gold).gold.read()
    )


def gold_stream_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scored posts through the incremental stream and return the union of the marts."""
    return union_marts(
        _create_scored_posts_replay(spark, data_dir)
        .through(start_incremental_gold)
        .gold.read()
    )


def _prepare_aggregation(lake: Lake, job_name: str) -> tuple[Lake, Callable[[], None]]:
    """Return the lake with the job's checkpoint set, and a check for scored table overwrites.

    Running counts stay valid across appends, but not after a rescoring, a rebuild or a change to
    the technology list. In those cases the stream uses a new checkpoint and recounts the full
    table. If the table is overwritten while the stream is running, the check fails the stream to
    avoid publishing stale counts.
    """
    scored_table = lake.source("sentiment_events")
    generation = scored_table.generation()

    def check_source_generation() -> None:
        if scored_table.generation() != generation:
            raise RuntimeError(
                "The scored table was overwritten; restart the stream to recount it"
            )

    fingerprint = json.dumps([generation, lake.vocabulary.technologies])
    latest_checkpoint_id = max(
        map(int, lake.checkpoint(job_name).values_of("count")), default=0
    )
    for checkpoint_id in (latest_checkpoint_id, latest_checkpoint_id + 1):
        checkpoint = lake.checkpoint(job_name) / f"count={checkpoint_id}"
        if checkpoint.remember("basis", lambda: fingerprint) == fingerprint:
            break
    if lake.gold.versions.latest():
        # The last run may have published the marts but stopped before updating their open tables.
        lake.gold.update_open_marts()
    return (
        lake.with_settings(checkpoints={job_name: checkpoint.path}),
        check_source_generation,
    )


def _create_scored_posts_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        spark, data_dir, "sentiment_events", columns=_AGGREGATION_INPUT_COLUMNS
    )
