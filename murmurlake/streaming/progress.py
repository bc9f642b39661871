"""Monitor streams and write one report per micro-batch to the `progress_reports` table."""

import json
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import total
from murmurlake.lake import Lake
from murmurlake.schemas import PROGRESS_REPORT_SCHEMA
from murmurlake.sources.storage import create_literal_df
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, running
from murmurlake.streaming.silver import start_silver

# Spark retains progress for only the last 100 batches, so poll often enough not to miss any.
POLL_INTERVAL_SECONDS = 2
# Reports are buffered to avoid writing one small file per report.
FLUSH_INTERVAL_SECONDS = 60


class StreamSupervisor:
    """Monitors streams until they terminate, recording their progress and any errors."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._table = lake.table("progress_reports")
        self._newest_batch: dict[str, int] = {}
        self._unstored: list[dict[str, Any]] = []

    def watch(self, streams: Sequence[Stream]) -> None:
        """Block until all streams terminate. If one fails, stop the others and raise its error."""
        last_flush_time = time.monotonic()
        try:
            while active_streams := [
                stream for stream in streams if stream.query.isActive
            ]:
                with suppress(StreamingQueryException):
                    active_streams[0].query.awaitTermination(POLL_INTERVAL_SECONDS)
                if any(stream.query.exception() for stream in streams):
                    break
                self._gather(streams)
                if time.monotonic() - last_flush_time >= FLUSH_INTERVAL_SECONDS:
                    self._store()
                    last_flush_time = time.monotonic()
        finally:
            failed_streams = [stream for stream in streams if stream.query.exception()]
            for stream in streams:
                stream.query.stop()
            self._gather(streams)
            self._unstored += [
                self._failure_report(stream) for stream in failed_streams
            ]
            self._store()
        for stream in failed_streams:
            stream.wait()

    def _gather(self, streams: Sequence[Stream]) -> None:
        for stream in streams:
            for update in stream.query.recentProgress:
                progress = json.loads(update.json)
                run_id = progress["runId"]
                batch_id = progress["batchId"]
                batch_executed = "addBatch" in progress["durationMs"]
                if batch_executed and batch_id > self._newest_batch.get(run_id, -1):
                    self._newest_batch[run_id] = batch_id
                    batch_metrics = stream.measures.get(batch_id, {})
                    self._unstored.append(
                        {**build_batch_report(stream.job, progress), **batch_metrics}
                    )

    def _failure_report(self, stream: Stream) -> dict[str, Any]:
        error = stream.query.exception()
        next_batch_id = self._newest_batch.get(stream.query.runId, -1) + 1
        return {
            "run_id": stream.query.runId,
            "batch_id": max(next_batch_id, *stream.measures, 0),
            "query_id": stream.query.id,
            "stage": stream.job,
            "started_at": datetime.now(UTC),
            "error": f"{type(error).__name__}: {error}",
        }

    def _store(self) -> None:
        if self._unstored:
            reports = create_literal_df(
                self._lake.spark, self._unstored, PROGRESS_REPORT_SCHEMA
            )
            self._table.append(reports.coalesce(1))
            self._unstored = []


def run_jobs(lake: Lake, jobs: Sequence[Callable[[Lake], Stream]]) -> None:
    """Start streaming jobs in order and supervise them.

    In live mode, jobs run concurrently. Otherwise they run sequentially so that each sees the
    previous job's output; if there is no new data, no table changes.
    """
    supervisor = StreamSupervisor(lake)
    for job_group in [jobs] if lake.settings.live else [[job] for job in jobs]:
        with running(lake, job_group) as streams:
            supervisor.watch(streams)


def build_batch_report(stage: str, progress: dict[str, Any]) -> dict[str, Any]:
    """Build a `progress_reports` row from Spark's progress JSON for one batch."""
    observed_metrics = progress.get("observedMetrics", {}).values()
    state_rows = [operator["numRowsTotal"] for operator in progress["stateOperators"]]
    offsets = [
        offset
        for source in progress["sources"]
        for offset in _parse_kafka_offsets(source)
    ]
    return {
        "run_id": progress["runId"],
        "batch_id": progress["batchId"],
        "query_id": progress["id"],
        "stage": stage,
        "started_at": datetime.fromisoformat(progress["timestamp"]),
        "duration_ms": progress["durationMs"]["triggerExecution"],
        "input_rows": progress["numInputRows"],
        "state_rows": sum(state_rows) if state_rows else None,
        "offsets": offsets or None,
        **{
            name: value
            for metrics in observed_metrics
            for name, value in metrics.items()
        },
    }


def summarize_progress(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, then aggregate row counts, batch counts and durations per stage."""
    columns = ("stage", "input_rows", "output_rows", "duration_ms", "error")
    return (
        reports.select("run_id", "batch_id", *columns)
        .distinct()
        .groupBy("stage")
        .agg(
            total("input_rows").alias("input_rows"),
            total("output_rows").alias("output_rows"),
            F.count("error").alias("failed_batches"),
            F.count("*").alias("batches"),
            total("duration_ms").alias("total_ms"),
            F.coalesce(F.max("duration_ms"), F.lit(0)).alias("max_ms"),
        )
    )


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Bronze through the Silver job and summarize its progress reports."""
    replay = Replay(spark, data_dir, "bronze_events")
    try:
        replay.through(start_silver)
    finally:
        StreamSupervisor(replay.lake).watch(replay.streams)
    return summarize_progress(replay.lake.table("progress_reports").read())


def _parse_kafka_offsets(source: dict[str, Any]) -> list[dict[str, int | None]]:
    """Extract per-partition offsets from a source's progress. Non-Kafka sources yield none."""
    end_offsets = source.get("endOffset")
    latest_offsets = source.get("latestOffset") or {}
    if not isinstance(end_offsets, dict):
        return []
    return [
        {
            "partition": int(partition),
            "end_offset": end_offset,
            "latest_offset": latest_offsets.get(topic, {}).get(partition),
        }
        for topic, partition_offsets in end_offsets.items()
        if isinstance(partition_offsets, dict)
        for partition, end_offset in partition_offsets.items()
    ]
