"""Start streaming jobs with checkpoints, triggers and idempotent writes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from murmurlake.lake import Lake
from murmurlake.session import configured
from murmurlake.sources.tables import LakeTable, VersionedTable
from murmurlake.sources.versions import Batch, Commit, VersionLog

# Keep state that grows with the data off-heap in RocksDB, and checkpoint only its changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_RETAINED_BATCHES = 1000


@dataclass(frozen=True)
class Stream:
    """A started streaming job and the metrics of its recent batches, keyed by batch id."""

    job: str
    query: StreamingQuery
    measures: Mapping[int, Mapping[str, int]]

    def wait(self) -> None:
        """Block until the stream terminates, and raise its error if it failed."""
        self.query.awaitTermination()


def observe_metrics(df: DataFrame, **measures: Column) -> DataFrame:
    """Attach per-batch aggregates to a stream as observed metrics in its progress reports."""
    return df.observe(
        "+".join(measures), *(measures[name].alias(name) for name in measures)
    )


def start_append_stream(
    lake: Lake,
    job_name: str,
    df: DataFrame,
    table: LakeTable,
    tuning: Mapping[str, str] | None = None,
) -> Stream:
    """Append a stream to a table idempotently, so a retried batch creates no duplicates."""
    if isinstance(table, VersionedTable):
        return start_stream(
            lake, job_name, df, table.append, done=table.versions, tuning=tuning
        )
    writer = table.sink(
        observe_metrics(df, output_rows=F.count("*")), lake.checkpoint(job_name)
    )
    return Stream(job_name, _start(lake, job_name, writer, None, tuning), {})


def start_stream(
    lake: Lake,
    job_name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], Commit | None],
    *,
    mode: str = "append",
    done: VersionLog | None = None,
    every_seconds: float | None = None,
    tuning: Mapping[str, str] | None = None,
) -> Stream:
    """Start a query that calls `write_batch` with each micro-batch and its idempotency key.

    Stateful jobs pass `done`, the version log of the table that `write_batch` commits last.
    `tuning` holds Spark settings for this stream only; explicit session settings take precedence.
    """
    # The query id is tied to the checkpoint, so it has the same lifetime as the batch ids.
    query_id: Future[str] = Future()
    metrics_by_batch: dict[int, dict[str, int]] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = Batch(f"{job_name}:{query_id.result()}", batch_id)
        metrics_by_batch.pop(batch_id - _MAX_RETAINED_BATCHES, None)
        batch_metrics = metrics_by_batch.setdefault(batch_id, {})
        if done and done.holds(batch_key):
            # The batch was written before a crash, but its state still has to be rebuilt.
            batch_df.write.format("noop").mode("append").save()
            commit = done.last_by(batch_key.writer)
        else:
            commit = write_batch(batch_df, batch_key)
        batch_metrics["output_rows"] = commit.rows_added if commit else 0

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    query = _start(lake, job_name, writer, every_seconds, tuning)
    query_id.set_result(query.id)
    return Stream(job_name, query, metrics_by_batch)


@contextmanager
def running(
    lake: Lake, jobs: Iterable[Callable[[Lake], Stream]]
) -> Iterator[list[Stream]]:
    """Start jobs in order, and stop them all when the context exits or one fails to start."""
    streams = []
    try:
        for start_job in jobs:
            streams.append(start_job(lake))
        yield streams
    finally:
        for stream in streams:
            stream.query.stop()


def _start(
    lake: Lake,
    job_name: str,
    writer: DataStreamWriter,
    every_seconds: float | None,
    tuning: Mapping[str, str] | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", lake.checkpoint(job_name).path)
    if lake.settings.live:
        trigger_seconds = (
            lake.settings.trigger_seconds if every_seconds is None else every_seconds
        )
        writer = writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    with configured(lake.spark, _build_stream_conf(lake, tuning or {})):
        return writer.start()


def _build_stream_conf(lake: Lake, tuning: Mapping[str, str]) -> dict[str, str]:
    spark = lake.spark
    defaults = {
        # State partitions are not coalesced at runtime, so match the cluster's parallelism.
        _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        # An idle stream would otherwise list its input folder a hundred times a second.
        "spark.sql.streaming.pollingDelay": "100ms",
        # No job emits rows when the watermark advances; the next non-empty batch evicts old state.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **tuning,
    }
    conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if lake.settings.state_partitions:
        conf[_SHUFFLE_PARTITIONS_KEY] = str(lake.settings.state_partitions)
    return conf
