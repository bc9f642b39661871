"""Exactly-once recovery check: crash Bronze and Silver between write and checkpoint commit."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from murmurlake.lake import Lake
from murmurlake.settings import VERSIONED_FORMAT
from murmurlake.sources.tables import VersionedTable
from murmurlake.sources.versions import Batch
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream
from murmurlake.streaming.silver import count_rows_per_event, start_silver


class PlannedStop(Exception):
    """Raised to fail a stream deliberately during a recovery drill."""


class _CrashingTable(VersionedTable):
    def append(self, df: DataFrame, batch_key: Batch | None = None) -> None:
        super().append(df, batch_key)
        raise PlannedStop(
            "recovery drill: the batch is written but not recorded as done"
        )


class _CrashingLake(Lake):
    def table(self, name: str, schema: StructType | None = None) -> VersionedTable:
        table = super().table(name, schema)
        return _CrashingTable(table.folder, table.schema, table.partitions)


def crash_after_first_write(lake: Lake, start_job: Callable[[Lake], Stream]) -> None:
    """Run a job and crash it after its first append, before the checkpoint commits the batch."""
    try:
        start_job(_CrashingLake(lake.spark, lake.settings)).wait()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event id in Bronze and Silver, restarting both jobs for each replay batch.

    In the second batch, each stream also crashes between the write and the checkpoint commit, which
    Spark logs as an error. The counts must match those of an uninterrupted run.
    """
    replay = Replay(spark, data_dir, "topic_records", table_format=VERSIONED_FORMAT)
    lake = replay.lake
    for commit in replay:
        for start_job in (start_bronze, start_silver):
            if commit.version == 1:
                crash_after_first_write(lake, start_job)
            start_job(lake).wait()
    return count_rows_per_event(
        bronze_rows=lake.table("bronze_events").read(),
        silver_rows=lake.table("tech_events").read(),
    )
