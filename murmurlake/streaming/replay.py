"""Replay a stored table through streaming jobs in arrival order."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.settings import VERSIONED_FORMAT, InputSource
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import create_scratch_folder
from murmurlake.sources.tables import VersionedTable
from murmurlake.sources.versions import Commit
from murmurlake.streaming.runner import Stream, running

NUM_DELIVERIES = 3

_ARRIVAL_COLUMN_BY_TABLE = {
    "firehose_messages": "message_id",
    "topic_records": "timestamp",
}


def append_in_batches(
    df: DataFrame,
    table: VersionedTable,
    order_column: str,
    deliveries: int = NUM_DELIVERIES,
) -> Iterator[Commit]:
    """Append `df` to a table in `deliveries` batches of similar size, yielding after each commit.

    Rows are range-partitioned on the timestamp or numeric `order_column` but not sorted, since each
    range is one micro-batch, where order does not matter. Some batches are empty if there are too
    few rows or distinct values.
    """
    is_timestamp = dict(df.dtypes)[order_column] == "timestamp"
    order_key = F.unix_micros(order_column) if is_timestamp else F.col(order_column)
    percentiles = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        percentiles
        and df.agg(F.percentile_approx(order_key, percentiles, 100)).first()[0]
    )
    batch_index = sum(
        ((order_key > bound).cast("int") for bound in bounds or ()), F.lit(0)
    )
    return table.append_in_parts(df, batch_index, at_least=range(deliveries))


class Replay:
    """Replays one table from `data_dir` into a scratch lake in batches.

    If the jobs read only some columns, pass `columns` to avoid copying the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        *,
        columns: Sequence[str] = ("*",),
        deliveries: int = NUM_DELIVERIES,
        **settings,
    ):
        self._copy = create_scratch_folder(spark)
        self.lake = Lake.scratch(spark, data_dir, max_bytes_per_batch=0, **settings)
        inputs = {
            **self.lake.settings.inputs,
            name: InputSource(self._copy.path, VERSIONED_FORMAT),
        }
        self.lake = self.lake.with_settings(inputs=inputs)
        table = VersionedTable(self._copy, TABLE_SCHEMAS[name])
        source_df = read_table(spark, data_dir, name).select(*columns).to(table.schema)
        order_column = _ARRIVAL_COLUMN_BY_TABLE.get(name, "kafka_timestamp")
        self._deliveries = append_in_batches(source_df, table, order_column, deliveries)
        self.streams: list[Stream] = []

    def __iter__(self) -> Iterator[Commit]:
        """Append each batch and yield its commit, then discard the temporary copy of the table."""
        yield from self._deliveries
        self._copy.discard()

    def through(self, *jobs: Callable[[Lake], Stream]) -> Lake:
        """Run the jobs, waiting for each in turn to process a batch before appending the next."""
        with running(
            self.lake.with_settings(live=True, refresh_seconds=0), jobs
        ) as self.streams:
            for _ in self._deliveries:
                for stream in self.streams:
                    stream.query.processAllAvailable()
        self._copy.discard()
        return self.lake
