"""The topic between ingestion and Bronze, backed by either Kafka or a folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.schemas import TOPIC_RECORD_SCHEMA
from murmurlake.sources.storage import Folder
from murmurlake.sources.tables import ExternalTable, VersionedTable
from murmurlake.sources.versions import Batch, Commit


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    name: str
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def subscribe(self, checkpoint: Folder, starting_offsets: str) -> DataFrame:
        """Stream the topic's records. `starting_offsets` only applies to an empty checkpoint."""
        reader = self.spark.readStream.format(self.format).options(**self._connection())
        records_df = reader.options(
            subscribe=self.name, startingOffsets=starting_offsets
        ).load()
        return records_df.select(*TOPIC_RECORD_SCHEMA.names)

    def publish(self, records_df: DataFrame, batch: Batch | None = None) -> None:
        """Publish each `value` without a key. Delivery is at-least-once; Silver deduplicates."""
        writer = records_df.select(F.col("value").cast("binary")).write.format(
            self.format
        )
        writer.options(**self._connection(), topic=self.name).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a table of keyless, Kafka-style records."""

    table: VersionedTable | ExternalTable
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, checkpoint: Folder, starting_offsets: str) -> DataFrame:
        """Stream the topic's records. `starting_offsets` only applies to an empty checkpoint."""
        if starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                "A folder can only be read from its 'earliest' or 'latest' records"
            )
        initial_offsets = checkpoint.remember(
            "starting-offsets", lambda: starting_offsets
        )
        return self.table.read_stream(
            checkpoint, self.options, initial_offsets == "latest"
        )

    def publish(
        self, records_df: DataFrame, batch: Batch | None = None
    ) -> Commit | None:
        """Append each `value` exactly once, with its publish timestamp.

        A folder does not assign offsets, so records must include `topic`, `partition` and `offset`.
        """
        if not isinstance(self.table, VersionedTable):
            raise ValueError(
                f"A batch job can't add to {self.name}, which isn't a versioned table"
            )
        return self.table.append(to_broker_records(records_df), batch)


def to_broker_records(records_df: DataFrame) -> DataFrame:
    """Cast `value` to binary and add a publish timestamp to match the Kafka record format."""
    binary_value = F.col("value").cast("binary")
    return records_df.withColumns(
        {"timestamp": F.current_timestamp(), "value": binary_value}
    )
