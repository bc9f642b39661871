"""Tests for the Kafka jobs, using a fake data source in place of the Kafka connector."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from murmurlake.schemas import TOPIC_RECORD_SCHEMA
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.ingest import start_ingest
from tests.support import MONDAY, add, catch_up, messages, payload, values


class FileBroker(DataSource):
    """Fake broker storing topics as line-delimited files in the directory set as its address."""

    @classmethod
    def name(cls):
        return "file_broker"

    def schema(self):
        return TOPIC_RECORD_SCHEMA

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>"
        return Producer(self._log(self.options["topic"]))

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        return Consumer(self._log(self.options["subscribe"]))

    def _log(self, topic):
        assert self.options["kafka.client.id"] == "tests"
        return Path(self.options["kafka.bootstrap.servers"]) / topic


class Producer(DataSourceWriter):
    def __init__(self, log_path):
        self.log = log_path

    def write(self, rows):
        with self.log.open("ab") as file:
            file.writelines(row.value + b"\n" for row in rows)
        return WriterCommitMessage()


class Consumer(SimpleDataSourceStreamReader):
    def __init__(self, log_path):
        self.log = log_path

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        lines = self.log.read_bytes().splitlines()
        rows = [
            (self.log.name, 0, offset, MONDAY, line)
            for offset, line in enumerate(lines)
        ]
        return iter(rows[start["next"] :]), {"next": len(rows)}


@pytest.fixture
def lake_with_broker(spark, lake, tmp_path):
    spark.dataSource.register(FileBroker)
    lake = lake.with_settings(
        bootstrap_servers=str(tmp_path), kafka_options={"kafka.client.id": "tests"}
    )
    lake.topic = replace(lake.topic, format=FileBroker.name())
    return lake


def test_events_are_routed_through_configured_broker(lake_with_broker):
    lake = lake_with_broker
    add(lake, "firehose_messages", messages([payload("a", "é\n"), "{}"]))
    catch_up(lake, start_ingest)
    catch_up(lake, start_bronze)
    bronze = lake.table("bronze_events").read()
    assert values(bronze, "event_id", "text", "topic") == [
        ("a", "é\n", "social-events")
    ]
    assert lake.table("topic_records").versions.latest() is None
