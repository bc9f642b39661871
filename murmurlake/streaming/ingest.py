"""Ingest job: publishes landed feed messages to the topic as post events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.operators.events import decode_records, event_json
from murmurlake.operators.firehose import normalize_messages
from murmurlake.schemas import EVENT_FIELDS
from murmurlake.sources.topics import to_broker_records
from murmurlake.streaming.runner import Stream, start_append_stream, start_stream


def start_ingest(lake: Lake) -> Stream:
    """Publish one keyless JSON record per new post. File-backed topics use message ids as offsets."""
    records = normalize_messages(
        lake.stream("firehose_messages", "ingest"), F.current_timestamp()
    ).select(
        F.lit(lake.settings.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("message_id").alias("offset"),
        event_json().alias("value"),
    )
    if lake.settings.bootstrap_servers:
        return start_stream(lake, "ingest", records, lake.topic.publish)
    if "topic_records" in lake.settings.inputs:
        raise ValueError("The topic is configured as an input, which is only read")
    return start_append_stream(
        lake, "ingest", to_broker_records(records), lake.table("topic_records")
    )


def firehose_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over the stored firehose, then decode and return the published events."""
    lake = Lake.scratch(spark, data_dir, ["firehose_messages"])
    start_ingest(lake).wait()
    return decode_records(lake.table("topic_records").read()).select(*EVENT_FIELDS)
