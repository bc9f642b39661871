"""Event serialization and deserialization: one JSON object per Kafka record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.operators.json_objects import decode_utf8, with_parsed_json
from murmurlake.schemas import EVENT_SCHEMA, EVENT_FIELDS, KAFKA_POSITION_COLUMNS


def event_json() -> Column:
    """Serialize the eight event fields as single-line JSON, preserving nulls and non-ASCII text."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each Kafka record into a Bronze row. Malformed values yield all-null event fields."""
    decoded = with_parsed_json(records, "event", decode_utf8("value"), EVENT_SCHEMA)
    return decoded.select(
        "event.*", *KAFKA_POSITION_COLUMNS, F.col("timestamp").alias("kafka_timestamp")
    )
