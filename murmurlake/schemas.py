"""Schemas of the lake's tables, and the column groups that identify and order a post."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, appended to the fields of `base` if provided."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in fields.items())]
    )


LABELS = ("positive", "neutral", "negative")

# A record's Kafka position, and the sort key that determines which duplicate arrived first.
KAFKA_POSITION_COLUMNS = ("topic", "partition", "offset")
ARRIVAL_ORDER = ("kafka_timestamp", *KAFKA_POSITION_COLUMNS)

EVENT_FIELDS = (
    "event_id",
    "source",
    "author_id",
    "timestamp",
    "text",
    "language",
    "url",
    "ingested_at",
)

EVENT_SCHEMA = record(**dict.fromkeys(EVENT_FIELDS, STRING))
POST_SCHEMA = record(
    EVENT_SCHEMA, topic=STRING, partition=INT, offset=LONG, kafka_timestamp=TIMESTAMP
)
SCORE_SCHEMA = record(sentiment=STRING, sentiment_score=DOUBLE)
SCORED_POST_SCHEMA = StructType([*POST_SCHEMA, *SCORE_SCHEMA])

FEED_FILE_SCHEMA = record(file_id=LONG, landed_at=TIMESTAMP, content=STRING)
FIREHOSE_MESSAGE_SCHEMA = record(message_id=LONG, received_at=TIMESTAMP, payload=STRING)
TOPIC_RECORD_SCHEMA = record(
    topic=STRING, partition=INT, offset=LONG, timestamp=TIMESTAMP, value=BinaryType()
)
PROGRESS_REPORT_SCHEMA = record(
    run_id=STRING,
    batch_id=LONG,
    query_id=STRING,
    stage=STRING,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    inference_ms=LONG,
    input_rows=LONG,
    output_rows=LONG,
    state_rows=LONG,
    offsets=ArrayType(record(partition=INT, end_offset=LONG, latest_offset=LONG)),
    error=STRING,
)
KEYWORD_SCHEMA = record(keyword=STRING, category=STRING, technology_rank=INT)
TERM_WEIGHTS_SCHEMA = record(
    term=STRING, negative_weight=DOUBLE, neutral_weight=DOUBLE, positive_weight=DOUBLE
)
LEXICON_ENTRY_SCHEMA = record(term=STRING, language=STRING, polarity=STRING)

# The tables that hold posts: Bronze, Silver and scored Silver.
LAYER_TABLES = ("bronze_events", "tech_events", "sentiment_events")

TABLE_SCHEMAS = {
    "feed_files": FEED_FILE_SCHEMA,
    "firehose_messages": FIREHOSE_MESSAGE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "bronze_events": POST_SCHEMA,
    "tech_events": POST_SCHEMA,
    "sentiment_events": SCORED_POST_SCHEMA,
    "progress_reports": PROGRESS_REPORT_SCHEMA,
    "tech_keywords": KEYWORD_SCHEMA,
    "model_weights": TERM_WEIGHTS_SCHEMA,
    "sentiment_lexicon": LEXICON_ENTRY_SCHEMA,
}
