"""Parsing and normalization of raw feed messages into post events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.functions.dates import format_utc_timestamp
from murmurlake.operators.json_objects import with_parsed_json
from murmurlake.schemas import LONG, STRING, STRINGS, record

# The `source` value for events, and the feed's record type and collection name for posts.
FEED_NAME = "bluesky"
POST_TYPE = "app.bsky.feed.post"

# Record keys are only unique per author, so posts need a composite key.
POST_KEY = ("author_id", "event_id")

_RECORD_SCHEMA = record(
    **{"$type": STRING},
    createdAt=STRING,
    text=STRING,
    langs=STRINGS,
    reply=record(parent=record(uri=STRING)),
)
MESSAGE_SCHEMA = record(
    did=STRING,
    time_us=LONG,
    kind=STRING,
    commit=record(
        operation=STRING, collection=STRING, rkey=STRING, record=_RECORD_SCHEMA
    ),
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace `payload` with the struct `message`, which is null for a malformed payload."""
    return with_parsed_json(messages, "message", F.col("payload"), MESSAGE_SCHEMA).drop(
        "payload"
    )


def ingest_outcome() -> Column:
    """Label a parsed message 'published', or with the first ingest filter that rejects it."""
    return F.expr(f"""CASE
        WHEN message IS NULL THEN 'malformed'
        WHEN message.kind IS DISTINCT FROM 'commit' THEN 'not_commit'
        WHEN message.commit.operation IS DISTINCT FROM 'create' THEN 'not_create'
        WHEN message.commit.record.`$type` IS DISTINCT FROM '{POST_TYPE}' THEN 'not_post'
        WHEN coalesce(message.commit.record.text, '') = '' THEN 'no_text'
        ELSE 'published' END""")


def normalize_messages(
    messages: DataFrame, ingested_at: Column, feed_name: str = FEED_NAME
) -> DataFrame:
    """Return one event, with its `message_id`, per message creating a post with non-empty text."""
    posts = parse_messages(messages).filter(ingest_outcome() == "published")
    return posts.select(
        "message_id",
        F.col("message.commit.rkey").alias("event_id"),
        F.lit(feed_name).alias("source"),
        F.col("message.did").alias("author_id"),
        F.col("message.commit.record.createdAt").alias("timestamp"),
        F.col("message.commit.record.text").alias("text"),
        F.get("message.commit.record.langs", 0).alias("language"),
        F.lit(None).cast(STRING).alias("url"),
        format_utc_timestamp(ingested_at).alias("ingested_at"),
    )


def extract_post_changes(messages: DataFrame) -> DataFrame:
    """Extract post create, update and delete events that have a non-null key and `time_us`."""
    post_commits = parse_messages(messages).filter(
        (F.col("message.kind") == "commit")
        & (F.col("message.commit.collection") == POST_TYPE)
    )
    changes = post_commits.selectExpr(
        "message.did AS author_id",
        "message.commit.rkey AS event_id",
        "message.commit.operation",
        "message.time_us",
        "message.commit.record.createdAt AS timestamp",
        "message.commit.record.text",
        "message_id",
    )
    supported_changes = changes.filter(
        F.col("operation").isin("create", "update", "delete")
    )
    return supported_changes.dropna(subset=[*POST_KEY, "time_us"])
