"""Batch jobs that rebuild or backfill Silver from Bronze, and republish Bronze events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.operators.dedup import (
    EVENT_KEY,
    deduplicate_by_arrival,
    deduplicate_against_stored,
)
from murmurlake.operators.events import event_json
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.plans.loads import split_into_weekly_loads
from murmurlake.schemas import (
    DATE,
    EVENT_FIELDS,
    KAFKA_POSITION_COLUMNS,
    POST_SCHEMA,
    record,
)
from murmurlake.session import configured
from murmurlake.sources.inputs import read_table
from murmurlake.sources.tables import VersionedTable
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.sentiment import REBUILD


def rebuild(lake: Lake) -> None:
    """Overwrite Silver and the scored table by reprocessing Bronze. The result is deterministic."""
    silver = lake.versioned("tech_events")
    matched_df = lake.vocabulary.admit(lake.source("bronze_events").read())
    scorer = lake.scorer
    version = silver.overwrite(
        deduplicate_by_arrival(matched_df, lake.settings.dedup_keys)
    ).version
    lake.table("sentiment_events").overwrite(
        scorer(silver.read(version)), Batch(REBUILD, version)
    )


def insert_new_posts(
    silver: VersionedTable,
    bronze: DataFrame,
    vocabulary: Vocabulary,
    keys: Sequence[str] = EVENT_KEY,
) -> Commit | None:
    """Insert the first qualifying record of each post missing from Silver (insert-only merge).

    Idempotent, and suitable for both incremental loads and backfills of new keywords.
    """
    return silver.merge(
        deduplicate_against_stored(vocabulary.admit(bronze), silver.read(), keys)
    )


def republish(lake: Lake) -> None:
    """Republish each successfully parsed Bronze record to the topic once."""
    valid_df = (
        lake.source("bronze_events").read().dropna("all", subset=list(EVENT_FIELDS))
    )
    records = valid_df.select(*KAFKA_POSITION_COLUMNS, *EVENT_FIELDS).distinct()
    lake.topic.publish(
        records.select(*KAFKA_POSITION_COLUMNS, event_json().alias("value"))
    )


def encode_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish Bronze events and return each JSON payload with its original Kafka position."""
    lake = Lake.versioned_scratch(spark, data_dir, ["bronze_events"])
    republish(lake)
    return (
        lake.table("topic_records")
        .read()
        .select(*KAFKA_POSITION_COLUMNS, F.col("value").cast("string"))
    )


def dedup_events_by_author(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("author_id", "event_id")
) -> DataFrame:
    """Deduplicate Bronze, keeping the first row per key with its occurrence count in `copies`.

    The default key includes `author_id` because event IDs are unique only per author.
    """
    return deduplicate_by_arrival(
        read_table(spark, data_dir, "bronze_events"), keys, copies=F.count("*")
    )


def bronze_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and the scored table from all of Bronze, and return the scored table."""
    lake = Lake.versioned_scratch(spark, data_dir, ["bronze_events"])
    rebuild(lake)
    return lake.table("sentiment_events").read()


def keyword_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts added to Silver when the vocabulary grows from technologies to all keywords."""
    lake = Lake.versioned_scratch(spark, data_dir)
    bronze = read_table(spark, data_dir, "bronze_events")
    silver = lake.table("tech_events")
    old_vocabulary = lake.vocabulary.technologies_only()
    insert_new_posts(silver, bronze, old_vocabulary)
    # Posts matching the old keywords are already in Silver, so only search for the new ones.
    backfill_commit = insert_new_posts(
        silver, bronze, lake.vocabulary.without(old_vocabulary)
    )
    inserted_df = silver.read_files(
        [backfill_commit.version] if backfill_commit else []
    ).drop("version")
    return lake.vocabulary.with_keywords(inserted_df).withColumnRenamed(
        "keywords", "new_keywords"
    )


def silver_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into a copy of Silver by week; `load_week` records which load inserted a row."""
    lake = Lake.versioned_scratch(spark, data_dir)
    lake.table("tech_events").append(read_table(spark, data_dir, "tech_events"))
    silver = lake.table("tech_events", record(POST_SCHEMA, load_week=DATE))
    loads = split_into_weekly_loads(read_table(spark, data_dir, "bronze_events"))
    # Each load matches only some input partitions, so create enough for it to still use all cores.
    min_partitions = max(len(loads), 1) * spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        for week_start, load_df in loads:
            insert_new_posts(
                silver,
                load_df.withColumn("load_week", F.lit(week_start)),
                lake.vocabulary,
            )
    return silver.read()
