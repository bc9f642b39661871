"""Rescore historical posts with a different model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import share_of_group
from murmurlake.lake import Lake
from murmurlake.schemas import SCORED_POST_SCHEMA, STRING, record
from murmurlake.sources.inputs import read_table


def rescore(lake: Lake) -> DataFrame:
    """Rescore posts into a new table version with the configured scorer and report label changes.

    Earlier versions retain the old scores. The new files also store each post's previous label in
    a column outside the standard read schema, so the report needs no join between versions.
    """
    table = lake.versioned(
        "sentiment_events", record(SCORED_POST_SCHEMA, old_sentiment=STRING)
    )
    commit = table.overwrite(
        lake.scorer(table.read().withColumn("old_sentiment", F.col("sentiment")))
    )
    return summarize_label_transitions(table.read(commit.version))


def summarize_label_transitions(rescored: DataFrame) -> DataFrame:
    """Return the post count, share of the old label and mean new score per label transition."""
    counts = rescored.groupBy(
        "old_sentiment", F.col("sentiment").alias("new_sentiment")
    ).agg(
        F.count("*").alias("post_count"),
        F.avg("sentiment_score").alias("mean_new_score"),
    )
    share = share_of_group("post_count", "old_sentiment").alias("share_of_old")
    return counts.select(
        "old_sentiment", "new_sentiment", "post_count", share, "mean_new_score"
    )


def rescore_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a copy of the scored table with the configured scorer and report label changes."""
    lake = Lake.versioned_scratch(spark, data_dir)
    lake.table("sentiment_events").append(
        read_table(spark, data_dir, "sentiment_events")
    )
    return rescore(lake)
