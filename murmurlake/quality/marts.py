"""Reconcile the stored marts to detect drift caused by incremental updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import total
from murmurlake.lake import Lake
from murmurlake.operators.marts import compute_base_counts, group_key, union_marts
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.plans.increments import merge_weekly_loads
from murmurlake.sources.inputs import read_table


def reconcile_marts(
    posts: DataFrame, vocabulary: Vocabulary, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the excluded, expected and stored posts and the mismatched rows for each mart."""
    keys = [F.struct(F.lit(name).alias("mart"), group_key(name)) for name in marts]
    recomputed = compute_base_counts(posts, vocabulary).select(
        F.inline(F.array(*keys)), "sentiment", F.col("post_count").alias("recount")
    )
    comparison = (
        recomputed.unionByName(union_marts(marts), allowMissingColumns=True)
        .groupBy("mart", "group_key", "sentiment")
        .agg(total("recount").alias("recount"), total("post_count").alias("stored"))
    )
    has_sentiment = F.col("sentiment").isNotNull()
    has_key = F.col("group_key").isNotNull()
    expected_count = F.when(has_sentiment & has_key, F.col("recount")).otherwise(0)
    return comparison.groupBy("mart").agg(
        total(F.when(~has_sentiment, F.col("recount"))).alias("without_sentiment"),
        total(F.when(has_sentiment & ~has_key, F.col("recount"))).alias("without_key"),
        F.sum(expected_count).alias("expected_posts"),
        F.sum("stored").alias("stored_posts"),
        F.count_if(F.col("stored") != expected_count).alias("wrong_rows"),
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly loads into the marts, then reconcile each mart against the scored posts."""
    lake = Lake.versioned_scratch(spark, data_dir)
    posts = read_table(spark, data_dir, "sentiment_events")
    merge_weekly_loads(lake, posts)
    return reconcile_marts(posts, lake.vocabulary, lake.gold.read())
