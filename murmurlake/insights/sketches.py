"""Approximate author metrics, using fixed-size sketches to avoid shuffling every author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from murmurlake.functions.dates import utc_date
from murmurlake.lake import Lake
from murmurlake.operators.frequent import find_frequent_values
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.schemas import DATE, LONG, STRING, record
from murmurlake.sources.inputs import read_table

# HyperLogLog with 2 ** 14 registers: a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14

DAILY_SKETCH_SCHEMA = record(
    technology=STRING, day=DATE, post_count=LONG, authors=BinaryType()
)


def build_daily_author_sketches(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the post count and an HLL sketch of authors per technology and ingestion date."""
    mentions = vocabulary.mentions(posts.filter("author_id IS NOT NULL"))
    mentions = mentions.withColumns(
        {"day": utc_date("kafka_timestamp"), "author": F.xxhash64("author_id")}
    )
    return mentions.groupBy("technology", "day").agg(
        F.count("*").alias("post_count"),
        F.hll_sketch_agg("author", REGISTER_BITS).alias("authors"),
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Roll up posts and approximate distinct authors per technology by day, week and overall."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)",
    )
    merged = periods.groupBy("technology", "grain", "period").agg(
        F.coalesce("period", F.min("day")).alias("period_start"),
        F.sum("post_count").alias("post_count"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
    )
    return merged.drop("period")


def find_heavy_hitter_authors(posts: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find authors with roughly `min_share` of all rows or more, with row counts within 0.03%."""
    heavy_hitters = find_frequent_values(posts, F.col("author_id"), min_share)
    return heavy_hitters.toDF("author_id", "approx_rows", "total_rows")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per technology and use them to estimate distinct authors."""
    lake = Lake.scratch(spark, data_dir)
    table = lake.table("author_sketches", DAILY_SKETCH_SCHEMA)
    posts = read_table(spark, data_dir, "sentiment_events")
    table.overwrite(build_daily_author_sketches(posts, lake.vocabulary))
    return estimate_distinct_authors(table.read())


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the authors that account for a large share of Bronze events."""
    return find_heavy_hitter_authors(read_table(spark, data_dir, "bronze_events"))
