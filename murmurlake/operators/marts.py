"""Definitions of the four Gold marts, shared by the batch, incremental and streaming jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmurlake.functions.dates import utc_date, parse_local_date
from murmurlake.operators.columns import compute_once
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.schemas import DATE, LONG, STRING, record

# Each mart counts posts by sentiment and by these dimension columns.
MARTS = {
    "sentiment_summary": record(),
    "sentiment_by_language": record(language=STRING),
    "sentiment_over_time": record(event_date=DATE),
    "technology_trends": record(technology=STRING),
}

# Aggregate function applied to each measure during a rollup.
_ROLLUP_AGGREGATES = {"post_count": F.sum, "first_week": F.min, "last_week": F.max}


def mart_schema(name: str, include_weeks: bool = False) -> StructType:
    schema = record(MARTS[name], sentiment=STRING, post_count=LONG)
    return record(schema, first_week=DATE, last_week=DATE) if include_weeks else schema


def with_event_date(posts: DataFrame) -> DataFrame:
    """Add `event_date`: the post's date in the author's local time, or null if unparseable."""
    return compute_once(posts, "event_date", parse_local_date("timestamp"))


def compute_base_counts(
    posts: DataFrame, vocabulary: Vocabulary, *extra_keys: str
) -> DataFrame:
    """Count posts by event date, language, technology and sentiment, including null groups.

    Every mart is a rollup of these counts, so the posts only need to be scanned once.
    """
    enriched_df = vocabulary.with_technology(with_event_date(posts))
    grouped = enriched_df.groupBy(
        *extra_keys, "event_date", "language", "technology", "sentiment"
    )
    return grouped.agg(F.count("*").alias("post_count"))


def compute_daily_counts(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute base counts per `arrival_date`.

    `covered` is a copy of `post_count` that tells incremental loads what is already counted.
    """
    dated_df = posts.withColumn("arrival_date", utc_date("kafka_timestamp"))
    return compute_base_counts(dated_df, vocabulary, "arrival_date").withColumn(
        "covered", F.col("post_count")
    )


def roll_up(counts: DataFrame, name: str) -> DataFrame:
    """Aggregate counts to a mart's grain, dropping rows with a null dimension or sentiment."""
    keys = [*MARTS[name].names, "sentiment"]
    agg_exprs = [
        agg_func(measure).alias(measure)
        for measure, agg_func in _ROLLUP_AGGREGATES.items()
        if measure in counts.columns
    ]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return counts.filter(keys_not_null).groupBy(*keys).agg(*agg_exprs)


def build_mart_from_posts(posts: DataFrame, name: str) -> DataFrame:
    """Build a mart from posts that already have its dimension, reading only required columns."""
    return roll_up(posts.withColumn("post_count", F.lit(1)), name)


def group_key(name: str) -> Column:
    """Return a mart's dimension as a string column, or 'all' for the summary, which has none."""
    keys = MARTS[name].names
    return (F.col(keys[0]).cast(STRING) if keys else F.lit("all")).alias("group_key")


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts, with each mart's name in `mart` and its dimension in `group_key`."""
    aligned_dfs = (
        mart.select(F.lit(name).alias("mart"), group_key(name), "*").drop(
            *MARTS[name].names
        )
        for name, mart in marts.items()
    )
    return reduce(DataFrame.unionByName, aligned_dfs)
