"""Post arrival latency metrics and late-data analysis for tuning stream watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    parse_iso_timestamp,
)
from murmurlake.functions.measures import divide_or_zero
from murmurlake.operators.columns import compute_once
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.percentiles import summarize_with_percentile
from murmurlake.schemas import KAFKA_POSITION_COLUMNS
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

PERCENTILES = (50, 90, 95, 99)
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

CANDIDATE_WATERMARK_DELAYS = (10, 60, 600, 3600, 86_400, 604_800)


def compute_stage_latencies(posts: DataFrame) -> DataFrame:
    """Compute exact daily latency stats in microseconds for each stage from creation to arrival.

    The median requires multiple passes, so timestamps are parsed once and the latencies are
    materialized as integers.
    """
    timestamps = posts.select(
        utc_date("kafka_timestamp").alias("arrival_date"),
        F.unix_micros(parse_iso_timestamp("timestamp")).alias("written"),
        F.unix_micros(parse_iso_timestamp("ingested_at")).alias("ingested"),
        F.unix_micros("kafka_timestamp").alias("arrived"),
    )
    latencies = timestamps.selectExpr(
        "arrival_date", "arrived - ingested AS transport", "arrived - written AS total"
    )
    stage_latencies = (
        save(latencies)
        .frame.withColumn("source", F.expr("total - transport"))
        .unpivot("arrival_date", ["source", "transport", "total"], "leg", "latency")
        .filter("latency IS NOT NULL")
    )
    is_negative = (F.col("latency") < 0).cast("long")
    return summarize_with_percentile(
        stage_latencies, ["arrival_date", "leg"], "latency", 50, below_zero=is_negative
    ).selectExpr(
        "arrival_date",
        "leg",
        "count AS measured",
        "below_zero",
        "min AS min_us",
        "percentile AS median_us",
        "max AS max_us",
        "mean AS mean_us",
    )


def estimate_latency_percentiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily creation-to-arrival latency percentiles using one small sketch per day."""
    latency = micros_between(parse_iso_timestamp("timestamp"), "kafka_timestamp")
    with_latency = compute_once(posts, "latency", latency).filter("latency IS NOT NULL")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("latency", fractions, SKETCH_ACCURACY)
    daily_stats = with_latency.groupBy(
        utc_date("kafka_timestamp").alias("arrival_date")
    ).agg(
        F.count("*").alias("measured"),
        F.min("latency").alias("lowest"),
        F.max("latency").alias("highest"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
    )
    # Clamp to [min, max]: the sketch stores doubles, which can round centuries-long latencies out of range.
    return daily_stats.select(
        "*", F.explode("estimates").alias("percentile", "estimate")
    ).selectExpr(
        "arrival_date",
        "percentile",
        "measured",
        "least(greatest(estimate, lowest), highest) AS latency_us",
    )


def compute_lateness_profile(
    posts: DataFrame, watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the posts and duplicates a stream would miss at each watermark delay (in seconds)."""
    arrivals = (
        posts.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    has_late_duplicate = (
        micros_between("first_seen", "last_seen")
        > min(watermark_delays) * MICROS_PER_SECOND
    )
    first_seen_lookup = save(arrivals.filter(has_late_duplicate).drop("last_seen"))

    latency = micros_between(parse_iso_timestamp("timestamp"), "kafka_timestamp")
    records = posts.select(
        *KAFKA_POSITION_COLUMNS, "event_id", "kafka_timestamp", latency.alias("late")
    )
    records = join_lookup(
        records.distinct(), first_seen_lookup, ["event_id"], how="left"
    )
    records = records.withColumn(
        "again", micros_between("first_seen", "kafka_timestamp")
    )
    counts_per_delay = (
        F.expr(
            f"struct({delay} AS delay_seconds,"
            f" count_if(late > {delay * MICROS_PER_SECOND}) AS late_rows,"
            f" count_if(again > {delay * MICROS_PER_SECOND}) AS late_duplicates)"
        )
        for delay in watermark_delays
    )
    totals = records.agg(
        F.count("late").alias("timed_rows"), F.array(*counts_per_delay).alias("delays")
    )
    late_share = divide_or_zero("late_rows", "timed_rows").alias("late_share")
    return totals.select("timed_rows", F.inline("delays")).select(
        "delay_seconds", "timed_rows", "late_rows", late_share, "late_duplicates"
    )


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze's daily creation-to-ingestion, ingestion-to-broker and end-to-end latency."""
    return compute_stage_latencies(read_table(spark, data_dir, "bronze_events"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Bronze's daily median and tail latency in a single pass with bounded memory."""
    return estimate_latency_percentiles(read_table(spark, data_dir, "bronze_events"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data each candidate watermark delay would have missed in Bronze's history."""
    return compute_lateness_profile(read_table(spark, data_dir, "bronze_events"))
