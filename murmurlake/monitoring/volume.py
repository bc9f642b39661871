"""Volume metrics: daily anomalies, partition throughput and row counts per layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR, utc_date, utc_floor
from murmurlake.functions.measures import share_of_group, total
from murmurlake.functions.text import is_blank, string_array
from murmurlake.operators.vocabulary import Vocabulary, read_vocabulary
from murmurlake.schemas import ARRIVAL_ORDER
from murmurlake.sources.inputs import read_table


def detect_volume_anomalies(
    posts: DataFrame, baseline_days: int = 7, z_threshold: float = 3
) -> DataFrame:
    """Flag daily row counts that deviate from a trailing baseline. Missing days count as 0."""
    date_window = Window.orderBy("arrival_date")
    daily_counts = posts.groupBy(
        utc_date("kafka_timestamp").alias("arrival_date")
    ).count()
    fill_end_date = F.coalesce(
        F.lead("arrival_date").over(date_window) - 1, "arrival_date"
    )
    gap_filled_counts = (
        daily_counts.select(
            "count", F.sequence("arrival_date", fill_end_date).alias("days")
        )
        .select("count", F.posexplode("days").alias("days_after", "arrival_date"))
        .selectExpr("arrival_date", "if(days_after = 0, count, 0) AS row_count")
    )
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    with_baseline = gap_filled_counts.withColumns(
        {
            "baseline_mean": F.when(
                has_baseline, F.avg("row_count").over(baseline_window)
            ),
            "baseline_stddev": F.when(
                has_baseline, F.stddev_samp("row_count").over(baseline_window)
            ),
        }
    )
    deviation = F.col("row_count") - F.col("baseline_mean")
    stddev = F.col("baseline_stddev")
    return with_baseline.withColumns(
        {
            "z_score": F.try_divide(deviation, stddev),
            "is_anomaly": F.coalesce(
                F.abs(deviation) > z_threshold * stddev, F.lit(False)
            ),
        }
    )


def compute_layer_funnel(bronze: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the rows remaining after each step from Bronze to the technology mart, per arrival day.

    Keyword matching runs once. Eligible rows are pre-aggregated by day and id, and all others by
    day only, so each id contributes at most one row per day to the deduplication window.
    """
    has_text = ~is_blank("text")
    is_eligible = has_text & F.col("keyword").isNotNull()
    is_technology = F.array_contains(
        string_array(vocabulary.technologies), F.col("keyword")
    )
    first_arrival = F.min(
        F.struct(*ARRIVAL_ORDER, is_technology.alias("is_technology"))
    )
    groups = vocabulary.with_keyword(bronze).groupBy(
        utc_date("kafka_timestamp").alias("arrival_date"),
        is_eligible.alias("admitted"),
        F.when(is_eligible, F.col("event_id")).alias("event_id"),
    )
    groups = groups.agg(
        F.count("*").alias("rows"),
        F.count_if(has_text).alias("texts"),
        first_arrival.alias("first"),
    )
    first_seen_date = F.min("arrival_date").over(
        Window.partitionBy("admitted", "event_id")
    )
    groups = groups.withColumn(
        "new", F.col("admitted") & (F.col("arrival_date") == first_seen_date)
    )
    return groups.groupBy("arrival_date").agg(
        F.sum("rows").alias("bronze_rows"),
        F.sum("texts").alias("text_rows"),
        total(F.when(F.col("admitted"), F.col("rows"))).alias("tech_rows"),
        F.count_if("new").alias("silver_rows"),
        F.expr("count_if(new AND first.is_technology) AS technology_rows"),
    )


def compute_partition_throughput(records: DataFrame) -> DataFrame:
    """Compute records, bytes, peak records per minute and topic share per partition and UTC hour."""
    value_bytes = F.coalesce(F.length("value"), F.lit(0)).cast("long")
    minute_stats = records.groupBy(
        "topic", "partition", utc_floor("timestamp", 60).alias("minute")
    ).agg(
        F.count("*").alias("records"),
        F.sum(value_bytes).alias("bytes"),
        F.max(value_bytes).alias("largest"),
    )
    hour_start = utc_floor("minute", SECONDS_PER_HOUR).alias("hour_start")
    hourly_stats = minute_stats.groupBy("topic", "partition", hour_start).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("max_bytes"),
        F.max("records").alias("peak_minute_records"),
    )
    return hourly_stats.withColumn(
        "partition_share", share_of_group("records", "topic", "hour_start")
    )


def dq_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which Bronze's volume deviates from the preceding week's baseline."""
    return detect_volume_anomalies(read_table(spark, data_dir, "bronze_events"))


def layer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts for each layer from Bronze to the technology mart."""
    bronze = read_table(spark, data_dir, "bronze_events")
    return compute_layer_funnel(bronze, read_vocabulary(spark, data_dir))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's hourly throughput and partition skew."""
    return compute_partition_throughput(read_table(spark, data_dir, "topic_records"))
