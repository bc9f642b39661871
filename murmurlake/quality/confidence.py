"""Distribution of model confidence scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.sources.inputs import read_table


def build_score_histogram(posts: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Build an equal-width histogram of confidence scores over [0, 1] per language and label."""
    valid_posts = posts.filter(
        "sentiment IS NOT NULL AND sentiment_score BETWEEN 0 AND 1"
    )
    bucket = F.least(
        F.floor(F.col("sentiment_score") * num_buckets), F.lit(num_buckets - 1)
    )
    counts = valid_posts.groupBy(
        "language", "sentiment", bucket.cast("int").alias("bucket")
    ).agg(
        F.count("*").alias("post_count"), F.avg("sentiment_score").alias("mean_score")
    )
    window = Window.partitionBy("language", "sentiment")
    count_sum = F.sum("post_count")
    share = count_sum.over(window.orderBy("bucket")) / count_sum.over(window)
    return counts.withColumn("cumulative_share", share)


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of stored confidence scores per language and label."""
    return build_score_histogram(read_table(spark, data_dir, "sentiment_events"))
