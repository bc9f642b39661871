"""Stream health metrics computed from deduplicated progress reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR, utc_date, utc_floor
from murmurlake.operators.percentiles import summarize_with_percentile
from murmurlake.sources.inputs import read_table

REFRESH_INTERVAL_MS = 10_000


def compute_daily_lag(reports: DataFrame) -> DataFrame:
    """Compute the max, mean and latest consumer lag per stream, partition and day."""
    offset_reports = _deduplicate_reports(
        reports.filter("size(offsets) > 0"), "query_id", "started_at", "offsets"
    )
    readings = offset_reports.select(
        "query_id", "started_at", F.inline("offsets")
    ).dropna()
    readings = readings.withColumn(
        "lag", F.expr("greatest(latest_offset - end_offset, 0)")
    )
    report_date = utc_date("started_at").alias("report_date")
    return readings.groupBy("query_id", "partition", report_date).agg(
        F.count("*").alias("readings"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.max(F.struct("started_at", "lag"))["lag"].alias("last_lag"),
    )


def summarize_batch_durations(
    reports: DataFrame, interval_ms: int = REFRESH_INTERVAL_MS
) -> DataFrame:
    """Summarize durations and `interval_ms` overruns of successful batches per stage and day."""
    succeeded = reports.filter("error IS NULL AND duration_ms IS NOT NULL")
    succeeded = succeeded.withColumn("report_date", utc_date("started_at"))
    group_keys = ["stage", "report_date"]
    has_inference = "inference_ms IS NOT NULL AND input_rows > 0"
    daily_stats = summarize_with_percentile(
        _deduplicate_reports(
            succeeded, *group_keys, "duration_ms", "inference_ms", "input_rows"
        ),
        group_keys,
        "duration_ms",
        95,
        input_rows=F.expr("coalesce(input_rows, 0)"),
        overruns=(F.col("duration_ms") > interval_ms).cast("long"),
        model_ms=F.expr(f"if({has_inference}, inference_ms, 0)"),
        model_rows=F.expr(f"if({has_inference}, input_rows, 0)"),
    )
    return daily_stats.selectExpr(
        *group_keys,
        "count AS batches",
        "input_rows",
        "mean AS mean_ms",
        "percentile AS p95_ms",
        "max AS max_ms",
        "overruns",
        "try_divide(model_ms, model_rows) AS inference_ms_per_row",
    )


def compute_failure_downtime(reports: DataFrame) -> DataFrame:
    """Return each failed batch with its stream's next success time and the downtime until then.

    Reports are bucketed by hour so that no task sorts a stream's full history. The next success
    is looked up within the failure's hour, falling back to the earliest success in a later hour.
    """
    hour_keys = ["query_id", "hour"]
    attempts = reports.withColumns(
        {
            "hour": utc_floor("started_at", SECONDS_PER_HOUR),
            "error_kind": F.substring_index("error", ":", 1),
            "success": F.when(F.col("error").isNull(), F.col("started_at")),
        }
    )
    later_hours_window = Window.partitionBy("query_id").orderBy(F.desc("hour"))
    later_hours_window = later_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_successes = attempts.groupBy(*hour_keys).agg(
        F.min("success").alias("success")
    )
    hourly_successes = hourly_successes.select(
        *hour_keys, F.min("success").over(later_hours_window).alias("in_a_later_hour")
    )

    rest_of_hour_window = Window.partitionBy(*hour_keys).orderBy(
        -F.unix_micros("started_at")
    )
    rest_of_hour_window = rest_of_hour_window.rangeBetween(
        Window.unboundedPreceding, -1
    )
    failed = (
        _deduplicate_reports(
            attempts, *hour_keys, "stage", "started_at", "error_kind", "success"
        )
        .withColumn("in_the_hour", F.min("success").over(rest_of_hour_window))
        .filter("error_kind IS NOT NULL")
        .join(hourly_successes, hour_keys)
        .withColumn("recovered_at", F.coalesce("in_the_hour", "in_a_later_hour"))
    )
    return failed.selectExpr(
        "run_id",
        "batch_id",
        "query_id",
        "stage",
        "started_at AS failed_at",
        "error_kind",
        "recovered_at",
        "(unix_micros(recovered_at) - unix_micros(started_at)) DIV 1000 AS downtime_ms",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's consumer lag per partition and day."""
    return compute_daily_lag(read_table(spark, data_dir, "progress_reports"))


def batch_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report micro-batch durations, overruns and inference time per stage and day."""
    return summarize_batch_durations(read_table(spark, data_dir, "progress_reports"))


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stream failures and the time to recovery for each."""
    return compute_failure_downtime(read_table(spark, data_dir, "progress_reports"))


def _deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    return reports.select("run_id", "batch_id", *columns).distinct()
