"""Time travel, version history and version diffs for Silver and the marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import utc_date
from murmurlake.lake import Lake
from murmurlake.operators.marts import MARTS, union_marts
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.plans.loads import compute_weekly_counts
from murmurlake.sources.gold import GoldStore
from murmurlake.sources.inputs import read_table
from murmurlake.sources.tables import VersionedTable


def append_by_day(table: VersionedTable, posts: DataFrame) -> None:
    """Append posts as one version per UTC arrival date, labelled with that date."""
    list(table.append_in_parts(posts, utc_date("kafka_timestamp")))


def compute_cumulative_weekly_counts(
    posts: DataFrame, vocabulary: Vocabulary
) -> list[tuple[date, DataFrame]]:
    """Return each arrival week's start date (Monday) and all base counts through that week."""
    week_starts, counts = compute_weekly_counts(posts, vocabulary)
    return [
        (week_start, counts.filter(F.col("week") <= week_start))
        for week_start in week_starts
    ]


def read_stacked_marts(gold: GoldStore, version: int | None = None) -> DataFrame:
    """Union the marts as of a version (default: the latest complete one), adding `version`."""
    commit = gold.versions.resolve(version)
    resolved_version = commit.version if commit else None
    return union_marts(gold.read(resolved_version)).select(
        F.lit(resolved_version).cast("long").alias("version"), "*"
    )


def diff_mart_versions(gold: GoldStore, name: str) -> DataFrame:
    """Compare a mart's consecutive stored versions and return inserted, updated and deleted rows."""
    latest_commit = gold.versions.latest()
    join_keys = ["version", *MARTS[name].names, "sentiment"]
    current_df = gold.read_every_version(name).select(*join_keys, "post_count")
    previous_df = current_df.withColumn("version", F.col("version") + 1)
    previous_df = previous_df.withColumnRenamed("post_count", "previous_count")
    change_type_sql = """CASE WHEN previous_count = 0 THEN 'insert' WHEN post_count = 0 THEN 'delete'
        ELSE 'update' END"""
    return (
        previous_df.join(current_df, join_keys, "full")
        .fillna(0, ["previous_count", "post_count"])
        .filter(F.col("version") <= (latest_commit.version if latest_commit else -1))
        .filter("previous_count != post_count")
        .withColumn("change_type", F.expr(change_type_sql))
    )


def silver_time_travel(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Write Silver in daily commits, then read it as of `version`, which must exist.

    Defaults to version 10, or the latest version if that is lower.
    """
    silver = _build_daily_silver_versions(spark, data_dir)
    if version is None and (latest_commit := silver.versions.latest()):
        version = min(10, latest_commit.version)
    return silver.read(version)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver in daily commits, then return its version history with row counts."""
    history = _build_daily_silver_versions(spark, data_dir).versions.history()
    arrival_date = F.col("label").cast("date").alias("arrival_date")
    return history.select(
        "version", arrival_date, "operation", "rows_added", "rows_total", "committed_at"
    )


def mart_latest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts weekly, interrupt the last refresh, and read the latest committed version."""
    lake = Lake.versioned_scratch(spark, data_dir)
    weekly_counts = compute_cumulative_weekly_counts(
        read_table(spark, data_dir, "sentiment_events"), lake.vocabulary
    )
    for week_start, counts in weekly_counts[:-1]:
        lake.gold.overwrite(counts, label=str(week_start))
    for _, counts in weekly_counts[-1:]:
        pending_refresh = lake.gold.begin(counts)
        for name in lake.gold.names[:2]:
            lake.gold.write_mart(pending_refresh, name)
    return read_stacked_marts(GoldStore(lake.folder("gold")))


def mart_as_of_read(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Refresh the marts weekly, then read them as of `version`."""
    gold = _build_weekly_gold_versions(spark, data_dir)
    return read_stacked_marts(gold, version if gold.versions.latest() else None)


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts weekly, then return the version history with each version's post count."""
    history = _build_weekly_gold_versions(spark, data_dir).versions.history()
    return history.selectExpr(
        "version",
        "date(label) AS week_start",
        "operation",
        "rows_total AS posts",
        "committed_at",
    )


def mart_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the technology mart weekly, and diff each version against the previous one."""
    return diff_mart_versions(
        _build_weekly_gold_versions(spark, data_dir, ["technology_trends"]),
        "technology_trends",
    )


def _build_weekly_gold_versions(
    spark: SparkSession, data_dir: str, mart_names: Sequence[str] = tuple(MARTS)
) -> GoldStore:
    lake = Lake.versioned_scratch(spark, data_dir)
    gold = GoldStore(lake.folder("gold"), mart_names)
    posts = read_table(spark, data_dir, "sentiment_events")
    for week_start, counts in compute_cumulative_weekly_counts(posts, lake.vocabulary):
        gold.overwrite(counts, label=str(week_start))
    return gold


def _build_daily_silver_versions(spark: SparkSession, data_dir: str) -> VersionedTable:
    silver = Lake.versioned_scratch(spark, data_dir).table("tech_events")
    append_by_day(silver, read_table(spark, data_dir, "tech_events"))
    return silver
