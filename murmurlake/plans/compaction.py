"""Compaction of the small files that streaming writes to Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import total
from murmurlake.lake import Lake
from murmurlake.session import configured
from murmurlake.sources.inputs import read_table
from murmurlake.sources.tables import ADDITIVE_COMMIT_TYPES, VersionedTable
from murmurlake.sources.versions import Commit


def compact(table: VersionedTable, target_file_bytes: int) -> Commit | None:
    """Rewrite data appended since the last compaction into files of about the target size.

    Large partitions are split across tasks, and small ones become a single file each. The new
    files replace the old ones only if the row counts match. Streams can append concurrently,
    and streaming readers don't reprocess the rewritten rows.
    """
    append_commits = [
        commit
        for commit in table.live_commits()
        if commit.operation in ADDITIVE_COMMIT_TYPES
    ]
    if not append_commits:
        return None
    appended_df = table.read_files([commit.version for commit in append_commits])
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
    }
    with configured(table.spark, aqe_conf):
        return table.rewrite(
            appended_df.hint("rebalance", *table.partitions), append_commits
        )


def summarize_daily_layout(bronze: VersionedTable) -> DataFrame:
    """Return Bronze row statistics and file counts per arrival date.

    Distinct records are counted with bitmaps of 64 offsets each, to avoid shuffling every offset.
    """
    events = bronze.read().withColumn("file", F.input_file_name())
    offset_bitmaps = events.groupBy(
        "arrival_date", "topic", "partition", F.shiftright("offset", 6)
    ).agg(
        F.count("*").alias("row_count"),
        F.expr("bit_or(shiftleft(1L, int(offset & 63))) AS offsets"),
        total(F.length("text")).alias("text_chars"),
        F.min("kafka_timestamp").alias("first_arrival"),
        F.max("kafka_timestamp").alias("last_arrival"),
    )
    daily_stats = offset_bitmaps.groupBy("arrival_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.bit_count("offsets")).alias("records"),
        F.sum("text_chars").alias("text_chars"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    file_count = F.count_distinct("file").cast("int").alias("file_count")
    return daily_stats.join(
        events.groupBy("arrival_date").agg(file_count), "arrival_date"
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, num_commits: int = 3
) -> DataFrame:
    """Write Bronze with each day split across commits, compact it, and summarize its layout."""
    lake = Lake.versioned_scratch(spark, data_dir)
    bronze = lake.table("bronze_events")
    events = read_table(spark, data_dir, "bronze_events")
    list(bronze.append_in_parts(events, F.pmod("offset", F.lit(num_commits))))
    compact(bronze, lake.settings.target_file_bytes)
    return summarize_daily_layout(bronze)
