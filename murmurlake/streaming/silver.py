"""Silver job: filter Bronze to technology posts and deduplicate them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR
from murmurlake.lake import Lake
from murmurlake.operators.ranking import top_n_per_group
from murmurlake.schemas import ARRIVAL_ORDER
from murmurlake.sources.inputs import read_table
from murmurlake.sources.tables import VersionedTable
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import (
    LARGE_STATE_CONF,
    Stream,
    observe_metrics,
    start_append_stream,
)

# Spark rejects ranking on a stream because ranks only hold within each micro-batch. That is
# exactly what `deduplicate_stream` needs, so its stream is started with the check disabled.
SKIP_UNSUPPORTED_OPERATION_CHECK_CONF = {
    "spark.sql.streaming.unsupportedOperationCheck": "false"
}


def deduplicate_stream(
    posts_df: DataFrame,
    keys: Sequence[str],
    horizon_seconds: int | None = None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the first post per key, excluding keys already in the state store or `existing_df`.

    Each task emits only its first row per key, so hot keys are reduced map-side before the single
    shuffle. Spark's deduplication then reuses that partitioning, with one state row per key.
    """
    flagged_df = posts_df.withColumn("is_new", F.lit(True))
    if existing_df is not None:
        existing_keys_df = existing_df.select(
            *keys, "kafka_timestamp", F.lit(False).alias("is_new")
        )
        flagged_df = flagged_df.unionByName(existing_keys_df, allowMissingColumns=True)
    order_by = ["is_new", *ARRIVAL_ORDER]
    if horizon_seconds is None:
        deduped_df = top_n_per_group(
            flagged_df, 1, order_by, within=keys
        ).dropDuplicates(list(keys))
    else:
        timestamped_df = flagged_df.withColumn("arrived", F.col("kafka_timestamp"))
        earliest_df = top_n_per_group(
            timestamped_df.withWatermark("arrived", f"{horizon_seconds} seconds"),
            1,
            order_by,
            keys,
        )
        deduped_df = _add_watermark_bypass_copies(
            earliest_df, "arrived"
        ).dropDuplicatesWithinWatermark(list(keys))
    return deduped_df.filter("is_new").select(*posts_df.columns)


def _add_watermark_bypass_copies(df: DataFrame, time_col: str) -> DataFrame:
    """Emit each row followed by a copy with a null event time.

    Spark drops rows behind the watermark, so the copy passes through in their place. The copy of an
    on-time row is dropped as a duplicate. Late posts can therefore be duplicated, but never lost.
    """
    exploded_df = df.withColumn("is_timed", F.explode(F.lit([True, False])))
    masked_df = exploded_df.withColumn(
        time_col, F.when(F.col("is_timed"), F.col(time_col))
    )
    return masked_df.withMetadata(time_col, df.schema[time_col].metadata)


def start_silver(lake: Lake) -> Stream:
    """Append technology posts from Bronze to Silver, dropping keys already in the state store.

    The earliest row per key is kept. Keys that rebuilds and backfills write to a versioned Silver
    table are also added to the deduplication state.
    """
    keys = lake.settings.dedup_keys
    horizon_seconds = lake.settings.dedup_horizon_seconds
    silver_table = lake.table("tech_events")
    bronze_df = observe_metrics(
        lake.stream("bronze_events", "silver"), input_rows=F.count("*")
    )
    is_versioned = isinstance(silver_table, VersionedTable)
    existing_df = (
        silver_table.stream_files("merge", "overwrite") if is_versioned else None
    )
    posts_df = deduplicate_stream(
        lake.vocabulary.admit(bronze_df), keys, horizon_seconds, existing_df
    )
    return start_append_stream(
        lake,
        "silver",
        posts_df,
        silver_table,
        LARGE_STATE_CONF | SKIP_UNSUPPORTED_OPERATION_CHECK_CONF,
    )


def count_rows_per_event(**tables: DataFrame) -> DataFrame:
    """Count rows per `event_id` in each table, naming each count column after its keyword."""
    id_dfs = (
        df.select("event_id", F.lit(name).alias("origin"))
        for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("origin") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, id_dfs).groupBy("event_id").agg(*count_exprs)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the stored Bronze table and return the Silver table."""
    lake = Lake.scratch(spark, data_dir, ["bronze_events"])
    start_silver(lake).wait()
    return lake.table("tech_events").read()


def stream_dedup_watermark(
    spark: SparkSession, data_dir: str, horizon_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Run the Silver job with bounded state; count rows per ID before and after deduplication."""
    replay = Replay(
        spark, data_dir, "bronze_events", dedup_horizon_seconds=horizon_seconds
    )
    lake = replay.through(start_silver)
    return count_rows_per_event(
        copies=lake.vocabulary.admit(read_table(spark, data_dir, "bronze_events")),
        kept_rows=lake.table("tech_events").read(),
    )
