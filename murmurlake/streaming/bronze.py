"""Bronze job: stores every topic record, parsed where possible."""

from pyspark.sql import DataFrame, SparkSession

from murmurlake.lake import Lake
from murmurlake.operators.events import decode_records
from murmurlake.streaming.runner import Stream, start_append_stream


def start_bronze(lake: Lake, starting_offsets: str | None = None) -> Stream:
    """Append one row per record to Bronze. Nothing is filtered, so Bronze can be replayed later."""
    offsets = starting_offsets or lake.settings.starting_offsets
    records = lake.topic.subscribe(lake.checkpoint("bronze"), offsets)
    return start_append_stream(
        lake, "bronze", decode_records(records), lake.table("bronze_events")
    )


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze job from the beginning of the stored topic and return the Bronze table."""
    lake = Lake.scratch(spark, data_dir, ["topic_records"])
    start_bronze(lake).wait()
    return lake.table("bronze_events").read().drop("arrival_date")
