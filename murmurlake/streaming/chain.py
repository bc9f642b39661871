"""End-to-end medallion pipeline: firehose, topic, Bronze, Silver, scored posts and Gold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from murmurlake.operators.marts import union_marts
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.gold import start_gold
from murmurlake.streaming.ingest import start_ingest
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.sentiment import start_scoring
from murmurlake.streaming.silver import start_silver

# Bronze starts after ingestion, so reading from the latest offsets would miss the first events.
STAGES = (
    start_ingest,
    partial(start_bronze, starting_offsets="earliest"),
    start_silver,
    start_scoring,
    start_gold,
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the firehose through all five streams and return the union of the final marts."""
    replay = Replay(spark, data_dir, "firehose_messages", deliveries=2)
    return union_marts(replay.through(*STAGES).gold.read())
