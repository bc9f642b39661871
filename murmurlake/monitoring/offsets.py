"""Gap detection for Kafka offsets missing from Bronze."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.operators.lookup import join_lookup
from murmurlake.schemas import KAFKA_POSITION_COLUMNS
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

# Run boundaries are sorted in blocks of 2 ** BLOCK_BITS offsets to avoid sorting a whole partition.
BLOCK_BITS = 20

_TOPIC_PARTITION_KEY = ("topic", "partition")


def find_offset_run_boundaries(posts: DataFrame) -> DataFrame:
    """Return the first and last offset of each contiguous run; `starts` flags the first.

    Offsets are packed into 64-bit bitmaps before the shuffle. Each bitmap emits +1 where a run
    starts and -1 just past its end. These transitions cancel out where a run spans bitmaps.
    """
    bitmaps = posts.groupBy(
        *_TOPIC_PARTITION_KEY, F.shiftright("offset", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(offset & 63))) AS bits"))
    bit_positions = bitmaps.withColumn(
        "at", F.expr("explode(if(bits = -1, array(0, 64), sequence(0, 64)))")
    )
    transitions = bit_positions.selectExpr(
        *_TOPIC_PARTITION_KEY,
        "word * 64 + at AS boundary",
        "if(at < 64, bit_get(bits, at), 0) - if(at > 0, bit_get(bits, at - 1), 0) AS step",
    )
    transitions = (
        transitions.filter("step != 0")
        .groupBy(*_TOPIC_PARTITION_KEY, "boundary")
        .agg(F.sum("step").alias("step"))
    )
    offset = F.expr("if(step > 0, boundary, boundary - 1) AS offset")
    return (
        transitions.filter("step != 0")
        .groupBy(*_TOPIC_PARTITION_KEY, offset)
        .agg(F.expr("any(step > 0) AS starts"))
    )


def find_missing_offsets(posts: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return each partition's missing offset ranges, with the arrival times before and after."""
    arrivals = posts.select(*KAFKA_POSITION_COLUMNS, "kafka_timestamp")
    boundaries = (
        join_lookup(
            arrivals, save(find_offset_run_boundaries(posts)), KAFKA_POSITION_COLUMNS
        )
        .distinct()
        .select(
            *_TOPIC_PARTITION_KEY,
            "starts",
            F.shiftright("offset", block_bits).alias("block"),
            F.struct("offset", "kafka_timestamp").alias("edge"),
        )
    )
    block_ends = boundaries.groupBy(*_TOPIC_PARTITION_KEY, "block").agg(
        F.max("edge").alias("last")
    )
    prev_block_end = F.lag("last").over(
        Window.partitionBy(*_TOPIC_PARTITION_KEY).orderBy("block")
    )
    prev_in_block = F.lag("edge").over(
        Window.partitionBy(*_TOPIC_PARTITION_KEY, "block").orderBy("edge")
    )
    with_prev_boundary = boundaries.withColumn("in_block", prev_in_block).join(
        block_ends.select(
            *_TOPIC_PARTITION_KEY, "block", prev_block_end.alias("before_block")
        ),
        [*_TOPIC_PARTITION_KEY, "block"],
    )
    gaps = with_prev_boundary.withColumn(
        "lower", F.coalesce("in_block", "before_block")
    )
    return gaps.filter("starts AND lower IS NOT NULL").selectExpr(
        *_TOPIC_PARTITION_KEY,
        "lower.offset + 1 AS first_missing",
        "edge.offset - 1 AS last_missing",
        "edge.offset - lower.offset - 1 AS missing_count",
        "lower.kafka_timestamp AS before_time",
        "edge.kafka_timestamp AS after_time",
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from Bronze, e.g. after a restart from the latest offsets."""
    return find_missing_offsets(read_table(spark, data_dir, "bronze_events"))
