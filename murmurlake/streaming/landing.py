"""Landing job: converts raw feed files into firehose messages with sequential ids.

A listener outside Spark writes the feed to files, one message per line, and moves each completed
file into the landing folder. Files supplied as rows of the `feed_files` input are handled the same
way.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.lake import Lake
from murmurlake.operators.columns import compute_once
from murmurlake.operators.lookup import join_lookup
from murmurlake.sources.storage import save
from murmurlake.sources.versions import Batch, Commit
from murmurlake.streaming.runner import Stream, start_stream

# A block is a file split read by one task. Sorting blocks by these columns gives the feed order.
_BLOCK_KEY_COLUMNS = ("received_at", "file", "block")


def start_landing(lake: Lake) -> Stream:
    """Append each landed line to `firehose_messages` with a sequential, gapless message id.

    Only the per-block line counts are sorted; the lines themselves are not shuffled.
    """
    firehose_table = lake.table("firehose_messages")

    def append_with_ids(batch_df: DataFrame, batch_key: Batch) -> Commit | None:
        last_commit = firehose_table.versions.latest()
        with save(
            batch_df.withColumn("line", F.monotonically_increasing_id())
        ) as saved_lines:
            id_offsets = _compute_block_id_offsets(
                saved_lines.frame, first_id=last_commit.rows_total if last_commit else 0
            )
            with save(id_offsets) as saved_offsets:
                lines_with_offsets = join_lookup(
                    saved_lines.frame, saved_offsets, _BLOCK_KEY_COLUMNS
                )
                messages = lines_with_offsets.withColumn(
                    "message_id", F.col("line") + F.col("shift")
                )
                return firehose_table.append(messages, batch_key)

    lines = (
        _read_feed_file_lines(lake)
        if "feed_files" in lake.settings.inputs
        else _read_landing_lines(lake)
    )
    return start_stream(
        lake, "landing", lines, append_with_ids, done=firehose_table.versions
    )


def firehose_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job over the stored feed files and return the messages with their ids."""
    lake = Lake.scratch(spark, data_dir, ["feed_files"])
    start_landing(lake).wait()
    return lake.table("firehose_messages").read()


def _read_landing_lines(lake: Lake) -> DataFrame:
    reader = lake.spark.readStream.options(**lake.file_stream_options)
    return reader.text((lake.folder("landing") / "*").path).selectExpr(
        "value AS payload",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


def _read_feed_file_lines(lake: Lake) -> DataFrame:
    """Deduplicate `feed_files` by file id and split each file into lines.

    Matches Spark's text reader: lines end at LF, CRLF or CR, the final line terminator is optional,
    and a leading byte order mark is stripped.
    """
    files = lake.stream("feed_files", "landing").dropDuplicates(["file_id"])
    lines = F.split(F.regexp_replace("content", "\\A\ufeff", ""), "\r\n|\r|\n")
    line_count = F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    return compute_once(files, "pieces", lines).select(
        F.explode(F.slice("pieces", 1, line_count)).alias("payload"),
        F.col("landed_at").alias("received_at"),
        F.col("file_id").alias("file"),
        F.lit(0).alias("block"),
    )


def _compute_block_id_offsets(lines: DataFrame, first_id: int) -> DataFrame:
    """Return the per-block offset (`shift`) that maps consecutive `line` numbers to message ids."""
    blocks = lines.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.count("*").alias("lines"), F.min("line").alias("first")
    )
    preceding_count = F.sum("lines").over(Window.orderBy(*_BLOCK_KEY_COLUMNS)) - F.col(
        "lines"
    )
    return blocks.select(
        *_BLOCK_KEY_COLUMNS,
        (first_id + preceding_count - F.col("first")).alias("shift")
    )
