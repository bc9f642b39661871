"""Data quality gate: accepts valid Bronze rows and quarantines the rest with failure reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.dates import parse_local_date
from murmurlake.functions.text import is_blank
from murmurlake.lake import Lake
from murmurlake.schemas import KAFKA_POSITION_COLUMNS, POST_SCHEMA, STRINGS, record
from murmurlake.sources.tables import LakeTable
from murmurlake.streaming.runner import Stream, running, start_append_stream


def split_valid_and_invalid(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with a sorted `reasons` array of failed checks."""
    failure_conditions = {
        "bad_date": parse_local_date("timestamp").isNull(),
        "no_author": is_blank("author_id"),
        "no_id": is_blank("event_id"),
        "no_text": is_blank("text"),
    }
    reasons = [
        F.when(failure_conditions[name], name) for name in sorted(failure_conditions)
    ]
    is_valid = F.coalesce(*reasons).isNull()
    invalid_posts = posts.filter(~is_valid).withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    )
    return posts.filter(is_valid), invalid_posts


def get_gate_tables(lake: Lake) -> tuple[LakeTable, LakeTable]:
    """Return the accepted events table and the quarantine table."""
    quarantine_table = lake.table(
        "quarantined_events", record(POST_SCHEMA, reasons=STRINGS)
    )
    return lake.table("accepted_events", POST_SCHEMA), quarantine_table


def start_accepting(lake: Lake) -> Stream:
    """Append valid Bronze rows to the accepted events table."""
    valid_posts, _ = split_valid_and_invalid(lake.stream("bronze_events", "gate"))
    accepted_table, _ = get_gate_tables(lake)
    return start_append_stream(lake, "gate", valid_posts, accepted_table)


def start_quarantine(lake: Lake) -> Stream:
    """Append invalid Bronze rows and their failure reasons to the quarantine table."""
    _, invalid_posts = split_valid_and_invalid(
        lake.stream("bronze_events", "quarantine")
    )
    _, quarantine_table = get_gate_tables(lake)
    return start_append_stream(lake, "quarantine", invalid_posts, quarantine_table)


# Each table has its own stream and checkpoint, so either can fail or lag independently.
QUALITY_GATE_JOBS = (start_accepting, start_quarantine)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate over stored Bronze and return each row's route and failure reasons."""
    lake = Lake.scratch(spark, data_dir, ["bronze_events"])
    with running(lake, QUALITY_GATE_JOBS) as streams:
        for stream in streams:
            stream.wait()
    accepted_table, quarantine_table = get_gate_tables(lake)
    accepted_posts = accepted_table.read().withColumns(
        {"route": F.lit("accepted"), "reasons": F.array().cast(STRINGS)}
    )
    routed_posts = accepted_posts.unionByName(
        quarantine_table.read().withColumn("route", F.lit("quarantine"))
    )
    return routed_posts.select(*KAFKA_POSITION_COLUMNS, "event_id", "route", "reasons")
