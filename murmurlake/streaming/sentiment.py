"""Streaming job that adds a sentiment label and model confidence to each Silver post."""

from pyspark.sql import DataFrame, SparkSession

from murmurlake.functions.measures import total
from murmurlake.lake import Lake
from murmurlake.scoring.workers import ModelScorer, Scorer
from murmurlake.sources.tables import VersionedTable, file_version
from murmurlake.streaming.runner import (
    Stream,
    observe_metrics,
    start_append_stream,
    start_stream,
)

# Writer ID for rebuilds of the scored table. Its batch number is the Silver version it scored.
REBUILD = "rebuild"


def start_scoring(lake: Lake, scorer: Scorer | None = None) -> Stream:
    """Score Silver posts and append them to the scored table.

    `scorer` defaults to the configured scorer. `max_scorers` caps concurrent tasks, and therefore
    concurrent copies of a large model. Posts already scored by a rebuild are skipped.
    """
    active_scorer = scorer or lake.scorer
    scored_table = lake.table("sentiment_events")
    posts_df = lake.stream("tech_events", "sentiment")
    rebuilt_version = (
        scored_table.versions.last_number(REBUILD)
        if isinstance(scored_table, VersionedTable)
        else -1
    )
    if rebuilt_version >= 0:
        posts_df = posts_df.filter(file_version() > rebuilt_version)
    if max_scorers := lake.settings.max_scorers:
        posts_df = posts_df.coalesce(max_scorers)

    if lake.settings.term_lookup == "join":
        # The term join needs several jobs per micro-batch, which Spark's built-in sink can't run.
        table = lake.versioned("sentiment_events")
        return start_stream(
            lake,
            "sentiment",
            posts_df,
            lambda batch_df, batch_key: table.append(
                active_scorer(batch_df), batch_key
            ),
        )
    if isinstance(active_scorer, ModelScorer):
        scored_df = observe_metrics(
            active_scorer.measured(posts_df), inference_ms=total("call_ms").cast("long")
        )
    else:
        scored_df = active_scorer(posts_df)
    return start_append_stream(lake, "sentiment", scored_df, scored_table)


def silver_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the stored Silver table and return the scored table."""
    lake = Lake.scratch(spark, data_dir, ["tech_events"])
    start_scoring(lake).wait()
    return lake.table("sentiment_events").read()
