"""Tests for the pipeline on Spark's native file sink, with output read by path and format only."""

import pytest

from murmurlake.operators.marts import MARTS, mart_schema
from murmurlake.plans.backfill import rebuild
from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.settings import LAYER_PATHS
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.chain import STAGES
from murmurlake.streaming.ingest import start_ingest
from murmurlake.streaming.progress import run_jobs
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add,
    catch_up,
    uncommit_last_batch,
    messages,
    payload,
    post,
    values,
)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_layers_and_marts_are_readable_by_path_and_idempotent_on_replay(
    spark, lake, table_format
):
    lake = lake.with_settings(table_format=table_format)

    def read_path(path):
        return spark.read.format(table_format).load(f"{lake.settings.root}/{path}")

    add(lake, "model_weights", make_edge_case_tables()["model_weights"])
    add(
        lake,
        "firehose_messages",
        messages([payload("a", "good Kafka"), payload("b", "weather")]),
    )
    run_jobs(lake, STAGES)
    for job in ("ingest", "bronze", "silver", "sentiment", "gold"):
        uncommit_last_batch(lake, job)
    add(
        lake,
        "firehose_messages",
        messages([payload("a"), payload("c", "good kafka")], first_id=2),
    )
    run_jobs(lake, STAGES)

    assert all(
        read_path(path).columns == TABLE_SCHEMAS[name].names
        for name, path in LAYER_PATHS.items()
    )
    assert all(
        read_path(f"gold/{name}").columns == mart_schema(name).names for name in MARTS
    )
    assert values(read_path("bronze/social_events"), "event_id") == ["a", "a", "b", "c"]
    assert values(read_path("silver/sentiment_events"), "event_id") == ["a", "c"]
    assert values(read_path("gold/technology_trends")) == [("kafka", "positive", 2)]
    assert values(lake.gold.read(0)["technology_trends"]) == [("kafka", "positive", 1)]
    reports = (
        lake.table("progress_reports")
        .read()
        .filter("stage = 'sentiment' AND batch_id = 1")
    )
    assert values(reports.selectExpr("output_rows", "inference_ms >= 0")) == [(1, True)]


def test_rejects_new_checkpoint_for_existing_table(lake, tmp_path):
    lake = lake.with_settings(table_format="parquet")
    add(lake, "firehose_messages", messages([payload("a")]))
    catch_up(lake, start_ingest)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        start_ingest(lake.with_settings(checkpoints={"ingest": str(tmp_path / "new")}))


def test_rejects_mismatched_table_format(lake):
    add(lake, "bronze_events", [post(1)])
    for job in (rebuild, start_bronze):
        with pytest.raises(ValueError, match="table_format"):
            job(lake.with_settings(table_format="parquet"))
