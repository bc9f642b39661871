"""Tests for the progress reports written by supervised streaming jobs."""

import pytest
from pyspark.errors import StreamingQueryException

from murmurlake.streaming.progress import (
    build_batch_report,
    summarize_progress,
    run_jobs,
    stream_progress,
)
from murmurlake.streaming.runner import start_stream
from murmurlake.streaming.sentiment import start_scoring
from murmurlake.streaming.silver import start_silver
from tests.odd_tables import make_edge_case_tables
from tests.support import add, post, run_sql, values, write_tables


def test_report_totals_match_input_and_output_row_counts(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path, **tables)
    (totals,) = stream_progress(spark, data_dir).collect()
    assert (totals.stage, totals.failed_batches, totals.batches) == ("silver", 0, 3)
    assert totals.input_rows == len(tables["bronze_events"])
    assert totals.output_rows == run_sql("bronze_to_silver", data_dir).num_rows
    assert 0 < totals.max_ms < totals.total_ms


def test_metrics_are_reported_per_stage_and_summary_ignores_duplicates(lake):
    add(lake, "model_weights", make_edge_case_tables()["model_weights"])
    add(lake, "bronze_events", [post(1), post(1), post(2, "weather")])
    run_jobs(lake, [start_silver, start_scoring])
    reports = lake.table("progress_reports").read()
    metrics = reports.selectExpr(
        "stage", "input_rows", "state_rows", "inference_ms >= 0"
    )
    assert values(metrics) == [("sentiment", 1, None, True), ("silver", 3, 1, None)]
    assert values(summarize_progress(reports.union(reports))) == values(
        summarize_progress(reports)
    )


def test_stream_failure_is_reported_and_stops_other_streams(spark, lake):
    def fail_batch(batch_df, batch_key):
        raise OSError("disk full")

    def start_failing_stream(lake):
        return start_stream(
            lake, "failing", lake.stream("bronze_events", "failing"), fail_batch
        )

    add(lake, "bronze_events", [post(1)])
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_jobs(lake.with_settings(live=True), [start_silver, start_failing_stream])
    assert spark.streams.active == []
    (report,) = (
        lake.table("progress_reports").read().filter("error IS NOT NULL").collect()
    )
    assert (report.stage, report.batch_id) == ("failing", 0)
    assert "disk full" in report.error


def test_startup_failure_stops_already_started_jobs(spark, lake):
    with pytest.raises(FileNotFoundError, match="model_weights"):
        run_jobs(lake.with_settings(live=True), [start_silver, start_scoring])
    assert spark.streams.active == []


def test_broker_offsets_are_reported_per_partition():
    source = {
        "endOffset": {"posts": {"0": 5, "1": 7}},
        "latestOffset": {"posts": {"0": 9}},
    }
    progress = {
        "id": "query",
        "runId": "run",
        "batchId": 3,
        "timestamp": "2026-03-02T00:00:00.000Z",
        "durationMs": {"triggerExecution": 12},
        "numInputRows": 4,
        "stateOperators": [],
        "sources": [source, {"endOffset": {"logOffset": 3}}],
    }
    assert build_batch_report("bronze", progress)["offsets"] == [
        {"partition": 0, "end_offset": 5, "latest_offset": 9},
        {"partition": 1, "end_offset": 7, "latest_offset": None},
    ]
