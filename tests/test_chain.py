"""Tests for the streaming pipeline from landing to Gold: outputs and idempotent restarts."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from murmurlake.operators.marts import MARTS, compute_base_counts, roll_up, union_marts
from murmurlake.plans.backfill import insert_new_posts, rebuild
from murmurlake.schemas import TABLE_SCHEMAS
from murmurlake.session import configured
from murmurlake.streaming.bronze import start_bronze
from murmurlake.streaming.chain import STAGES
from murmurlake.streaming.gold import start_gold, start_incremental_gold
from murmurlake.streaming.ingest import start_ingest
from murmurlake.streaming.landing import start_landing
from murmurlake.streaming.progress import run_jobs
from murmurlake.streaming.recovery import crash_after_first_write
from murmurlake.streaming.sentiment import start_scoring
from murmurlake.streaming.silver import start_silver
from tests.support import (
    add,
    at,
    catch_up,
    uncommit_last_batch,
    frame,
    messages,
    payload,
    post,
    records,
    state_rows,
    values,
)

WEIGHTS = [
    {"term": "good", "negative_weight": 0, "neutral_weight": 0, "positive_weight": 1}
]
GOLD_STREAMS = [("gold", start_gold), ("gold_incremental", start_incremental_gold)]


def stored(lake, table, *columns):
    return values(lake.table(table).read(), *columns)


def assert_marts_are_current(lake):
    counts = compute_base_counts(lake.table("sentiment_events").read(), lake.vocabulary)
    expected = union_marts({name: roll_up(counts, name) for name in MARTS})
    assert values(union_marts(lake.gold.read())) == values(expected)


def test_landing_assigns_sequential_ids_across_files_splits_and_restarts(spark, lake):
    landing = Path(lake.folder("landing").path)
    landing.mkdir(parents=True)
    lines = [f"line {number}" for number in range(900)]
    for name, start in (("z", 0), ("a", 300), ("m", 600)):
        (landing / name).write_text("\n".join(lines[start : start + 300]))
        os.utime(landing / name, (start + 1, start + 1))
        if start:
            with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
                catch_up(lake, start_landing)
    assert stored(lake, "firehose_messages", "message_id", "payload") == list(
        enumerate(lines)
    )


def test_ingestion_resumes_without_data_loss_or_duplicates(lake):
    lake = lake.with_settings(topic="elsewhere")
    add(lake, "firehose_messages", messages([payload("a", "é"), "not json"]))
    crash_after_first_write(lake, start_ingest)
    add(lake, "firehose_messages", messages([payload("b")], first_id=2))
    catch_up(lake, start_ingest)
    published = stored(lake, "topic_records", "topic", "value")
    assert [(topic, json.loads(value)["event_id"]) for topic, value in published] == [
        ("elsewhere", "a"),
        ("elsewhere", "b"),
    ]
    assert "é".encode() in published[0][1]


def test_bronze_starts_at_latest_offsets_only_on_first_run(lake):
    lake = lake.with_settings(starting_offsets="latest")
    for offset in range(3):
        add(lake, "topic_records", records([b"{}"], offset))
        catch_up(lake, start_bronze)
    assert stored(lake, "bronze_events", "offset") == [1, 2]


@pytest.mark.parametrize("horizon", [None, 3600])
def test_silver_recovers_dedup_state_after_crash(lake, horizon):
    lake = lake.with_settings(dedup_horizon_seconds=horizon)
    first_batch = [
        post(1, event_id="a"),
        post(2, event_id=None),
        post(3, "weather", event_id="b"),
    ]
    add(lake, "bronze_events", first_batch * 2)
    crash_after_first_write(lake, start_silver)
    add(
        lake,
        "bronze_events",
        [post(n, event_id=k) for n, k in enumerate([*"aAb", None], 4)],
    )
    catch_up(lake, start_silver)
    deduplicated = stored(lake, "tech_events", "event_id", "offset")
    assert deduplicated == [(None, 2), ("A", 5), ("a", 1), ("b", 6)]


@pytest.mark.parametrize("horizon", [None, 3600])
def test_silver_matches_keywords_once_and_keeps_first_row_per_hot_key(
    spark, lake, capsys, horizon
):
    duplicates = spark.range(3000, 0, -1, numPartitions=6).selectExpr(
        "string(id % 3) AS event_id",
        "'spark' AS text",
        "id AS offset",
        "now() AS kafka_timestamp",
    )
    lake.table("bronze_events").append(duplicates.to(TABLE_SCHEMAS["bronze_events"]))
    stream = catch_up(lake.with_settings(dedup_horizon_seconds=horizon), start_silver)
    assert (stored(lake, "tech_events", "offset"), state_rows(stream)) == ([1, 2, 3], 3)
    stream.query.explain()
    plan = capsys.readouterr().out
    assert plan.count("lower(text") == plan.count("Exchange") == 1
    assert "1, Partial" in plan.partition("Exchange")[2]


def test_silver_deduplicates_on_composite_key(lake):
    lake = lake.with_settings(dedup_keys=["author_id", "event_id"])
    add(
        lake,
        "bronze_events",
        [post(n, event_id="a", author_id=a) for n, a in enumerate("xyx")],
    )
    catch_up(lake, start_silver)
    assert stored(lake, "tech_events", "offset") == [0, 1]


def test_dedup_horizon_evicts_expired_ids_and_keeps_late_posts(lake):
    lake = lake.with_settings(dedup_horizon_seconds=3600)
    batches = [{"a": 59}, {"b": 118}, {"a": 118.9}, {"c": 6000}, {"c": 6001}]
    batches += [{"a": 6002, "late": 5}]
    for offset, arrivals in enumerate(batches):
        rows = [
            post(offset, event_id=k, kafka_timestamp=at(minutes=arrivals[k]))
            for k in arrivals
        ]
        add(lake, "bronze_events", rows)
        stream = catch_up(lake, start_silver)
        if offset == 0:
            assert state_rows(stream) == 1
    assert stored(lake, "tech_events", "event_id") == ["a", "a", "b", "c", "late"]
    assert state_rows(stream) == 2


def test_scoring_recovers_after_crash(lake):
    add(lake, "model_weights", WEIGHTS)
    add(lake, "tech_events", [post(1, "good")])
    crash_after_first_write(lake, start_scoring)
    add(lake, "tech_events", [post(2, "other")])
    catch_up(lake, start_scoring)
    scored = stored(lake, "sentiment_events", "offset", "sentiment")
    assert scored == [(1, "positive"), (2, "neutral")]


def test_scoring_accepts_custom_scorer_and_limits_parallelism(lake):
    def label_with_partition_id(posts):
        partition_id = F.spark_partition_id().cast("string")
        return posts.withColumns(
            {"sentiment": partition_id, "sentiment_score": F.lit(1.0)}
        )

    for offset in range(3):
        add(lake, "tech_events", [post(offset)])
    start_scoring(lake.with_settings(max_scorers=1), label_with_partition_id).wait()
    assert stored(lake, "sentiment_events", "sentiment") == ["0", "0", "0"]


@pytest.mark.parametrize(("job", "start"), GOLD_STREAMS)
def test_gold_counts_replayed_batch_once_and_skips_empty_batch(spark, lake, job, start):
    add(lake, "sentiment_events", [post(1), post(2, language=None, timestamp="soon")])
    catch_up(lake, start)
    add(lake, "sentiment_events", [post(3, "kafka", timestamp="1999-01-01"), post(4)])
    catch_up(lake, start)
    uncommit_last_batch(lake, job)
    scored = lake.table("sentiment_events")
    list(scored.append_in_parts(frame(spark, []), F.lit(0), at_least=[0]))
    assert set(catch_up(lake, start).measures) == {1, 2}
    assert lake.gold.versions.latest().version == 1
    assert_marts_are_current(lake)


@pytest.mark.parametrize(("job", "start"), GOLD_STREAMS)
def test_gold_fails_on_source_overwrite_and_recomputes_on_restart(
    spark, lake, job, start
):
    add(lake, "sentiment_events", [post(1), post(2)])
    stream = start(lake.with_settings(live=True, refresh_seconds=0))
    stream.query.processAllAvailable()
    lake.table("sentiment_events").overwrite(
        frame(spark, [post(1, sentiment="positive")])
    )
    add(lake, "sentiment_events", [post(3)])
    with pytest.raises(StreamingQueryException, match="was overwritten"):
        stream.query.awaitTermination(60)
    catch_up(lake, start)
    assert_marts_are_current(lake)


@pytest.mark.parametrize(("job", "start"), GOLD_STREAMS)
def test_gold_recomputes_when_technologies_change(spark, lake, job, start):
    add(
        lake, "sentiment_events", [post(1, "rust and spark"), post(2, "rust and spark")]
    )
    for ranked in (["spark", "rust"], ["rust", "spark"], ["spark", "rust"]):
        rows = [
            {"keyword": word, "technology_rank": rank}
            for rank, word in enumerate(ranked)
        ]
        lake.table("tech_keywords").overwrite(frame(spark, rows, "tech_keywords"))
        catch_up(lake.with_settings(), start)
        assert values(lake.gold.read()["technology_trends"]) == [
            (ranked[0], "neutral", 2)
        ]


@pytest.mark.parametrize("horizon", [None, 3600])
def test_streams_resume_after_rebuilds_and_backfills_without_duplicates(lake, horizon):
    lake = lake.with_settings(dedup_horizon_seconds=horizon)
    silver = lake.table("tech_events")
    bronze = lake.table("bronze_events")
    batch_jobs = [
        lambda: rebuild(lake),
        lambda: insert_new_posts(silver, bronze.read(), lake.vocabulary),
        lambda: rebuild(lake),
    ]
    add(lake, "model_weights", WEIGHTS)
    for index, batch_job in enumerate(batch_jobs):
        add(lake, "bronze_events", [post(2 * index)])
        batch_job()
        add(lake, "bronze_events", [post(2 * index), post(2 * index + 1)])
        for start in (start_silver, start_scoring, start_gold):
            catch_up(lake, start)
        for table in ("tech_events", "sentiment_events"):
            assert stored(lake, table, "offset") == list(range(2 * index + 2))
    assert_marts_are_current(lake)


def test_pipeline_keeps_first_matching_message_and_is_idempotent(lake):
    def get_latest_versions():
        version_logs = [lake.table(name).versions for name in TABLE_SCHEMAS]
        return [log.latest() for log in (*version_logs, lake.gold.versions)]

    add(lake, "model_weights", WEIGHTS)
    payloads = [
        payload("a", "weather"),
        payload("a", "good Kafka"),
        payload("a", "Spark"),
        "{",
    ]
    add(lake, "firehose_messages", messages(payloads)[::-1])
    run_jobs(lake, STAGES)
    assert values(lake.gold.read()["technology_trends"]) == [("kafka", "positive", 1)]
    before = get_latest_versions()
    run_jobs(lake, STAGES)
    assert get_latest_versions() == before
