"""Tests for batch job outputs and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from murmurlake.operators.marts import compute_daily_counts, union_marts
from murmurlake.plans.backfill import insert_new_posts, rebuild
from murmurlake.plans.compaction import compact, summarize_daily_layout
from murmurlake.plans.dashboard import build_panels
from murmurlake.plans.erasure import erase_inactive
from murmurlake.plans.gold import build_gold, sentiment_by_language, technology_trends
from murmurlake.plans.history import diff_mart_versions, silver_time_travel
from murmurlake.plans.increments import merge_weekly_loads, restate_day
from murmurlake.plans.rescore import rescore
from murmurlake.quality.marts import reconcile_marts
from murmurlake.quality.posts import validate_language_tags, count_rule_violations
from murmurlake.quality.records import get_record_quarantine_table, validate_topic
from murmurlake.schemas import LAYER_TABLES
from murmurlake.sources.versions import VersionNotFoundError
from murmurlake.streaming.gold import start_gold
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add,
    at,
    catch_up,
    dataset_path,
    frame,
    messages,
    post,
    records,
    values,
    write_tables,
)


def test_each_mart_is_written_with_its_own_schema(spark, lake):
    add(lake, "sentiment_events", [post(1)])
    folder = lake.gold.versions.folder_of(build_gold(lake).version)
    counts = [("sentiment", "string"), ("post_count", "bigint")]
    assert {
        name: spark.read.parquet((folder / name).path).dtypes
        for name in lake.gold.names
    } == {
        "sentiment_summary": counts,
        "sentiment_by_language": [("language", "string"), *counts],
        "sentiment_over_time": [("event_date", "date"), *counts],
        "technology_trends": [("technology", "string"), *counts],
    }
    build_gold(lake)
    assert values(union_marts(lake.gold.read(1))) == values(
        union_marts(lake.gold.read(0))
    )
    with pytest.raises(VersionNotFoundError):
        lake.gold.read(2)


def test_dashboard_without_marts_shows_zeros(lake):
    assert values(build_panels(lake.gold.read())) == [
        ("kpi", "all", 1, 0, 0, 0, 0, 0.0, 0.0, 0.0)
    ]


def test_mart_version_diff_includes_deletes(spark, lake):
    for texts in (["aws", "java", "spark"], ["java", "spark", "spark"]):
        lake.table("sentiment_events").overwrite(
            frame(spark, [post(0, text) for text in texts])
        )
        build_gold(lake)
    changes = diff_mart_versions(lake.gold, "technology_trends").filter("version = 1")
    assert values(changes, "technology", "change_type") == [
        ("aws", "delete"),
        ("spark", "update"),
    ]


def test_posts_are_queryable_through_sql_views(spark):
    data_dir = dataset_path("sf0.001")
    views = {
        "sentiment_events WHERE language IS NOT NULL": sentiment_by_language(
            spark, data_dir
        ),
        "technology_events": technology_trends(spark, data_dir),
    }
    for view, mart in views.items():
        view_count = spark.sql(f"SELECT count(sentiment) FROM {view}").first()[0]
        assert view_count == sum(values(mart, "post_count")) > 0


def test_rebuild_overwrites_downstream_tables_without_modifying_bronze(lake):
    add(lake, "model_weights", make_edge_case_tables()["model_weights"])
    add(
        lake,
        "bronze_events",
        [post(1, "good spark"), post(2, "bad spark", event_id="e1")],
    )
    add(lake, "tech_events", [post(9)])
    for _ in range(2):
        rebuild(lake)
        assert values(lake.table("tech_events").read(), "offset") == [1]
        assert values(lake.table("sentiment_events").read(), "sentiment") == [
            "positive"
        ]
    assert lake.table("bronze_events").versions.latest().version == 0


def test_backfill_is_idempotent(spark, lake):
    add(lake, "tech_events", [post(1, "as stored")])
    silver = lake.table("tech_events")
    bronze = frame(spark, [post(1), post(2, "llm", event_id=None), post(3, "weather")])
    assert insert_new_posts(silver, bronze, lake.vocabulary).rows_added == 1
    assert insert_new_posts(silver, bronze, lake.vocabulary) is None
    assert values(silver.read(), "text") == ["as stored", "llm"]


def test_rescore_keeps_previous_version_readable(lake):
    add(lake, "sentiment_lexicon", [{"term": "good", "polarity": "positive"}])
    add(lake, "sentiment_events", [post(1, "good", sentiment=None)])
    transitions = rescore(lake.with_settings(scorer="lexicon"))
    assert values(transitions) == [(None, "positive", 1, 1.0, 1.0)]
    scored = lake.table("sentiment_events")
    assert [values(scored.read(n), "sentiment") for n in (0, 1)] == [
        [None],
        ["positive"],
    ]


def test_weekly_merge_is_idempotent_and_order_independent(spark, lake):
    first_week = date(2026, 3, 2)
    second_week = date(2026, 3, 9)
    posts = [post(1, kafka_timestamp=at(days=7)), post(2)]
    assert len(merge_weekly_loads(lake, frame(spark, posts[:1]))) == 1
    assert len(merge_weekly_loads(lake, frame(spark, posts))) == 1
    assert merge_weekly_loads(lake, frame(spark, posts)) == []
    summary = lake.gold.with_weeks().read()["sentiment_summary"]
    assert values(summary) == [("neutral", 2, first_week, second_week)]


def test_weekly_merge_updates_weeks_changed_since_last_build_or_merge(spark, lake):
    add(lake, "sentiment_events", [post(1), post(2, kafka_timestamp=at(days=7))])
    build_gold(lake)
    merge_weekly_loads(lake, frame(spark, [post(1), post(3, sentiment="negative")]))
    assert values(lake.gold.read()["sentiment_summary"]) == [
        ("negative", 1),
        ("neutral", 2),
    ]
    merge_weekly_loads(lake, frame(spark, [post(1), post(3, sentiment="positive")]))
    assert values(lake.gold.read()["sentiment_summary"]) == [
        ("neutral", 2),
        ("positive", 1),
    ]


def test_weekly_merge_rejects_stream_managed_marts(spark, lake):
    add(lake, "sentiment_events", [post(1)])
    catch_up(lake, start_gold)
    with pytest.raises(ValueError, match="A stream keeps"):
        merge_weekly_loads(lake, frame(spark, [post(1)]))


def test_erasure_removes_posts_from_marts_and_all_readable_versions(lake):
    event = (
        '{{"kind": "account", "did": {}, "time_us": 1, "account": {{"active": false}}}}'
    )
    add(lake, "firehose_messages", messages(map(event.format, ['"gone"', "7"])))
    for name in LAYER_TABLES:
        add(
            lake,
            name,
            [post(n, author_id=author) for n, author in enumerate(["gone", "7", None])],
        )
    assert values(erase_inactive(lake), "rows_erased", "rows_after") == [(1, 2)] * 3
    assert values(lake.gold.read()["sentiment_summary"]) == [("neutral", 2)]
    for name in LAYER_TABLES:
        assert values(lake.table(name).read(1), "author_id") == [None, "7"]
        with pytest.raises(VersionNotFoundError, match="erased"):
            lake.table(name).read(0)
    assert values(erase_inactive(lake), "rows_erased") == [0] * 3


def test_time_travel_raises_for_nonexistent_version(spark, tmp_path):
    with pytest.raises(VersionNotFoundError):
        silver_time_travel(
            spark, write_tables(tmp_path, tech_events=[post(1)]), version=999
        )


def test_reconciliation_detects_row_mismatches_when_totals_match(spark, lake):
    add(lake, "sentiment_events", [post(1, "aws"), post(2, "java")])
    build_gold(lake)
    posts = frame(spark, [post(1, "aws"), post(2, "aws"), post(3, sentiment=None)])
    mismatches = reconcile_marts(posts, lake.vocabulary, lake.gold.read()).filter(
        "wrong_rows > 0"
    )
    assert values(mismatches) == [("technology_trends", 1, 0, 2, 2, 2)]


def test_restatement_updates_only_affected_dates_and_is_idempotent(spark, lake):
    earlier = [post(1, timestamp="2026-01-01"), post(2, timestamp="2026-01-02")]
    late = post(
        3, timestamp="2026-01-01", sentiment="positive", kafka_timestamp=at(days=1)
    )
    counts = compute_daily_counts(frame(spark, [*earlier, late]), lake.vocabulary)
    restate_day(lake, counts, date(2026, 3, 2))
    changes = lake.gold.counts(restate_day(lake, counts, date(2026, 3, 3))).filter(
        "post_count != 0"
    )
    assert values(changes, "event_date") == [date(2026, 1, 1)]
    assert restate_day(lake, counts, date(2026, 3, 3)) is None
    assert values(lake.gold.read()["sentiment_over_time"]) == [
        (date(2026, 1, 1), "neutral", 1),
        (date(2026, 1, 1), "positive", 1),
        (date(2026, 1, 2), "neutral", 1),
    ]


def test_compaction_preserves_rows_and_partitions_by_arrival_date(lake):
    bronze = lake.table("bronze_events")
    for _ in range(3):
        add(lake, "bronze_events", [post(1, None), post(2, kafka_timestamp=at(days=1))])
    before = values(bronze.read())
    assert values(summarize_daily_layout(bronze), "file_count") == [3, 3]
    compact(bronze, 2**20)
    assert values(bronze.read()) == before
    assert values(summarize_daily_layout(bronze), "file_count") == [1, 1]
    input_files = (
        bronze.read().filter("arrival_date = '2026-03-03'").select(F.input_file_name())
    )
    assert all("/arrival_date=2026-03-03/" in path for (path,) in values(input_files))
    assert compact(bronze, 2**20) is None


def test_compaction_splits_partition_exceeding_target_file_size(spark, lake):
    bronze = lake.table("bronze_events")
    single_day_posts = spark.range(20_000, numPartitions=8).selectExpr(
        "sha2(string(id), 512) AS text", "timestamp_seconds(id) AS kafka_timestamp"
    )
    bronze.append(single_day_posts.to(bronze.schema))
    compact(bronze, 2**20)
    assert 1 < values(summarize_daily_layout(bronze), "file_count")[0] < 8


def test_quarantine_stores_raw_bytes_of_invalid_records(lake):
    # Synthetic records: one truncated, one with invalid UTF-8.
    malformed = [b'{"text": "spa', b"\xff\xfe"]
    add(lake, "topic_records", records(malformed))
    validate_topic(lake)
    validate_topic(lake)
    assert values(
        get_record_quarantine_table(lake).read(), "offset", "value", "status"
    ) == [(offset, value, "not_an_object") for offset, value in enumerate(malformed)]


def test_languages_and_quality_rules_are_configurable(spark, lake):
    posts = frame(
        spark, [post(1, language="ja-JP"), post(2, url="https://example.org")]
    )
    tags = validate_language_tags(posts, ["ja"])
    assert values(tags, "language", "status") == [("en", "other"), ("ja-JP", "allowed")]
    violations = count_rule_violations(
        posts, lake.vocabulary, {"secure": "url LIKE 'https:%'"}
    )
    assert values(violations) == [("secure", 2, 1, 0.5, False)]
