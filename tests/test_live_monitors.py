"""Tests for streaming jobs outside the main pipeline, restarted after each input batch."""

import pytest
from pyspark.sql import functions as F

from murmurlake.settings import VERSIONED_FORMAT, InputSource
from murmurlake.streaming.alerts import get_alerts_table, start_alerts
from murmurlake.streaming.bursts import (
    read_closed_bursts,
    late_sessions,
    read_open_bursts,
    open_sessions,
    start_bursts,
)
from murmurlake.streaming.gate import (
    QUALITY_GATE_JOBS,
    get_gate_tables,
    start_quarantine,
)
from murmurlake.streaming.hourly import (
    get_hourly_table,
    get_untimely_posts_table,
    start_hourly_counts,
    start_set_aside,
)
from murmurlake.streaming.trending import start_trending, trending_technologies
from murmurlake.streaming.upserts import current_posts, get_posts_table, start_upserts
from tests.support import (
    add,
    at,
    catch_up,
    uncommit_last_batch,
    frame,
    messages,
    payload,
    post,
    state_rows,
    values,
)


def make_posts_arriving_at(minutes, text="spark", **columns):
    return [
        post(0, text, kafka_timestamp=at(minutes=minute), **columns)
        for minute in minutes
    ]


def configure_lake_input(lake, name, rows, table_format):
    """Append the rows and return a lake that reads them as input and writes in `table_format`."""
    add(lake, name, rows)
    inputs = {name: InputSource(lake.folder(name).path, VERSIONED_FORMAT)}
    return lake.with_settings(inputs=inputs, table_format=table_format)


@pytest.mark.parametrize("table_format", [VERSIONED_FORMAT, "parquet"])
def test_quality_gate_is_idempotent_after_crash_between_writes(lake, table_format):
    invalid = post(2, " ", event_id="", author_id=None, timestamp="2026-02-30")
    lake = configure_lake_input(
        lake, "bronze_events", [post(1, "\t"), invalid, invalid], table_format
    )
    accepted, quarantine = get_gate_tables(lake)
    uncommit_last_batch(lake, catch_up(lake, start_quarantine).job)
    assert (accepted.read().count(), quarantine.read().count()) == (0, 2)
    for start_job in QUALITY_GATE_JOBS * 2:
        uncommit_last_batch(lake, catch_up(lake, start_job).job)
    assert values(accepted.read(), "offset") == [1]
    reasons = ["bad_date", "no_author", "no_id", "no_text"]
    assert values(quarantine.read(), "reasons") == [reasons, reasons]


def test_untimely_posts_table_is_readable_by_path(spark, lake):
    lake = configure_lake_input(
        lake, "sentiment_events", [post(1), post(2, timestamp=None)], "parquet"
    )
    catch_up(lake, start_set_aside)
    untimely_df = spark.read.parquet(f"{lake.settings.root}/monitors/untimely_posts")
    assert values(untimely_df, "offset", "reason") == [(2, "no_event_time")]


def test_hourly_counts_include_only_on_time_posts_and_are_stateless(lake):
    def make_delayed_post(minute, delay_seconds):
        arrival_time = at(minutes=minute, seconds=delay_seconds)
        return post(
            0, timestamp=at(minutes=minute).isoformat(), kafka_timestamp=arrival_time
        )

    batches = [
        [
            make_delayed_post(30, -300),
            make_delayed_post(30, -301),
            post(0, timestamp="2999-01-01T00:00:00Z"),
        ],
        [
            make_delayed_post(30, 3600),
            make_delayed_post(30, 3601),
            post(0, timestamp=None),
            post(0, sentiment=None),
        ],
        [make_delayed_post(600, 0)],
        [make_delayed_post(601, 0)],
    ]
    for rows in batches:
        add(lake, "sentiment_events", rows)
        catch_up(lake, start_hourly_counts)
    uncommit_last_batch(lake, "hourly")
    assert state_rows(catch_up(lake, start_hourly_counts)) == 0
    hourly_counts = values(get_hourly_table(lake).read(), "window_start", "post_count")
    assert hourly_counts == [(at(), 2), (at(hours=10), 2)]

    catch_up(lake, start_set_aside)
    reasons = values(get_untimely_posts_table(lake).read(), "reason")
    assert reasons == ["in_the_future", "in_the_future", "no_event_time", "too_late"]


def test_backlog_split_across_micro_batches_drops_no_posts_as_late(lake):
    lake = lake.with_settings(max_bytes_per_batch=1)
    for _ in range(3):
        add(lake, "tech_events", make_posts_arriving_at([0, 6000]))
    assert len(catch_up(lake, start_trending).measures) >= 3
    assert values(trending_technologies(lake), "post_count") == [3] * 12


def test_counts_include_out_of_order_and_backfilled_posts(spark, lake):
    lake = lake.with_settings(alert_min_posts=1)

    def make_on_time_post(minute):
        ts = at(minutes=minute)
        return post(
            0, timestamp=ts.isoformat(), kafka_timestamp=ts, sentiment="negative"
        )

    for minute, operation in (
        (600, "append"),
        (601, "append"),
        (30, "append"),
        (31, "merge"),
    ):
        for name in ("tech_events", "sentiment_events"):
            getattr(lake.table(name), operation)(
                frame(spark, [make_on_time_post(minute)])
            )
        for stream in (
            start_hourly_counts(lake),
            start_trending(lake),
            start_alerts(lake),
        ):
            stream.wait()
    expected_counts = [(at(), 2), (at(hours=10), 2)]
    assert (
        values(get_hourly_table(lake).read(), "window_start", "post_count")
        == expected_counts
    )
    assert (
        values(get_alerts_table(lake).read(), "alert_start", "post_count")
        == expected_counts
    )
    assert values(trending_technologies(lake), "post_count") == [2] * 12


def test_technology_entering_ranking_includes_earlier_posts(lake):
    batches = [
        make_posts_arriving_at([1, 2], "aws azure grok java kafka")
        + make_posts_arriving_at([3]),
        make_posts_arriving_at([4, 5]),
        make_posts_arriving_at([6000]),
        make_posts_arriving_at([6001]),
    ]
    for rows in batches:
        add(lake, "tech_events", rows)
        stream = catch_up(lake, start_trending)
    first_window = trending_technologies(lake).filter(F.col("window_start") == at())
    assert values(first_window, "position", "technology", "post_count") == [
        (1, "spark", 3),
        (2, "aws", 2),
        (3, "azure", 2),
        (4, "grok", 2),
        (5, "java", 2),
    ]
    assert state_rows(stream) == 0


def test_alert_extends_across_restarts_and_shrinks_when_hour_drops_below_threshold(
    lake,
):
    lake = lake.with_settings(alert_min_posts=2, alert_negative_percent=50)

    def run_alerts(rows):
        add(lake, "sentiment_events", rows)
        catch_up(lake, start_alerts)
        uncommit_last_batch(lake, "alerts")
        return values(get_alerts_table(lake).read().drop("technology"))

    assert run_alerts(make_posts_arriving_at([1], sentiment="negative")) == []
    assert run_alerts(make_posts_arriving_at([59])) == [(at(), at(hours=1), 2, 1)]
    assert run_alerts(make_posts_arriving_at([60, 61], sentiment="negative")) == [
        (at(), at(hours=2), 4, 3)
    ]
    assert run_alerts(make_posts_arriving_at([62, 63, 64])) == [
        (at(), at(hours=1), 2, 1)
    ]


def test_burst_stays_open_across_restarts_until_session_gap_is_exceeded(lake):
    burst = ("someone", at(), at(minutes=20), 4)
    assert read_open_bursts(lake).count() == 0
    for minutes in ([0, 10], [10, 20, 30.001]):
        add(
            lake,
            "tech_events",
            make_posts_arriving_at(minutes)
            + make_posts_arriving_at(minutes, author_id=None),
        )
        catch_up(lake, start_bursts)
    assert (values(read_open_bursts(lake)), values(read_closed_bursts(lake))) == (
        [burst],
        [],
    )

    add(lake, "tech_events", make_posts_arriving_at([600]))
    catch_up(lake, start_bursts)
    uncommit_last_batch(lake, "bursts")
    catch_up(lake, start_bursts)
    assert values(open_sessions(lake), "post_count") == [1]
    assert (values(read_open_bursts(lake)), values(read_closed_bursts(lake))) == (
        [],
        [burst],
    )


def test_state_holds_only_open_sessions_and_late_posts_are_stored_separately(lake):
    for minutes in ([0], [20], [40], [600], [30, 31, 590]):
        add(lake, "tech_events", make_posts_arriving_at(minutes))
        catch_up(lake, start_bursts)
    assert values(read_closed_bursts(lake)) == []
    assert values(open_sessions(lake)) == [
        ("someone", at(minutes=590), at(minutes=600), 2)
    ]
    assert values(late_sessions(lake)) == [
        ("someone", at(minutes=30), at(minutes=31), 2)
    ]
    assert lake.spark.read.parquet(*open_sessions(lake).inputFiles()).count() == 1


def test_upsert_keeps_latest_change_regardless_of_arrival_order(lake):
    batches = [
        [payload("gone"), payload("edited", "new", operation="update", time_us=5)],
        [payload("gone", operation="delete", time_us=2), payload("tie", "first")],
        [payload("gone"), payload("edited", "old"), payload("tie", "second")],
    ]
    for batch_index, payloads in enumerate(batches):
        add(lake, "firehose_messages", messages(payloads, first_id=10 * batch_index))
        catch_up(lake, start_upserts)
        uncommit_last_batch(lake, "upserts")
    assert values(current_posts(lake), "event_id", "text") == [
        ("edited", "new"),
        ("tie", "second"),
    ]
    raw_df = lake.spark.read.parquet(*get_posts_table(lake).read().inputFiles())
    stored_rows = values(raw_df, "event_id", "text")
    assert stored_rows == [("edited", "new"), ("gone", None), ("tie", "second")]
