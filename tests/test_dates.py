"""Tests for date and timestamp functions, using a session time zone with a large UTC offset."""

from datetime import UTC, date, datetime

from murmurlake.functions.dates import (
    utc_date,
    utc_floor,
    utc_week,
    parse_local_date,
    parse_iso_timestamp,
)
from tests.support import at, frame, collect_by_offset, post, texts


def test_parse_local_date_ignores_time_zone(spark):
    inputs = [
        "2026-03-05T23:30:00-05:00",
        "2026-03-05",
        "2026-03-05Tgarbage",
        "2026-03-0512",
    ]
    assert (
        collect_by_offset(texts(spark, inputs), parse_local_date("text"))
        == [date(2026, 3, 5)] * 4
    )


def test_parse_local_date_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "soon",
        "2026",
        "2026-3-5",
        " 2026-03-05",
        "2026-13-01",
        "2026-02-29",
    ]
    assert collect_by_offset(texts(spark, inputs), parse_local_date("text")) == [
        None
    ] * len(inputs)


def test_parse_iso_timestamp_requires_seconds_and_time_zone(spark):
    expected = {
        "2026-03-02T10:00:00Z": at(hours=10),
        "2026-03-02T10:00:00.5-05:30": at(hours=15.5, seconds=0.5),
        "2026-03-02T10:00:00.9999999999+00:00": at(hours=10, microseconds=999_999),
        "2026-03-02T10:00:00": None,
        "2026-03-02T10:00Z": None,
        "2026-03-02 10:00:00Z": None,
        "2026-03-02T24:00:00Z": None,
        "2026-03-02T10:00:60Z": None,
        "2026-03-02T10:00:00.Z": None,
        "2026-03-02T10:00:00+0100": None,
        "2026-03-02T10:00:00+01:75": None,
        "2026-03-02T10:00:00Z\n": None,
    }
    assert collect_by_offset(
        texts(spark, expected), parse_iso_timestamp("text")
    ) == list(expected.values())


def test_truncates_to_day_week_and_hour_in_utc(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    timestamps = [at(microseconds=-1), at(), pre_epoch]
    posts = frame(
        spark, [post(n, kafka_timestamp=ts) for n, ts in enumerate(timestamps)]
    )
    week_starts = [date(2026, 2, 23), date(2026, 3, 2), date(1969, 12, 29)]
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert collect_by_offset(posts, utc_date("kafka_timestamp")) == [
        ts.date() for ts in timestamps
    ]
    assert collect_by_offset(posts, utc_week("kafka_timestamp")) == week_starts
    assert collect_by_offset(posts, utc_floor("kafka_timestamp", 3600)) == hour_starts
