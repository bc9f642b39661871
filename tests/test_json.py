"""Tests for JSON decoding and encoding against Python's parser. Malformed inputs are synthetic."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmurlake.operators.events import decode_records, event_json
from murmurlake.operators.firehose import (
    POST_TYPE,
    ingest_outcome,
    normalize_messages,
    parse_messages,
)
from murmurlake.quality.records import profile_schema_drift, add_validation_status
from murmurlake.schemas import EVENT_FIELDS, KAFKA_POSITION_COLUMNS
from tests.support import (
    MONDAY,
    frame,
    collect_by_offset,
    messages,
    payload,
    post,
    records,
    values,
)

JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean"}
JSON_TYPES |= {list: "array", dict: "object", type(None): "null"}


def parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def topic(spark, strings):
    return frame(spark, records(text.encode() for text in strings), "topic_records")


@pytest.fixture(scope="module")
def damaged():
    """Return well-formed records and thousands of fuzzed copies with up to three mutations each."""
    rng = random.Random(1)
    event = dict.fromkeys(EVENT_FIELDS, "x") | {"text": 'é "q": \\ \n', "url": None}
    originals = [
        json.dumps(event),
        json.dumps(event, ensure_ascii=False, separators=(",", ":")),
        json.dumps(event | {"source": 1.5, "more": [{"a": "b"}, "c"], "ok": True}),
        '{"text" : "first", "text": null, "": {}, "\\u0075rl": "u", "a\\"b": -1e3}',
    ]
    tokens = ["", "", *"{}[]\",:\\ \t\n\x01'0-.eu", "null", "NaN", '"a":1,', "/**/"]
    strings = list(originals)
    for _ in range(4000):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 9]) :]
            )
        strings.append(text)
    return [
        *strings,
        "{}{}",
        "{},{}",
        "[{}]",
        '{},null],"a":[1',
        '{},null],"closed":true}',
    ]


def test_decodes_well_formed_objects_and_returns_nulls_otherwise(spark, damaged):
    decoded = collect_by_offset(
        decode_records(topic(spark, damaged)), F.struct(*EVENT_FIELDS)
    )
    for text, event in zip(damaged, decoded, strict=True):
        expected_event = parse_object(text) or {}
        for name, value in event.items():
            expected = expected_event.get(name)
            assert (
                value if isinstance(expected, str | None) else json.loads(value)
            ) == expected, text


def test_validation_status_reports_first_violation_and_its_fields(spark, damaged):
    def get_expected_result(event):
        if event is None:
            return {"status": "not_an_object", "fields": []}
        violations = {
            "missing_field": set(EVENT_FIELDS) - set(event),
            "wrong_type": {
                n for n in EVENT_FIELDS if not isinstance(event.get(n), str | None)
            },
            "extra_field": set(event) - set(EVENT_FIELDS),
        }
        status = next(
            (status for status, names in violations.items() if names), "valid"
        )
        return {"status": status, "fields": sorted(violations.get(status, ()))}

    results = collect_by_offset(
        add_validation_status(topic(spark, damaged)), F.struct("status", "fields")
    )
    assert len({result["status"] for result in results}) == 5
    for text, result in zip(damaged, results, strict=True):
        assert result == get_expected_result(parse_object(text)), text


def test_schema_drift_counts_last_value_of_each_field(spark, damaged):
    events = filter(None, map(parse_object, damaged))
    expected = Counter(
        (name, JSON_TYPES[type(v)]) for event in events for name, v in event.items()
    )
    actual = values(
        profile_schema_drift(topic(spark, damaged)), "field", "json_type", "records"
    )
    assert {(name, json_type): count for name, json_type, count in actual} == expected


def test_large_string_with_many_escapes_is_valid(spark):
    large_record = topic(
        spark, [json.dumps(dict.fromkeys(EVENT_FIELDS, 'é"a' * 100_000))]
    )
    assert values(add_validation_status(large_record), "status") == ["valid"]
    assert profile_schema_drift(large_record).count() == len(EVENT_FIELDS)


def test_undecodable_records_preserve_row_and_offset(spark):
    undecodable = frame(
        spark, records([None, b"", b'{"text": "\xff"}']), "topic_records"
    )
    assert values(decode_records(undecodable), "offset", "text") == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert collect_by_offset(add_validation_status(undecodable), "status") == [
        "no_value",
        "no_value",
        "not_an_object",
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.fixed_dictionaries(dict.fromkeys(EVENT_FIELDS, st.none() | st.text())))
)
def test_event_encoding_round_trips(spark, events):
    posts = frame(spark, [post(offset) | event for offset, event in enumerate(events)])
    value = event_json().cast("binary").alias("value")
    encoded = posts.select(
        *KAFKA_POSITION_COLUMNS, value, F.col("kafka_timestamp").alias("timestamp")
    )
    assert collect_by_offset(decode_records(encoded), F.struct(*EVENT_FIELDS)) == events


def test_encoding_preserves_nulls_field_order_and_unicode(spark):
    (text,) = collect_by_offset(frame(spark, [post(0, "é 好\n")]), event_json())
    assert tuple(json.loads(text)) == EVENT_FIELDS
    assert '"text":"é 好\\n"' in text and '"url":null' in text


def test_ingest_outcome_uses_first_matching_condition(spark):
    expected = {
        payload("k")[:-1]: "malformed",
        f"[{payload('k')}]": "malformed",
        '{"Kind": "commit"}': "not_commit",
        '{"kind": "commit", "commit": []}': "not_create",
        payload("k", operation="update"): "not_create",
        payload("k", **{"$type": "app.bsky.feed.like"}): "not_post",
        payload("k", None): "no_text",
        payload("k", ""): "no_text",
        payload("k", " "): "published",
        payload("k", time_us="noon", reply=7, langs={"a": 1}): "published",
    }
    parsed = parse_messages(frame(spark, messages(expected), "firehose_messages"))
    outcomes = collect_by_offset(
        parsed.withColumnRenamed("message_id", "offset"), ingest_outcome()
    )
    assert outcomes == list(expected.values())


def test_normalize_messages_extracts_event_fields(spark):
    payloads = [
        payload("a", langs=["de", "en"], createdAt="soon"),
        payload("b", langs="en"),
        payload("c", langs=[]),
        payload(7, {"a": 1}, did=None),
    ]
    events = normalize_messages(
        frame(spark, messages(payloads), "firehose_messages"), F.lit(MONDAY)
    )
    assert values(events, "event_id", "author_id", "timestamp", "text", "language") == [
        ("7", None, None, '{"a":1}', None),
        ("a", "a", "soon", "spark", "de"),
        ("b", "a", None, "spark", None),
        ("c", "a", None, "spark", None),
    ]
    assert set(values(events, "ingested_at")) == {"2026-03-02T00:00:00.000000+00:00"}


def test_type_mismatch_does_not_affect_other_fields_regardless_of_position(spark):
    rng = random.Random(2)
    fuzz_values = [
        None,
        "",
        "en",
        7,
        True,
        [],
        [None],
        [["en"]],
        [{"text": "x"}],
        {},
        {"uri": {}},
    ]

    def mutate(value):
        if rng.random() < 0.08:
            return rng.choice(fuzz_values)
        if not isinstance(value, dict):
            return value
        return {
            name: mutate(value[name]) for name in rng.sample(list(value), len(value))
        }

    def get_field(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    def as_text(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    original = json.loads(payload("k", langs=["en"], reply={"parent": {"uri": "u"}}))
    mutated = [mutate(original) for _ in range(3000)]
    expected = []
    for message_id, message in enumerate(mutated):
        commit = get_field(message, "commit")
        record = get_field(message, "commit", "record")
        kinds = (
            get_field(message, "kind"),
            get_field(commit, "operation"),
            get_field(record, "$type"),
        )
        text = as_text(get_field(record, "text"))
        tags = get_field(record, "langs")
        if kinds == ("commit", "create", POST_TYPE) and text:
            language = as_text(tags[0]) if tags and isinstance(tags, list) else None
            expected.append((message_id, as_text(commit["rkey"]), text, language))
    raw_messages = frame(spark, messages(map(json.dumps, mutated)), "firehose_messages")
    events = normalize_messages(raw_messages, F.lit(MONDAY))
    assert values(events, "message_id", "event_id", "text", "language") == expected


NUMBERS = [
    "1772409600.123",
    "1e400",
    "-1E400",
    "12345678901234567890.1",
    "1.10",
    "-0",
    "1e-400",
]


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [*NUMBERS, "7", "true", '[1.50,"2.50 \\" 3.0",{"a":1e2}]']
    payloads = [
        f'{{"event_id": {value}, "text": "costs 1.50, \\"2e3\\""}}'
        for value in literals
    ]
    events = decode_records(topic(spark, payloads))
    assert collect_by_offset(events, "event_id") == literals
    assert set(values(events, "text")) == {'costs 1.50, "2e3"'}

    payloads = [payload("N", langs=["N"]).replace('"N"', number) for number in NUMBERS]
    posts = normalize_messages(
        frame(spark, messages(payloads), "firehose_messages"), F.lit(MONDAY)
    )
    assert values(posts, "message_id", "event_id", "language", "text") == [
        (message_id, number, number, "spark")
        for message_id, number in enumerate(NUMBERS)
    ]
