"""Generate small test tables with a high proportion of edge cases. All data is synthetic."""

import json
import random

from murmurlake.schemas import EVENT_FIELDS
from tests.support import at, messages, payload, post

KEYWORDS = [
    ("spark", "data", 2),
    ("pyspark", "data", 3),
    ("Kafka", "data", 2),
    ("aws", "cloud", 1),
    ("c++", "programming", 4),
    ("delta lake", "data", 5),
    ("übersicht", "Data", None),
    ("o'reilly\\${x}", "books", None),
    ("never used", "unused", 9),
]
WORDS = [
    *(
        "Spark",
        "PySpark",
        "sparkle",
        "KAFKA",
        "#AWS",
        "laws",
        "𝒜aws",
        "aws٣",
        "_aws_",
        "C++",
    ),
    *(
        "cxx",
        "delta lake",
        "delta  lake",
        "ÜBERSICHT",
        "ubersicht",
        "O'Reilly\\${x}",
        "good",
    ),
    *(
        "GOOD!",
        "bad",
        "bad_bad",
        "café",
        "café",
        "both",
        "好",
        "😀",
        "#tag_1",
        "a#Été",
        "##",
    ),
    *('"quoted"', "\t", "\n", "null"),
]
TIMES = [
    *(
        "2026-03-02T10:00:00.123Z",
        "2026-03-05T23:30:00-05:00",
        "2026-03-02T00:10:00.1234567+14:00",
    ),
    *(
        "2026-03-03T10:00:00",
        "2026-03-04",
        "2026-03-04Tgarbage",
        "2026-02-30T10:00:00Z",
    ),
    *(
        "2026-3-4",
        " 2026-03-04",
        "2026-03-02T25:00:00Z",
        "2026-03-02 10:00:00Z",
        "soon",
        "",
        None,
    ),
    *("1969-12-31T23:59:59Z", "2999-01-01T00:00:00Z", "2026-03-02T10:00:00Z\n"),
]
LANGUAGES = [
    "en",
    "en",
    "EN",
    " de ",
    "pt-BR",
    "ja",
    "en_US",
    "en\n",
    "",
    " ",
    "😀",
    "ｚ",
    None,
]
SENTIMENTS = [
    "positive",
    "neutral",
    "negative",
    "negative",
    "negative",
    "Positive",
    "",
    None,
]
SCORES = [0.0, 0.3, 0.7, 0.7, 0.95, 1.0, 87.5, -0.1, float("nan"), None]
AUTHORS = ["bot", "bot", "bot", "ann", "Ann", "", " ", None]
# Minutes since the start of the first Monday. Covers ties, week/session boundaries and an empty week.
ARRIVAL_MINUTES = [-1, 0, 0, 10, 20, 31, 59, 60, 61, 125, 1440, 10_079, 10_080, 30_300]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{'text': 'spark'}",
    '{"text": "spark"',
]


def make_edge_case_tables(size: int = 400) -> dict[str, list[dict]]:
    choice = random.Random(7).choice

    def make_text() -> str:
        length = choice([0, 1, 3, 6, 6, 9, 120])
        return " ".join(choice(WORDS) for _ in range(length)) or choice(["", " "])

    def make_post(index: int, **overrides) -> dict:
        arrival_time = at(
            minutes=choice(ARRIVAL_MINUTES), microseconds=choice([0, 0, 1])
        )
        defaults = {
            "author_id": choice(AUTHORS),
            "timestamp": choice(
                [choice(TIMES), at(minutes=choice(ARRIVAL_MINUTES)).isoformat()]
            ),
            "language": choice(LANGUAGES),
            "ingested_at": choice([arrival_time.isoformat(), choice(TIMES)]),
            "topic": choice(["posts", "more"]),
            "partition": choice([0, 0, 1]),
            "kafka_timestamp": arrival_time,
            "sentiment": choice(SENTIMENTS),
            "sentiment_score": choice(SCORES),
        }
        return post(index + choice([0, 0, 2**40]), make_text(), **defaults) | overrides

    def make_firehose_payload() -> str:
        parent_uri = f"at://{choice(['a', 'b'])}/app.bsky.feed.post/{choice(range(60))}"
        valid_json = payload(
            choice([None, 5, *map(str, range(60))]),
            choice([make_text(), make_text(), make_text(), None, 12]),
            did=choice(["a", "a", "a", "b", None]),
            operation=choice(["create"] * 5 + ["update", "delete", "Create", None]),
            time_us=choice([1, 2, 2, 3, 2**50, None, 1.5, "9"]),
            createdAt=choice(TIMES),
            langs=choice([["en", "de"], ["ja"], [], [None], "en", None]),
            reply=choice(
                [
                    None,
                    "none",
                    {"parent": {"uri": parent_uri}},
                    {"parent": {"uri": parent_uri}},
                ]
            ),
        )
        invalid_payloads = [
            '{"kind": "account"}',
            '{"kind": "commit", "commit": 3}',
            valid_json[:-1],
            valid_json + "x",
        ]
        return choice(
            [valid_json] * 40 + MALFORMED_JSON + invalid_payloads + [f"[{valid_json}]"]
        )

    def make_kafka_value(row: dict) -> bytes | None:
        event = {name: row.get(name) for name in EVENT_FIELDS}
        overrides = choice(
            [
                {"text": 5},
                {"url": ["a"], "event_id": True},
                {"Text": {"a": 1}, "é": "1"},
            ]
        )
        valid_json = json.dumps(event, ensure_ascii=choice([True, False]))
        variants = [
            json.dumps(event | overrides),
            json.dumps(overrides),
            json.dumps(event, indent=1),
            "{}",
        ]
        serialized = choice(
            [valid_json] * 8 + variants * 2 + [choice(MALFORMED_JSON), valid_json + "}"]
        )
        return choice([serialized.encode()] * 12 + [None, b'{"text": "spark \xff"}'])

    def make_progress_report(index: int) -> dict:
        offset_entry = {
            "partition": choice([0, 1, None]),
            "end_offset": 5,
            "latest_offset": choice([3, 9]),
        }
        return {
            "run_id": f"run{index % 7}",
            "batch_id": index,
            "query_id": choice(["q1", "q2"]),
            "stage": choice(["bronze", "sentiment", "Gold"]),
            "started_at": at(
                minutes=choice(ARRIVAL_MINUTES), microseconds=choice([0, 999])
            ),
            "duration_ms": choice([None, 0, 10_000, 10_001, 2**40 + index, index]),
            "inference_ms": choice([None, 0, 40]),
            "input_rows": choice([None, 0, 7]),
            "offsets": choice(
                [
                    None,
                    [],
                    [None, offset_entry],
                    [offset_entry, offset_entry | {"end_offset": 1}],
                ]
            ),
            "error": choice([None, None, None, "", "Timeout", " Lost : a: b"]),
        }

    event_ids = [None, None, "", " ", "k1", "K1", *map(str, range(size // 3))]
    bronze = [
        make_post(
            index,
            event_id=choice(event_ids),
            text=choice([make_text(), make_text(), make_text(), None]),
        )
        for index in range(size)
    ]
    silver = [
        make_post(0, event_id=None),
        *(make_post(index) for index in range(1, size)),
    ]
    reports = [make_progress_report(index) for index in range(size // 4)]
    weights = {
        "good": (0, 0, 1),
        "bad": (1, 0, 0),
        "both": (2, 0, 2),
        "café": (0, 900, -900),
    }
    weights |= {"": (5, 0, 0), "SPARK": (5, 0, 0), "delta lake": (5, 0, 0)}
    polarities = {
        "Good": "positive",
        "bad": "negative",
        "both": "positive",
        "BOTH": "negative",
    }
    polarities |= {
        "café": "mixed",
        "delta lake": "positive",
        "好": "positive",
        "😀": "positive",
    }
    contents = [None, "", "\n", "\ufeffa\r\nb\rc\n\n d ", "\ufeff"]
    contents += ["a\u2028b\x85\r\r\n", "\n\ufeff"]
    files = [
        {"file_id": 3 * n, "landed_at": at(minutes=n % 3), "content": content}
        for n, content in enumerate(contents * 2)
    ]
    account_events = [
        ("ann", 1, False),
        ("ann", 2, True),
        ("ann", 1, False),
        ("Ann", 1, False),
    ]
    account_events += [("bot", 3, True), ("bot", 3, False), (None, 9, False)]
    account_events += [("ann", 9.5, False), ("ann", "9", False), ("ann", 9, "false")]
    account_payloads = (
        json.dumps(
            {
                "kind": "account",
                "did": did,
                "time_us": time_us,
                "account": {"active": active},
            }
        )
        for did, time_us, active in account_events
    )
    return {
        "feed_files": files + files[:5],
        "firehose_messages": [
            {
                "message_id": n,
                "received_at": at(minutes=choice(ARRIVAL_MINUTES)),
                "payload": make_firehose_payload(),
            }
            for n in range(3 * size - 12, -12, -3)
        ]
        + messages(account_payloads, first_id=3 * size),
        "topic_records": [
            row | {"timestamp": row["kafka_timestamp"], "value": make_kafka_value(row)}
            for row in bronze
        ],
        "bronze_events": [
            *bronze,
            *bronze[:20],
            make_post(size, **dict.fromkeys(EVENT_FIELDS)),
        ],
        "tech_events": silver,
        "sentiment_events": silver,
        "progress_reports": reports + reports[:20],
        "tech_keywords": [
            {"keyword": keyword, "category": category, "technology_rank": rank}
            for keyword, category, rank in KEYWORDS
        ],
        "model_weights": [
            {
                "term": term,
                "negative_weight": negative,
                "neutral_weight": neutral,
                "positive_weight": positive,
            }
            for term, (negative, neutral, positive) in weights.items()
        ],
        "sentiment_lexicon": [
            {"term": t, "polarity": polarities[t]} for t in polarities
        ]
        * 2,
    }
