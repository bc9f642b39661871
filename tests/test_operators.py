"""Tests for operators that handle skewed keys and large groups, against brute-force results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmurlake.insights.threads import find_thread_roots
from murmurlake.monitoring.offsets import find_missing_offsets
from murmurlake.operators import lookup as lookups
from murmurlake.operators.dedup import (
    deduplicate_by_arrival,
    deduplicate_against_stored,
)
from murmurlake.operators.frequent import MAX_TRACKED_ITEMS, find_frequent_values
from murmurlake.operators.lookup import join_lookup
from murmurlake.operators.percentiles import summarize_with_percentile
from murmurlake.schemas import LONG, STRING, record
from murmurlake.session import configured
from murmurlake.sources.storage import save
from tests.support import at, frame, post, values


def test_dedup_keeps_earliest_arrival_and_treats_null_ids_as_equal(spark):
    rows = [
        post(1, event_id="a"),
        post(2, event_id="a", kafka_timestamp=at(), partition=1),
        post(3, event_id="a", kafka_timestamp=at()),
        post(4, event_id="A"),
        post(5, event_id=None),
        post(6, event_id=None),
    ]
    deduped = deduplicate_by_arrival(frame(spark, rows * 2), copies=F.count("*"))
    assert values(deduped, "event_id", "offset", "copies") == [
        (None, 5, 4),
        ("A", 4, 2),
        ("a", 3, 6),
    ]


def test_dedup_drops_already_stored_ids_including_null(spark):
    stored = frame(spark, [post(8, event_id=None), post(9, event_id="a"), post(10)])
    posts = frame(
        spark, [post(n, event_id=key) for n, key in enumerate([None, "a", "b", "b"])]
    )
    assert values(deduplicate_against_stored(posts, stored), "event_id", "offset") == [
        ("b", 2)
    ]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    size = 30 * MAX_TRACKED_ITEMS
    value = F.expr(
        f"CASE WHEN id % 3 = 0 THEN -1 WHEN id > {0.99 * size} THEN -2 ELSE id END"
    )
    frequent = {
        row.item: row
        for row in find_frequent_values(spark.range(size), value, 0.004).collect()
    }
    assert set(frequent) == {-1, -2}
    assert frequent[-1].total == size
    assert frequent[-1]["count"] == pytest.approx(size / 3, abs=size * 0.0003)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_limit_distributes_skewed_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(30_000, numPartitions=32).withColumn("key", join_key)
    lookup_table = save(
        spark.range(0, 30_000, 2).selectExpr("int(id) AS key", "-id AS found")
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        joined = join_lookup(skewed_df, lookup_table, ["key"], how)
        assert values(joined) == values(skewed_df.join(lookup_table.frame, "key", how))
        key_partitions = values(
            joined.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    assert max(Counter(key_partitions).values()) < 10_000 / 3


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentiles_match_full_sort(spark, percent):
    rng = random.Random(percent)
    groups = {
        "single": [7],
        "equal": [-3] * 50,
        "signs": [rng.randint(-5, 5) for _ in range(101)],
        "close": [10**17 + rng.randrange(10 ** rng.randint(1, 14)) for _ in range(400)],
        "far": [rng.randint(-(2**62), 2**62) for _ in range(400)],
    }
    rows = [{"name": name, "n": n} for name, numbers in groups.items() for n in numbers]
    summary = summarize_with_percentile(
        frame(spark, rows, record(name=STRING, n=LONG)), ["name"], "n", percent
    )
    assert values(summary, "name", "count", "min", "max", "percentile") == sorted(
        (
            name,
            len(ns),
            min(ns),
            max(ns),
            sorted(ns)[math.ceil(percent * len(ns) / 100) - 1],
        )
        for name, ns in groups.items()
    )


def test_finds_offset_gaps_across_bitmap_word_and_block_boundaries(spark):
    rng = random.Random(3)
    offsets = {*range(0, 64), *range(128, 400), 447, 448, 511, 513, 2**40 - 1, 2**40}
    offsets = sorted(offsets | set(rng.sample(range(600, 1500), 500)))
    rows = [post(offset) for offset in offsets] * 2 + [post(5, partition=1)]
    gaps = find_missing_offsets(frame(spark, rows), block_bits=7)
    assert values(
        gaps, "first_missing", "last_missing", "before_time", "after_time"
    ) == [
        (low + 1, high - 1, post(low)["kafka_timestamp"], post(high)["kafka_timestamp"])
        for low, high in zip(offsets, offsets[1:])
        if high - low > 1
    ]


@pytest.mark.parametrize("broadcast_rows", [lookups.MAX_BROADCAST_ROWS, 0])
def test_thread_roots_match_parent_traversal(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    parents = {f"deep{n}": f"deep{n - 1}" for n in range(70)}
    parents |= {"self": "self", "ping": "pong", "pong": "ping", "lonely": None}
    parents |= {f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)}
    for i in range(300):
        parents[f"any{i}"] = rng.choice([None, "unseen", *parents])
    parents |= {f"crowd{n}": "deep2" for n in range(2000)}

    def find_root(uri):
        path = [uri]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return uri, path[-1], len(path) - 1, path[-1].upper()

    rows = [
        {"uri": uri, "parent": parent, "technology": uri.upper()}
        for uri, parent in parents.items()
    ]
    posts = frame(spark, rows, record(uri=STRING, parent=STRING, technology=STRING))
    assert values(find_thread_roots(save(posts))) == sorted(
        filter(None, map(find_root, parents))
    )
