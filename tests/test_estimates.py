"""Tests that approximate and bounded-state results stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmurlake.insights.sketches import (
    approx_distinct_authors,
    approx_heavy_authors,
    estimate_distinct_authors,
    build_daily_author_sketches,
)
from murmurlake.monitoring.latency import PERCENTILES, approx_latency_percentiles
from murmurlake.operators.vocabulary import Vocabulary
from murmurlake.scoring.samples import sample_per_language, sampled_sentiment_estimate
from murmurlake.sources.inputs import read_table
from murmurlake.streaming.silver import stream_dedup_watermark
from tests.odd_tables import make_edge_case_tables
from tests.support import dataset_path, frame, post, run_sql, values, write_tables


@pytest.fixture(scope="module", params=["sf0.1", "odd rows"])
def data_dir(request, tmp_path_factory):
    if request.param == "odd rows":
        return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    return dataset_path(request.param)


def pair_with_exact_rows(actual, sql, data_dir, *keys):
    """Pair each result row with its exact row by key, asserting equal, non-empty key sets."""
    exact = {
        tuple(row[name] for name in keys): row
        for row in run_sql(sql, data_dir).to_pylist()
    }
    rows = actual.toArrow().to_pylist()
    assert {tuple(row[name] for name in keys) for row in rows} == set(exact) != set()
    return [(row, exact[tuple(row[name] for name in keys)]) for row in rows]


def test_approx_distinct_authors_within_tolerance(spark, data_dir):
    actual = approx_distinct_authors(spark, data_dir)
    keys = ("technology", "grain", "period_start")
    for row, exact in pair_with_exact_rows(actual, "exact_audience", data_dir, *keys):
        assert row["post_count"] == exact["post_count"]
        assert row["approx_authors"] == pytest.approx(exact["authors"], rel=0.05, abs=2)


def test_high_cardinality_sketch_has_bounded_size_and_error(spark):
    posts = spark.range(400_000).selectExpr(
        "string(id % 250000) AS author_id",
        "'aws' AS text",
        "timestamp_seconds(id) kafka_timestamp",
    )
    sketches = build_daily_author_sketches(posts, Vocabulary.standard())
    assert sketches.agg(F.max(F.length("authors"))).first()[0] < 20_000
    (estimate,) = values(
        estimate_distinct_authors(sketches).filter("grain = 'all'"), "approx_authors"
    )
    assert estimate == pytest.approx(250_000, rel=0.03)


def test_approx_latency_percentiles_within_tolerance(spark, data_dir):
    actual = approx_latency_percentiles(spark, data_dir)
    pairs = pair_with_exact_rows(actual, "sorted_latencies", data_dir, "arrival_date")
    assert set(Counter(row["arrival_date"] for row, _ in pairs).values()) == {
        len(PERCENTILES)
    }
    for row, exact in pairs:
        latencies = exact["latencies"]
        quantile = row["percentile"] / 100
        min_rank = max(math.floor((quantile - 0.005) * len(latencies)), 1)
        max_rank = min(
            math.ceil((quantile + 0.005) * len(latencies)) + 1, len(latencies)
        )
        assert row["measured"] == len(latencies)
        assert latencies[min_rank - 1] <= row["latency_us"] <= latencies[max_rank - 1]


def test_approx_heavy_authors_within_tolerance(spark, data_dir):
    posts = read_table(spark, data_dir, "bronze_events").filter("author_id IS NOT NULL")
    exact = Counter(values(posts, "author_id"))
    total = exact.total()
    actual = {
        row.author_id: row for row in approx_heavy_authors(spark, data_dir).collect()
    }
    assert (
        {author for author, n in exact.items() if n >= 0.005 * total}
        <= set(actual)
        != set()
    )
    for author, row in actual.items():
        assert exact[author] >= 0.003 * total and row.total_rows == total
        assert abs(row.approx_rows - exact[author]) <= math.ceil(0.001 * total)


def test_sampled_sentiment_within_tolerance(spark, data_dir):
    actual = sampled_sentiment_estimate(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        actual, "label_shares_by_language", data_dir, "language"
    ):
        is_fully_sampled = exact["sampled"] == exact["post_count"]
        assert row == pytest.approx(exact, abs=1e-12 if is_fully_sampled else 0.05)


def test_sample_is_uniform_and_deterministic_for_given_seed(spark):
    rows = [post(n, str(n)) for n in range(4000)] + [post(4000, "4000", language="")]
    posts = frame(spark, [*rows, post(4001, language=None)])

    def sample_offsets(df, seed):
        return [
            int(text) for text in values(sample_per_language(df, 400, seed), "text")
        ]

    sample = sample_offsets(posts, seed=1)
    assert len(set(sample)) == 401 and 4000 in sample
    assert sum(offset < 2000 for offset in sample) == pytest.approx(200, abs=40)
    assert (
        sample_offsets(posts.repartition(3), seed=1)
        == sample
        != sample_offsets(posts, seed=2)
    )


def test_watermark_dedup_keeps_all_ids_and_drops_duplicates_within_one_hour(
    spark, data_dir
):
    actual = stream_dedup_watermark(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        actual, "qualifying_copies", data_dir, "event_id"
    ):
        assert row["copies"] == exact["copies"]
        assert (
            1
            <= row["kept_rows"]
            <= (1 if exact["span_seconds"] < 3600 else exact["copies"])
        )
