"""Tests that every deterministic query matches its reference SQL run in DuckDB.

The remaining queries have dedicated tests and are only checked against empty tables here.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from murmurlake.catalog import discover_queries
from murmurlake.schemas import TABLE_SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    PACKAGE,
    assert_tables_equal,
    dataset_path,
    run_sql,
    write_tables,
)

QUERIES = discover_queries()

# Queries that reuse another query's SQL, or whose SQL omits nondeterministic columns.
SQL_OVERRIDES = {
    "gold_stream_snapshot": ("gold_batch_marts",),
    "gold_stream_incremental": ("gold_batch_marts",),
    "firehose_to_topic": ("published_events", "ingested_at"),
    "silver_history": ("daily_commits", "committed_at"),
    "mart_history": ("weekly_refreshes", "committed_at"),
    "bronze_compaction": ("bronze_days", "file_count"),
    "scorer_settings_trial": (
        "labels_by_setting",
        "model_calls",
        "largest_batch",
        "inference_ms",
    ),
}
QUERIES_WITH_SQL = {
    file.stem for file in PACKAGE.rglob("*.sql")
} & QUERIES.keys() | SQL_OVERRIDES.keys()
# Expected row counts for queries without reference SQL that return rows even on empty input.
FIXED_ROW_COUNTS = {"stream_progress": 1}
CASES = [
    (name, dataset)
    for name in sorted(QUERIES)
    for dataset in (
        ("sample", "odd", "empty") if name in QUERIES_WITH_SQL else ("empty",)
    )
]


def check(spark, name, data_dir):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
    )
    result = QUERIES[name](session, data_dir)
    if name in QUERIES_WITH_SQL:
        sql_name, *ignored_columns = SQL_OVERRIDES.get(name, (name,))
        assert_tables_equal(result.drop(*ignored_columns), run_sql(sql_name, data_dir))
    else:
        assert result.count() == FIXED_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures; serial runs idle most cores."""
    data_dirs = {
        "sample": dataset_path("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
        ),
    }
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
