"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from murmurlake.catalog import discover_queries
from murmurlake.plans.loads import arrived_in_range
from murmurlake.quality import records
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save
from tests.support import dataset_path


@pytest.fixture
def plan(spark, capsys):
    def explain(query):
        if isinstance(query, str):
            query = discover_queries()[query](spark, dataset_path("sf0.001"))
        capsys.readouterr()
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sentiment_summary", {"sentiment"}),
        ("language_top10", {"language", "sentiment"}),
        ("timeline_pivot", {"timestamp", "sentiment"}),
        ("technology_trends", {"text", "sentiment"}),
        ("technology_cooccurrence", {"text", "sentiment"}),
        ("technology_weekly_movers", {"text", "kafka_timestamp"}),
        ("gold_base_counts", {"timestamp", "text", "language", "sentiment"}),
        ("approx_heavy_authors", {"author_id"}),
        ("dq_volume_anomaly", {"kafka_timestamp"}),
    ],
)
def test_report_uses_one_column_pruned_scan_without_joins_or_python_udfs(
    plan, name, columns
):
    plan_text = plan(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert not re.search("Join|Cartesian|EvalPython", plan_text)


def test_schema_drift_uses_one_column_pruned_scan_and_avoids_single_partition(
    plan, monkeypatch
):
    plans = []

    def capture_plan_and_save(df, **metrics):
        plans.append(plan(df))
        return save(df, **metrics)

    monkeypatch.setattr(records, "save", capture_plan_and_save)
    report_plan = plan("dq_schema_drift")
    (count_plan,) = plans
    assert re.findall(r"ReadSchema: struct<(.*)>", count_plan) == [
        "timestamp:timestamp,value:binary"
    ]
    assert not re.search(
        "Join|Cartesian|EvalPython|SinglePartition", count_plan + report_plan
    )


def test_text_is_lowercased_once_for_all_keywords(plan):
    assert plan("technology_trends").count("lower(text") == 1


def test_dedup_uses_partial_aggregation_and_one_shuffle(plan):
    plan_text = plan("dedup_events_by_author")
    assert "partial_min" in plan_text
    assert plan_text.count("hashpartitioning") == 1


def test_ranking_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("technology_top_posts"))


def test_sample_posts_scores_after_limit_in_one_udf_call(plan):
    tree = plan("sample_posts").split("\n\n")[0]
    assert tree.count("EvalPython") == 1
    assert tree.index("ArrowEvalPython") < tree.index("TakeOrderedAndProject")


def test_load_date_range_filter_is_pushed_down(spark, plan):
    posts = read_table(spark, dataset_path("sf0.001"), "sentiment_events")
    plan_text = plan(posts.filter(arrived_in_range(date(2026, 3, 9), days=7)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(kafka_timestamp.*LessThan", plan_text
    )
