"""Test corpus queries for parity with DuckDB SQL, empty input handling, and physical plans."""

import re

import pytest

from murmurlake.llm import corpus
from murmurlake.llm.chat import repaired_conversations
from murmurlake.llm.decontamination import benchmark_overlap
from murmurlake.llm.exact_dedup import exact_copies
from murmurlake.llm.language_model import language_model_scores
from murmurlake.llm.line_dedup import deduplicated_lines
from murmurlake.llm.mixing import raked_sample
from murmurlake.llm.near_dedup import near_duplicate_groups
from murmurlake.llm.quality import quality_scores
from murmurlake.llm.token_records import token_record_manifest
from murmurlake.llm.warc import archived_pages
from murmurlake.sources.storage import save
from tests.llm.support import get_executed_plan, run_corpus_sql, write_corpus
from tests.support import assert_tables_equal, dataset_path

QUERIES_WITH_SQL = [archived_pages, benchmark_overlap, deduplicated_lines, exact_copies]
QUERIES_WITHOUT_SQL = [
    language_model_scores,
    near_duplicate_groups,
    quality_scores,
    raked_sample,
    repaired_conversations,
    token_record_manifest,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query):
    data_dir = dataset_path("sf0.01")
    assert_tables_equal(
        query(spark, data_dir), run_corpus_sql(query.__name__, data_dir)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [benchmark_overlap, deduplicated_lines, exact_copies, raked_sample]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, query
):
    plans = []

    def save_spy(df, **metrics):
        plans.append(get_executed_plan(df))
        return save(df, **metrics)

    monkeypatch.setattr(corpus, "save", save_spy)
    plans.append(get_executed_plan(query(spark, dataset_path("sf0.001"))))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
