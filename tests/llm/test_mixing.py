"""Test that raking meets all target margins at once and that sampling follows the fitted rates."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmurlake.llm.mixing import (
    Margin,
    sample_balanced_corpus,
    rake_sampling_rates,
    raked_sample,
)
from murmurlake.session import configured
from tests.llm.support import (
    make_edge_case_documents,
    table,
    collect_sorted_tuples,
    write_corpus,
)
from tests.support import dataset_path

TARGETS = {"source": [5, 3, 2], "lang": [1, 1], "topic": [1, 2, 3, 4]}


@pytest.fixture
def skewed(spark):
    """Return synthetic documents with correlated source, language and topic."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "int(greatest(id % 7 - 4, 0)) AS source",
        "int(id % (3 + source) = 0) AS lang",
        "int((id % 11 + lang * (id % 13)) % 4) AS topic",
        "1 + id % 17 AS tokens",
    )


def build_margins(targets):
    return {
        name: Margin(F.col(name), dict(enumerate(weights)))
        for name, weights in targets.items()
    }


def test_rates_match_numpy_raking_and_sample_meets_targets(skewed):
    options = {"token_share": 1.0, "max_rate": 100, "tolerance": 1e-6}
    mixture = rake_sampling_rates(
        skewed, build_margins(TARGETS), F.col("tokens"), **options
    )
    tokens = np.zeros((3, 2, 4))
    rates = np.zeros((3, 2, 4))
    for row in mixture.cells.frame.collect():
        tokens[row.cell], rates[row.cell] = row.tokens, row.rate
    fitted = tokens.copy()
    for axis, weights in list(enumerate(TARGETS.values())) * 100:
        marginals = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(weights, marginals.shape)
            / sum(weights)
            * tokens.sum()
            / marginals
        )
    assert mixture.converged and rates.max() > 1
    assert rates == pytest.approx(fitted / tokens, rel=1e-5)

    sample_pdf = mixture.sample(skewed).toPandas()
    for name, weights in TARGETS.items():
        sampled_shares = sample_pdf.groupby(name).tokens.sum() / tokens.sum()
        assert list(sampled_shares) == pytest.approx(
            np.divide(weights, sum(weights)), abs=0.01
        )
    id_counts = Counter(sample_pdf.doc_id)
    assert Counter(mixture.sample(skewed.repartition(5)).toPandas().doc_id) == id_counts
    assert Counter(mixture.sample(skewed, seed=1).toPandas().doc_id) != id_counts


def test_underrepresented_source_is_fully_sampled_and_unlisted_source_is_excluded(
    skewed,
):
    mixture = rake_sampling_rates(
        skewed, build_margins({"source": [1, 1]}), F.lit(1), token_share=0.5
    )
    rates = collect_sorted_tuples(mixture.cells.frame, "cell.source", "rate")
    assert rates == [(0, pytest.approx(0.35, abs=1e-3)), (1, 1.0), (2, 0.0)]
    unknown_source_df = skewed.limit(3).withColumn("source", F.lit(9))
    assert (
        collect_sorted_tuples(mixture.draw(unknown_source_df), "rate", "copies")
        == [(0.0, 0)] * 3
    )


def test_rebalances_sample_corpus_across_all_three_dimensions(spark):
    result_pdf = raked_sample(spark, dataset_path("sf0.01")).toPandas()
    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    assert len(result_pdf) == 1000 and result_pdf.probability.between(0, 1).all()
    assert result_pdf.sampled.mean() == pytest.approx(
        result_pdf.probability.mean(), abs=0.05
    )
    for name in TARGETS:
        marginals = result_pdf.groupby(name, dropna=False)[
            ["n_tokens", "expected"]
        ].sum()
        target_shares = marginals.n_tokens**0.7 / (marginals.n_tokens**0.7).sum()
        assert list(marginals.expected / marginals.expected.sum()) == pytest.approx(
            list(target_shares), abs=0.005
        )


def test_sampling_edge_cases_preserves_columns_and_treats_duplicates_consistently(
    spark, tmp_path
):
    rows = make_edge_case_documents() * 2
    result_rows = raked_sample(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert len(result_rows) == len(rows) and all(
        0 < row.probability <= 1 for row in result_rows
    )

    sample_df = sample_balanced_corpus(table(spark, rows))
    sampled_rows = collect_sorted_tuples(sample_df, "doc_id", "text")
    assert sample_df.columns == table(spark, rows).columns
    assert all(sampled_rows.count(row) == rows.count(row) for row in sampled_rows)
    assert Counter(row[0] for row in sampled_rows) == Counter(
        row.doc_id for row in result_rows if row.sampled
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        Margin(F.col("source"), {"web": -1})


def test_totals_report_values_below_target(skewed):
    mixture = rake_sampling_rates(
        skewed, build_margins({"source": [1, 1]}), F.lit(1), token_share=0.5
    )
    assert collect_sorted_tuples(
        mixture.totals("source"), "value", "tokens", "target", "expected"
    ) == [
        (0, 21_430, 7500, pytest.approx(7500)),
        (1, 4285, 7500, 4285),
        (2, 4285, 0, 0),
    ]


def test_rakes_many_sources_with_language_skew_and_auto_broadcast_disabled(spark):
    documents_df = spark.range(20_000).selectExpr(
        "id div 4 source", "if(id % 4 = 0, 'de', NULL) lang"
    )
    margins = {
        "source": Margin(F.col("source")),
        "lang": Margin(F.col("lang"), smoothing=0),
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixture = rake_sampling_rates(documents_df, margins, F.lit(1), token_share=0.3)
    tokens_by_lang = {
        row.value: row.expected for row in mixture.totals("lang").collect()
    }
    assert tokens_by_lang == pytest.approx({None: 3000, "de": 3000})
    assert list(mixture.totals("source").toPandas().expected) == pytest.approx(
        [1.2] * 5000
    )


def test_warns_when_raking_does_not_converge(skewed):
    with pytest.warns(UserWarning, match="still moving"):
        assert not rake_sampling_rates(
            skewed, build_margins(TARGETS), F.col("tokens"), max_sweeps=1
        ).converged
