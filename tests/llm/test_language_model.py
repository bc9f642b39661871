"""Test the Pitman-Yor model's sampler, counts and probabilities against a pure Python reference."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from murmurlake.llm.bigrams import BOUNDARY_TOKEN, unpack, unpack_words
from murmurlake.llm.language_model import (
    PitmanYorPrior,
    fit_language_model,
    language_model_scores,
)
from murmurlake.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_table_counts,
    log_stirling,
)
from tests.llm.support import (
    make_edge_case_documents,
    split_lowercase_words,
    generate_text,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)
from tests.support import dataset_path


def extract_bigrams(text):
    return list(
        pairwise([BOUNDARY_TOKEN, *split_lowercase_words(text), BOUNDARY_TOKEN])
    )


def training_rows():
    """Return a skewed corpus in which one bigram accounts for a large share of the tokens."""
    random_rows = [
        (n, generate_text(n, random.Random(n).randrange(40), 12)) for n in range(100)
    ]
    return (
        random_rows
        + [(100 + n, "Hot hot " * 200) for n in range(3)]
        + make_edge_case_documents()[:4]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, training_rows()), burn_in=1, samples=2, tile_tokens=150
    )


def index_rows_by(dataset, key_col):
    arrow_table = dataset.frame.toArrow()
    rows = (
        dict(zip(arrow_table.column_names, values))
        for values in zip(*arrow_table.columns)
    )
    return {row[key_col].as_py(): row for row in rows}


def build_restaurant_counts(model, sample):
    """Return a sample's Chinese restaurant process (CRP) counts by context and word.

    Each value is a (customers, tables) pair. The parent restaurant's context is None.
    """
    stripes = index_rows_by(model.counts.stripes, "stripe")
    tiles = index_rows_by(sample.tiles, "tile")
    words_by_stripe = {
        n: unpack_words([row["words"]]).cast("string").tolist()
        for n, row in stripes.items()
    }
    crp_counts = {None: {}}
    for stripe, row in index_rows_by(sample.stripes, "stripe").items():
        count_pairs = zip(unpack(row["customers"]), unpack(row["tables"]))
        crp_counts[None].update(zip(words_by_stripe[stripe], count_pairs))
    for tile, row in index_rows_by(model.counts.tiles, "tile").items():
        context_vocab, word_vocab = (
            words_by_stripe[stripe] for stripe in divmod(tile, model.counts.side)
        )
        columns = row["contexts"], row["words"], row["counts"], tiles[tile]["tables"]
        for context_idx, word_idx, *count_pair in zip(*map(unpack, columns)):
            crp_counts.setdefault(context_vocab[context_idx], {})[
                word_vocab[word_idx]
            ] = tuple(count_pair)
    return crp_counts


def predict(crp_counts, sweep, context, word):
    probability = 1 / (len(crp_counts[None]) + 1)
    for prior, restaurant in (sweep.parent_prior, None), (sweep.context_prior, context):
        if word_counts := crp_counts.get(restaurant):
            customers, tables = word_counts.get(word, (0, 0))
            total_customers, total_tables = map(sum, zip(*word_counts.values()))
            backoff_mass = (
                prior.strength + prior.discount * total_tables
            ) * probability
            mass = customers - prior.discount * tables + backoff_mass
            probability = mass / (prior.strength + total_customers)
    return probability


def test_stirling_numbers_match_brute_force_enumeration():
    seatings = [((), 1.0)]
    for _ in range(7):
        seatings = [((*sizes, 1), weight) for sizes, weight in seatings] + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - 0.3))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    totals = [
        sum(weight for sizes, weight in seatings if len(sizes) == t) for t in range(8)
    ]
    assert np.exp(log_stirling(7, 0.3)[7]) == pytest.approx(totals)


@pytest.mark.parametrize(
    "customers", [1, 2, 5, MAX_TABULATED_CUSTOMERS, 3 * MAX_TABULATED_CUSTOMERS]
)
@pytest.mark.parametrize(("weight", "discount"), [(0.05, 0.5), (40, 0.9), (3000, 0.7)])
def test_sampled_table_counts_follow_conditional_distribution(
    customers, weight, discount
):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, discount)[
        customers
    ] + table_counts * math.log(weight)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_pmf @ table_counts
    std_dev = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    sampler_args = np.full(20_000, customers), np.full(20_000, float(weight))
    samples = sample_table_counts(*sampler_args, discount, np.random.default_rng(0))
    tolerance = 0.05 * std_dev + 0.01 + (customers > MAX_TABULATED_CUSTOMERS)
    assert (samples.mean(), samples.std()) == pytest.approx(
        (mean, std_dev), abs=tolerance
    )
    assert 1 <= samples.min() and samples.max() <= customers


def test_customer_counts_match_bigram_counts_and_child_table_counts(model):
    bigram_counts = Counter(
        bigram for _, text in training_rows() for bigram in extract_bigrams(text)
    )
    counts_per_sample = [
        build_restaurant_counts(model, sample) for sample in model.samples
    ]
    assert model.counts.side == 5 and counts_per_sample[0] != counts_per_sample[1]
    for crp_counts in counts_per_sample:
        parent_counts, tables_by_word = crp_counts.pop(None), Counter()
        child_counts = {
            (u, w): pair
            for u, word_counts in crp_counts.items()
            for w, pair in word_counts.items()
        }
        assert {
            bigram: customers for bigram, (customers, _) in child_counts.items()
        } == bigram_counts
        for (_, word), (_, tables) in child_counts.items():
            tables_by_word[word] += tables
        assert {
            word: customers for word, (customers, _) in parent_counts.items()
        } == tables_by_word
        assert all(
            1 <= tables <= customers
            for customers, tables in (child_counts | parent_counts).values()
        )


def test_scores_use_mean_sample_probabilities_that_sum_to_one(spark, model):
    samples = [
        (build_restaurant_counts(model, sample), sample.sweep)
        for sample in model.samples
    ]
    vocab = samples[0][0][None]

    def mean_probability(context, word):
        return np.mean(
            [predict(crp_counts, sweep, context, word) for crp_counts, sweep in samples]
        )

    for context in ("hot", "w3", BOUNDARY_TOKEN, "unseen"):
        assert sum(
            mean_probability(context, word) for word in [*vocab, "unseen"]
        ) == pytest.approx(1)

    def build_expected_row(doc_id, text):
        bigrams = [
            [word if word in vocab else "unseen" for word in bigram]
            for bigram in extract_bigrams(text)
        ]
        bigram_counts = Counter(map(tuple, bigrams))
        score = sum(
            n * math.log10(mean_probability(*bigram))
            for bigram, n in bigram_counts.items()
        )
        return doc_id, len(bigrams), sum(word in vocab for _, word in bigrams), score

    rows = (
        training_rows()[90:]
        + [(n, generate_text(n, 30, 14)) for n in range(200, 220)]
        + make_edge_case_documents()
    )
    actual = collect_sorted_tuples(
        model.score(table(spark, rows)), "doc_id", "n_tokens", "n_known", "score"
    )
    expected = sorted((build_expected_row(*row) for row in rows), key=repr)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_sampled_counts_are_independent_of_partitioning(spark, model):
    repartitioned_df = table(spark, training_rows()[::-1]).repartition(7)
    refit_model = fit_language_model(
        repartitioned_df, burn_in=1, samples=1, tile_tokens=150
    )
    assert build_restaurant_counts(
        refit_model, refit_model.samples[0]
    ) == build_restaurant_counts(model, model.samples[0])


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(table(spark, []), burn_in=0, samples=1)
    scored_df = empty_model.score(table(spark, [(1, "two words")]))
    assert collect_sorted_tuples(
        scored_df, "n_tokens", "n_known", "score", "perplexity"
    ) == [(3, 0, 0.0, 1.0)]


def test_baseline_matches_reference_and_model_beats_it_on_held_out_texts(spark):
    texts = dict(
        read_stored_rows(dataset_path("sf0.01"), "documents", "doc_id", "text")
    )
    tokens = {
        doc_id: [*split_lowercase_words(text), BOUNDARY_TOKEN]
        for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)

    scores = language_model_scores(spark, dataset_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert {row.train_tokens for row in scores} == {train_counts.total()}
    for row in scores:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row.base_score == pytest.approx(
            np.log10(np.add(token_counts, 0.5) / smoothed_total).sum(), rel=1e-12
        )
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_rejects_prior_with_invalid_discount():
    with pytest.raises(ValueError, match="discount"):
        PitmanYorPrior(discount=1.0, strength=1.0)
