"""Hierarchical Pitman-Yor bigram language model for scoring documents by perplexity.

The model uses the Chinese restaurant process representation. Each context word has a restaurant
whose customers are the tokens that follow it. Each of its tables adds one customer to a shared
parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown token:

    P(w | u) = (c(u, w) - d * t(u, w) + (strength + d * t(u, *)) * P(w)) / (strength + c(u, *))

where `c` counts customers, `t` counts tables, and `P(w)` is defined analogously in the parent (Teh,
"A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).

Seating arrangements are drawn with a blocked Gibbs sampler. Given one gamma variable per restaurant
and the parent's word probabilities, all table counts are independent. Each sweep therefore
resamples the tiles of the bigram matrix in parallel, aggregates table counts by stripe, and
resamples the parent. Token probabilities are averaged over the final sweeps. The model stays in
DataFrames; only a few totals per sweep are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.bigrams import (
    BOUNDARY_TOKEN,
    TILE_TOKENS,
    BigramCounts,
    TileInputs,
    Row,
    count_bigrams_by_tile,
    count_bigrams,
    batch_bigram_rows,
    make_single_row_batch,
    pack_integers,
    replicate_stripes_to_tiles,
    unpack,
    unpack_bigrams,
    unpack_words,
    cogroup_tiles,
    lookup_word_indices,
)
from murmurlake.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    assign_fold,
    select_keyed_texts,
    read_corpus_table,
    materialize,
)
from murmurlake.llm.seating import sample_table_counts
from murmurlake.sources.storage import Saved

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.5

# IDs of the independent random number streams used in each sweep.
_OPENING, _WORD_SHARES, _SEATS, _PARENT_OPENING, _PARENT_SEATS = range(5)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def opening(self, num_tables: np.ndarray | int) -> np.ndarray:
        """Return the new-table weight for a restaurant with `num_tables` tables."""
        return self.strength + self.discount * num_tables

    def draw_opening(
        self, num_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary gamma variable that makes table counts conditionally independent.

        Its mean is `opening(num_tables)`.
        """
        return self.discount * rng.gamma(self.opening(num_tables) / self.discount)


@dataclass(frozen=True)
class _SweepState:
    """Global sampler state for one sweep, sent to tasks alongside their stripes."""

    context_prior: PitmanYorPrior
    parent_prior: PitmanYorPrior
    distinct_tokens: int
    seed: int
    number: int
    parent_customers: int
    parent_tables: int

    def random(self, stream: int, block_id: int = 0) -> np.random.Generator:
        """Return a seeded generator that is deterministic across tasks and retries."""
        return np.random.default_rng([self.seed, self.number, stream, block_id])

    def word_masses(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the parent's predictive probabilities multiplied by `total_mass`."""
        uniform_mass = self.parent_prior.opening(self.parent_tables) / (
            self.distinct_tokens + 1
        )
        return customers - self.parent_prior.discount * tables + uniform_mass

    @property
    def total_mass(self) -> float:
        return self.parent_prior.strength + self.parent_customers


@dataclass(frozen=True)
class Seating:
    """One Gibbs sample of the seating arrangement.

    `tiles` stores the `tables` count of each bigram. For each word, `stripes` stores the table
    count of its own restaurant (`context_tables`) and its `customers` and `tables` in the parent.
    """

    sweep: _SweepState
    tiles: Saved
    stripes: Saved


@dataclass(frozen=True)
class PitmanYorModel:
    counts: BigramCounts
    samples: Sequence[Seating]

    def score(self, documents: DataFrame, min_tasks: int = 0) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

        `score` is the log10 probability of the words plus the end-of-text token; `base_score` is
        the same under a smoothed unigram model. Null or empty text has only the end-of-text token.
        Out-of-vocabulary words map to one unknown token, and unknown contexts back off entirely to
        the parent. A model trained on no documents has only the unknown token and assigns
        probability 1 to everything. Duplicate rows are preserved and other columns are ignored.

        Scoring runs one task per tile. Increase `min_tasks` when the input is much larger than the
        training corpus.
        """
        counts, side = self.counts, self.counts.side
        stripes = _union_samples(sample.stripes.frame for sample in self.samples)
        model_dfs = {
            **replicate_stripes_to_tiles(
                counts.stripes.frame, side, "row_words", "column_words"
            ),
            **replicate_stripes_to_tiles(stripes, side, "contexts", "parent"),
            "counts": counts.tiles.frame.select("tile", "contexts", "words", "counts"),
            "tables": _union_samples(
                s.tiles.frame.select("tile", "tables") for s in self.samples
            ),
        }
        model_dfs["contexts"] = model_dfs["contexts"].drop("customers", "tables")
        model_dfs["parent"] = model_dfs["parent"].drop("context_tables")
        bigrams = count_bigrams_by_tile(
            select_keyed_texts(documents), side, per_document=True
        )
        inputs, num_tasks = self._spread_busy_tiles(model_dfs, bigrams, min_tasks)

        sum_columns = ("texts", "n_tokens", "n_known", "base_score", "score")
        schema = ", ".join(
            [f"key {KEY_TYPE}", *(f"{name} double" for name in sum_columns)]
        )
        score_fn = partial(_score_tile, [sample.sweep for sample in self.samples])
        by_key = cogroup_tiles(inputs, num_tasks, score_fn, schema).groupBy("key")
        totals = by_key.agg(*(F.sum(name).alias(name) for name in sum_columns))

        # Duplicate keys were summed together. `texts` counts them, one end-of-text token per row.
        per_row = {name: F.col(name) / F.col("texts") for name in sum_columns}
        base_mass = counts.tokens + BASE_SMOOTHING * (counts.distinct_tokens + 1)
        exploded = totals.select(
            "*", F.explode(F.sequence(F.lit(1), F.col("texts").cast("int")))
        )
        return exploded.select(
            "key.doc_id",
            per_row["n_tokens"].cast("long").alias("n_tokens"),
            per_row["n_known"].cast("long").alias("n_known"),
            (per_row["base_score"] - per_row["n_tokens"] * math.log10(base_mass)).alias(
                "base_score"
            ),
            per_row["score"].alias("score"),
            F.pow(10.0, -per_row["score"] / per_row["n_tokens"]).alias("perplexity"),
        )

    def _spread_busy_tiles(
        self, model_dfs: dict[str, DataFrame], bigrams: DataFrame, min_tasks: int
    ) -> tuple[dict[str, DataFrame], int]:
        """Salt skewed tiles: replicate their model data and split their bigrams across replicas."""
        num_tiles = self.counts.side**2
        share = F.col("tokens") / max(self.counts.tokens, 1)
        replication = F.greatest(
            F.floor(share * num_tiles), F.ceil(share * min_tasks)
        ).alias("copies")
        replica_counts = self.counts.tiles.frame.select("tile", replication).filter(
            "copies > 1"
        )
        skewed = materialize(replica_counts, added=F.sum(F.col("copies") - 1))
        num_replicas = F.coalesce("copies", F.lit(1))

        def salt_tiles(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(broadcast_if_small(skewed), "tile", "left").withColumn(
                "copy", salt
            )
            salted = joined.withColumn(
                "tile", F.col("tile") + F.col("copy") * (num_tiles + 1)
            )
            return salted.drop("copy", "copies")

        all_salts = F.explode(F.sequence(F.lit(0), num_replicas - 1))
        inputs = {name: salt_tiles(df, all_salts) for name, df in model_dfs.items()}
        inputs["bigrams"] = salt_tiles(
            bigrams, F.pmod(F.xxhash64("keys"), num_replicas)
        )
        return inputs, num_tiles + (skewed.measures["added"] or 0)


def fit_language_model(
    documents: DataFrame,
    *,
    burn_in: int = 3,
    samples: int = 3,
    context_prior: PitmanYorPrior | None = None,
    parent_prior: PitmanYorPrior | None = None,
    seed: int = 0,
    tile_tokens: int = TILE_TOKENS,
) -> PitmanYorModel:
    """Fit on all tokens of all rows, retaining `samples` Gibbs samples after `burn_in` sweeps.

    Each prior defaults to strength 1 and a discount estimated from that level's counts of counts.
    The result is deterministic for given documents, seed and `tile_tokens`, regardless of
    partitioning.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("At least one sample must be kept")
    counts = count_bigrams(select_keyed_texts(documents), tile_tokens)
    make_sweep = partial(
        _SweepState,
        context_prior or _estimate_prior(counts.tiles),
        parent_prior or _estimate_prior(counts.stripes),
        counts.distinct_tokens,
        seed,
    )
    # Initialize the sampler with one table per customer.
    sweep = make_sweep(0, counts.tokens, counts.tokens)
    initial = (
        F.col("counts").alias(name)
        for name in ("context_tables", "customers", "tables")
    )
    state = counts.stripes.frame.select("stripe", *initial)
    seatings = []
    for step in range(1, burn_in + samples + 1):
        tiles = _sample_context_seating(counts, state, sweep)
        stripes = _sample_parent_seating(tiles.frame, counts.side, sweep)
        sweep = make_sweep(
            step, *(stripes.measures[name] or 0 for name in ("customers", "tables"))
        )
        state = stripes.frame
        seatings.append(Seating(sweep, tiles, stripes))
        if len(seatings) > samples:
            oldest = seatings.pop(0)
            oldest.tiles.folder.discard()
            oldest.stripes.folder.discard()
    return PitmanYorModel(counts, seatings)


def _estimate_prior(level_counts: Saved) -> PitmanYorPrior:
    """Build a prior using Ney's discount estimate, smoothed to be defined for any counts."""
    n1, n2 = ((level_counts.measures[name] or 0) + 1 for name in ("once", "twice"))
    return PitmanYorPrior(discount=n1 / (n1 + 2 * n2), strength=1.0)


def _union_samples(sample_dfs: Iterable[DataFrame]) -> DataFrame:
    indexed_dfs = (df.withColumn("sample", F.lit(i)) for i, df in enumerate(sample_dfs))
    return reduce(lambda a, b: a.union(b), indexed_dfs)


def _sample_context_seating(
    counts: BigramCounts, stripes: DataFrame, sweep: _SweepState
) -> Saved:
    def resample(tile: int, inputs: TileInputs) -> Iterator[pa.RecordBatch]:
        parts = {name: next(rows) for name, rows in inputs}
        if "counts" not in parts:
            return
        row, column = divmod(tile, side)
        new_table_weights = sweep.context_prior.draw_opening(
            unpack(parts["contexts"]["context_tables"]), sweep.random(_OPENING, row)
        )
        masses = sweep.word_masses(
            *(unpack(parts["parent"][n]) for n in ("customers", "tables"))
        )
        word_probs = sweep.random(_WORD_SHARES, column).gamma(masses) / sweep.total_mass
        contexts = unpack(parts["counts"]["contexts"])
        words = unpack(parts["counts"]["words"])
        tables = sample_table_counts(
            unpack(parts["counts"]["counts"]),
            np.maximum(
                new_table_weights[contexts] * word_probs[words], np.finfo(float).tiny
            ),
            sweep.context_prior.discount,
            sweep.random(_SEATS, tile),
        )
        yield make_single_row_batch(
            tile=tile,
            tables=pack_integers(tables),
            by_context=pack_integers(
                np.bincount(contexts, tables, len(new_table_weights)).astype(np.int64)
            ),
            by_word=pack_integers(
                np.bincount(words, tables, len(word_probs)).astype(np.int64)
            ),
        )

    side = counts.side
    inputs = {
        **replicate_stripes_to_tiles(stripes, side, "contexts", "parent"),
        "counts": counts.tiles.frame,
    }
    schema = "tile long, tables binary, by_context binary, by_word binary"
    return materialize(cogroup_tiles(inputs, side**2, resample, schema))


def _sample_parent_seating(tiles: DataFrame, side: int, sweep: _SweepState) -> Saved:
    def resample(stripe: int, inputs: TileInputs) -> Iterator[pa.RecordBatch]:
        sums = {
            name: sum(unpack(row["tables"]) for row in rows) for name, rows in inputs
        }
        customers = sums["by_word"]
        prior = sweep.parent_prior
        new_table_weight = prior.draw_opening(
            sweep.parent_tables, sweep.random(_PARENT_OPENING)
        )
        weights = np.full(
            len(customers), new_table_weight / (sweep.distinct_tokens + 1)
        )
        rng = sweep.random(_PARENT_SEATS, stripe)
        tables = sample_table_counts(customers, weights, prior.discount, rng)
        yield make_single_row_batch(
            stripe=stripe,
            context_tables=pack_integers(sums["by_context"]),
            customers=pack_integers(customers),
            tables=pack_integers(tables),
            all_customers=int(customers.sum()),
            all_tables=int(tables.sum()),
        )

    inputs = {
        "by_context": tiles.selectExpr(
            f"tile div {side} AS tile", "by_context AS tables"
        ),
        "by_word": tiles.selectExpr(f"tile % {side} AS tile", "by_word AS tables"),
    }
    schema = "stripe long, context_tables binary, customers binary, tables binary"
    stripes = cogroup_tiles(
        inputs, side, resample, f"{schema}, all_customers long, all_tables long"
    )
    return materialize(
        stripes, customers=F.sum("all_customers"), tables=F.sum("all_tables")
    )


class _TileModel:
    """Model parameters for one tile. Count arrays end with a sentinel 0 for unknown entries."""

    def __init__(
        self, sweeps: Sequence[_SweepState], parts: dict[tuple[str, int | None], Row]
    ):
        def read_ints(name: str, column: str, sample: int | None = None) -> np.ndarray:
            row = parts.get((name, sample))
            return np.append(unpack(row[column]), 0) if row else np.zeros(1, np.int64)

        def read_words(name: str) -> pa.Array:
            return unpack_words(
                [parts[name, None]["words"]] if (name, None) in parts else []
            )

        self.row_words = read_words("row_words")
        self.column_words = read_words("column_words")
        self.word_counts = read_ints("column_words", "counts")
        self._cells = read_ints("counts", "contexts") << 32 | read_ints(
            "counts", "words"
        )
        self._cells[-1] = np.iinfo(np.int64).max

        prior = sweeps[0].context_prior
        samples = range(len(sweeps))
        mean_tables = sum(
            read_ints("tables", "tables", sample) for sample in samples
        ) / len(sweeps)
        self._own_masses = read_ints("counts", "counts") - prior.discount * mean_tables
        self._total_masses = prior.strength + read_ints("row_words", "counts")
        self._backoffs = []
        for sample, sweep in enumerate(sweeps):
            counts = read_ints("parent", "customers", sample), read_ints(
                "parent", "tables", sample
            )
            backoff_weights = prior.opening(
                read_ints("contexts", "context_tables", sample)
            )
            self._backoffs.append(
                (backoff_weights, sweep.word_masses(*counts) / sweep.total_mass)
            )

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the predictive probability of each bigram, averaged over the samples."""
        bigram_keys = contexts << 32 | words
        # Search in sorted order for CPU cache locality.
        order = np.argsort(bigram_keys)
        indices = np.empty_like(bigram_keys)
        indices[order] = np.searchsorted(self._cells, bigram_keys[order])
        discounted = np.where(
            self._cells[indices] == bigram_keys, self._own_masses[indices], 0
        )
        backoff = sum(
            weights[contexts] * probs[words] for weights, probs in self._backoffs
        )
        return (discounted + backoff / len(self._backoffs)) / self._total_masses[
            contexts
        ]


def _score_tile(
    sweeps: Sequence[_SweepState], _: int, inputs: TileInputs
) -> Iterator[pa.RecordBatch]:
    parts = {}
    for name, rows in inputs:
        if name != "bigrams":
            parts |= {(name, row["sample"].as_py()): row for row in rows}
            continue
        model = _TileModel(sweeps, parts)
        for batch in batch_bigram_rows(rows):
            yield _sum_document_scores(model, batch)


def _sum_document_scores(model: _TileModel, batch: list[Row]) -> pa.RecordBatch:
    contexts, tokens, counts = unpack_bigrams(batch)
    words = lookup_word_indices(tokens, model.column_words)
    word_counts = model.word_counts[words]
    per_token = {
        "texts": pc.equal(tokens, BOUNDARY_TOKEN.encode()).to_numpy(
            zero_copy_only=False
        ),
        "n_tokens": 1,
        "n_known": word_counts > 0,
        "base_score": np.log10(word_counts + BASE_SMOOTHING),
        "score": np.log10(
            model.probabilities(lookup_word_indices(contexts, model.row_words), words)
        ),
    }
    run_lengths = np.concatenate([unpack(row["runs"]) for row in batch])
    offsets = np.cumsum(run_lengths) - run_lengths
    weights = counts.astype(float)
    sums = {
        name: np.add.reduceat(weights * value, offsets)
        for name, value in per_token.items()
    }
    keys = pa.concat_arrays([row["keys"].values for row in batch])
    return pa.record_batch({"key": keys, **sums})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the corpus and return every document's log probability."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 5) == 1
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
