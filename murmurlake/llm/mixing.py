"""Stratified corpus sampling to match target token shares across multiple dimensions.

Tokens are counted per cell, such as a (source, language, topic) combination. Iterative proportional
fitting (raking) then scales the cells' sampling rates to each dimension's targets in turn until
convergence. Only cell aggregates are shuffled; documents are sampled map-side.

When sources are hosts, a single language can span many millions of cells. To handle this skew,
per-value totals are partially aggregated before the shuffle and attached with a salted join.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.corpus import (
    broadcast_if_small,
    document_key,
    read_corpus_table,
    materialize,
    document_text,
)
from murmurlake.llm.groups import SaltedGroups
from murmurlake.operators.columns import compute_once
from murmurlake.sources.storage import Saved

# Cap on a cell's scaling factor, which grows with every sweep when its target is unreachable.
_MAX_FACTOR = 1e100


@dataclass(frozen=True)
class Margin:
    """A mixture dimension, defined by a per-document `value` and a target share for each value.

    `weights` sets relative shares explicitly; unlisted values get zero. Otherwise, shares are
    proportional to each value's token count raised to `smoothing`, so 1 preserves the original
    distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    value: Column
    weights: Mapping[object, float] | None = None
    smoothing: float = 0.7

    def __post_init__(self):
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("Weights must not be negative")

    def claim(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.smoothing)
        cases = (
            F.when(value.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `cells` holds each `cell` with its `tokens` and sampling `rate`."""

    cell: Column
    cells: Saved
    converged: bool

    def totals(self, name: str) -> DataFrame:
        """Return the available `tokens`, `target` and `expected` count per `value` of a dimension.

        Use this before sampling to find values with too few tokens to meet their target.
        """
        return self.cells.frame.groupBy(F.col("cell")[name].alias("value")).agg(
            F.sum("tokens").alias("tokens"),
            F.max(F.col("targets")[name]).alias("target"),
            F.sum(F.col("tokens") * F.col("rate")).alias("expected"),
        )

    def draw(
        self, documents: DataFrame, seed: int = 0, identity: Column | None = None
    ) -> DataFrame:
        """Return each document as `row`, with its `cell`, `rate` and number of sampled `copies`.

        The random draw depends only on `seed` and `identity` (the ID and text by default), so it is
        deterministic across retries, partitionings and duplicate rows. Documents in cells not seen
        during fitting get rate 0.
        """
        identity = document_key(documents) if identity is None else identity
        hash_bits = F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11)
        keyed = documents.select(
            F.struct("*").alias("row"),
            self.cell.alias("cell"),
            (hash_bits / 2.0**53).alias("luck"),
        )
        rate = F.coalesce("rate", F.lit(0.0))
        rates = broadcast_if_small(self.cells.select("cell", "rate"))
        return keyed.join(rates, "cell", "left").select(
            "row",
            "cell",
            rate.alias("rate"),
            F.floor(rate + F.col("luck")).alias("copies"),
        )

    def sample(
        self, documents: DataFrame, seed: int = 0, identity: Column | None = None
    ) -> DataFrame:
        """Return the sampled documents with all their columns, one row per sampled copy."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return (
            self.draw(documents, seed, identity).select("row", repeats).select("row.*")
        )


def rake_sampling_rates(
    documents: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column,
    *,
    token_share: float = 0.6,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
) -> Mixture:
    """Fit rates so the expected sample has `token_share` of the tokens and meets the target shares.

    Rates are capped at `max_rate`; rates above 1 oversample documents. A value that can't reach its
    target under the cap is sampled at the cap. Fitting stops when a sweep changes less than
    `tolerance` of the token budget, or after `max_sweeps` with a warning and `converged=False`.
    Null token counts are treated as 0. Values with no tokens get no share; documents with no tokens
    are sampled at their cell's rate.
    """
    cell = F.struct(*(margin.value.alias(name) for name, margin in margins.items()))
    doc_tokens = documents.select(
        cell.alias("cell"), F.coalesce(tokens, F.lit(0)).alias("tokens")
    )
    cell_tokens = doc_tokens.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    cells = materialize(cell_tokens, tokens=F.sum("tokens"))
    budget = token_share * (cells.measures["tokens"] or 0)

    state = cells.frame.withColumns(
        {"factor": F.lit(float(token_share)), "targets": F.struct()}
    )
    for name, margin in margins.items():
        state = _with_target(state, cells.frame, name, margin, budget)
    with cells:
        cells = materialize(
            state.withColumn("rate", F.least("factor", F.lit(float(max_rate))))
        )

    token_delta = F.sum(F.col("tokens") * F.abs(F.col("rate") - F.col("before")))
    for _ in range(max_sweeps):
        state = cells.frame.withColumn("before", F.col("rate"))
        for name in margins:
            state = _scale_to_target(state, name, max_rate)
        with cells:
            cells = materialize(state, moved=token_delta)
        if (cells.measures["moved"] or 0) <= tolerance * budget:
            return Mixture(cell, cells, converged=True)
    warnings.warn(
        f"The mixture was still moving after {max_sweeps} sweeps", stacklevel=2
    )
    return Mixture(cell, cells, converged=False)


def _with_total(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    """Add a `total` column summing `amount` over cells with the same value in dimension `name`."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = cells.withColumn("value", F.struct(F.col("cell")[name]))
    groups = SaltedGroups(keyed, "value", F.col("cell"))
    return groups.join(groups.totals(total=F.sum(amount)), "left").drop("value")


def _with_target(
    state: DataFrame, cells: DataFrame, name: str, margin: Margin, budget: float
) -> DataFrame:
    """Add the target token count for each cell's value in dimension `name` to `targets`."""
    value = F.col("cell")[name]
    totals = cells.groupBy(value.alias("value")).agg(F.sum("tokens").alias("tokens"))
    weight_sum = F.sum(margin.claim(F.col("value"), F.col("tokens")))
    total_weight = totals.filter("tokens > 0").agg(weight_sum).first()[0]
    weight = F.when(F.col("total") > 0, margin.claim(value, F.col("total"))).otherwise(
        0.0
    )
    target = weight * (budget / total_weight if total_weight else 0.0)
    targets = F.col("targets").withField(f"`{name}`", target)
    return (
        _with_total(state, name, F.col("tokens"))
        .withColumn("targets", targets)
        .drop("total")
    )


def _scale_to_target(state: DataFrame, name: str, max_rate: float) -> DataFrame:
    """Run one raking step, scaling each value's cells by its ratio of target to expected tokens."""
    ratio = F.coalesce(F.try_divide(F.col("targets")[name], F.col("total")), F.lit(1.0))
    return (
        _with_total(state, name, F.col("tokens") * F.col("rate"))
        .withColumn("factor", F.least(F.col("factor") * ratio, F.lit(_MAX_FACTOR)))
        .withColumn("rate", F.least("factor", F.lit(float(max_rate))))
        .drop("total")
    )


def vocabulary_topic(words: Column, num_topics: int = 8, min_bytes: int = 5) -> Column:
    """Return a proxy topic label by bucketing the MinHash of words of at least `min_bytes` bytes.

    Texts with more vocabulary overlap are more likely to share a label. The label is null if no
    word is long enough.
    """
    hashes = F.transform(
        words, lambda w: F.when(F.octet_length(w) >= min_bytes, F.xxhash64(w))
    )
    return F.pmod(F.array_min(hashes), F.lit(num_topics)).cast("int")


def sample_balanced_corpus(documents: DataFrame) -> DataFrame:
    """Sample about 60% of the corpus by word count, smoothing `source`, `lang` and topic shares.

    Sampling is without replacement and all columns pass through. Null text is treated as empty.
    """
    features = _with_mixture_features(documents)
    return (
        _fit_balanced_mixture(features)
        .sample(features, identity=F.col("key"))
        .select("document.*")
    )


def _with_mixture_features(documents: DataFrame) -> DataFrame:
    keyed = documents.select(
        document_key(documents).alias("key"),
        document_text(documents).alias("text"),
        "source",
        "lang",
        F.struct("*").alias("document"),
    )
    tokenized = compute_once(
        keyed, "words", F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    )
    features = {
        "topic": vocabulary_topic(F.col("words")),
        "n_tokens": F.size("words").cast("long"),
    }
    return tokenized.withColumns(features).drop("text", "words")


def _fit_balanced_mixture(features: DataFrame) -> Mixture:
    margins = {name: Margin(F.col(name)) for name in ("source", "lang", "topic")}
    return rake_sampling_rates(features, margins, F.col("n_tokens"))


def raked_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, probability and whether `sample_balanced_corpus` selects it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    features = materialize(_with_mixture_features(documents).drop("document")).frame
    return (
        _fit_balanced_mixture(features)
        .draw(features, identity=F.col("key"))
        .select(
            "row.key.doc_id",
            "cell.*",
            "row.n_tokens",
            F.col("rate").alias("probability"),
            (F.col("copies") > 0).alias("sampled"),
        )
    )
