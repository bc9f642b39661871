"""A three-class linear bag-of-words model, stored as a table of term weights.

Each class's logit is the sum of its weights over a text's tokens. The largest logit sets the label,
and its softmax probability is the confidence. An optional row with a null term is the intercept.
"""

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.scoring.terms import (
    tokenize_for_scoring,
    collect_terms_for_broadcast,
    add_term_sums,
)
from murmurlake.scoring.workers import ModelScorer, Scorer
from murmurlake.sources.inputs import read_table
from murmurlake.sources.storage import save

# Ties resolve to the class listed first.
CLASSES = ("neutral", "negative", "positive")
WEIGHT_COLUMNS = tuple(f"{label}_weight" for label in CLASSES)

# Maximum model size (about 20 MB) that can be broadcast to the workers.
MAX_SHIPPED_TERMS = 500_000


class LinearModel:
    """Applies in-memory term weights to a batch of texts with space-separated tokens."""

    def __init__(self, weights: pa.Table):
        self._rows = {
            term: index for index, term in enumerate(weights["term"].to_pylist())
        }
        weight_matrix = np.column_stack(
            [weights[name].to_numpy() for name in WEIGHT_COLUMNS]
        )
        # Out-of-vocabulary terms map to index -1, which selects this trailing row of zeros.
        self._weights = np.vstack([weight_matrix, np.zeros(len(CLASSES))])
        self._intercept = self._weights[self._rows.get(None, -1)]

    def __call__(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        token_lists = pc.split_pattern(
            pa.array(texts.to_numpy(), pa.large_string()), " "
        )
        is_nonempty = pc.not_equal(token_lists.flatten(), "")
        text_ids = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        tokens = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        term_ids = map(
            self._rows.get, tokens.dictionary.to_numpy(zero_copy_only=False), repeat(-1)
        )
        token_ids = np.fromiter(term_ids, np.intp)[tokens.indices.to_numpy()]
        logits = self._intercept + np.column_stack(
            [
                np.bincount(text_ids, weights, len(texts))
                for weights in self._weights[token_ids].T
            ]
        )
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return np.array(CLASSES, dtype=object)[logits.argmax(axis=1)], confidences


def build_linear_scorer(
    weights: DataFrame,
    term_lookup: str = "ship",
    whole_texts: bool = True,
    batch_size: int | None = None,
) -> Scorer:
    """Build a scorer from a table of term weights. Both lookup modes tokenize and score alike.

    "ship" broadcasts the weights to the workers and also supports streaming. "join" supports a
    weights table of any size, but only batch DataFrames.
    """
    if term_lookup == "join":
        return _build_join_scorer(weights, whole_texts)
    table = collect_terms_for_broadcast(
        weights.select("term", *WEIGHT_COLUMNS), MAX_SHIPPED_TERMS
    )
    return ModelScorer(
        weights.sparkSession,
        lambda: LinearModel(table),
        batch_size,
        prepare=lambda text: F.array_join(tokenize_for_scoring(text, whole_texts), " "),
    )


def read_linear_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build a linear scorer from the `model_weights` table in `data_dir`."""
    return build_linear_scorer(read_table(spark, data_dir, "model_weights"))


def _build_join_scorer(weights: DataFrame, whole_texts: bool) -> Scorer:
    terms = save(weights.select("term", *WEIGHT_COLUMNS))
    intercept = terms.frame.where("term IS NULL").first() or dict.fromkeys(
        WEIGHT_COLUMNS, 0
    )
    logits = [F.col(name) + intercept[name] for name in WEIGHT_COLUMNS]
    max_logit = F.greatest(*logits)
    class_position = F.array_position(F.array(*logits), max_logit).cast("int")
    score_columns = {
        "sentiment": F.element_at(F.lit(list(CLASSES)), class_position),
        "sentiment_score": 1 / sum(F.exp(logit - max_logit) for logit in logits),
    }
    return (
        lambda posts: add_term_sums(posts, terms, whole_texts)
        .withColumns(score_columns)
        .drop(*WEIGHT_COLUMNS)
    )
