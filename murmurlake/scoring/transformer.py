"""Pretrained multilingual transformer scorer. Workers need `transformers` and the model."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from murmurlake.scoring.workers import MAX_TOKENS, ModelScorer
from murmurlake.settings import DEFAULT_MODEL

BATCH_SIZE = 16

# Leave room for special tokens and for chunks that tokenize differently in isolation.
_MAX_CHUNK_TOKENS = MAX_TOKENS - 16


class TransformerModel:
    """Classifies texts in batches, truncating each input to the model's maximum sequence length.

    With `whole_texts`, longer texts are first split into chunks, whose class probabilities are
    combined in a length-weighted average. Texts within the limit score the same either way.
    """

    def __init__(
        self, name: str, batch_size: int = BATCH_SIZE, whole_texts: bool = False
    ):
        try:
            from transformers import pipeline
        except ImportError as error:
            raise RuntimeError(
                "Install murmurlake[transformer] on every worker"
            ) from error
        self._classifier = pipeline("text-classification", model=name, top_k=None)
        self._batch_size = batch_size
        self._whole_texts = whole_texts

    def __call__(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        text_ids, unique_texts = pd.factorize(texts)
        chunks = [
            (i, chunk)
            for i, text in enumerate(unique_texts)
            for chunk in self._pieces(text)
        ]
        # Batch inputs of similar length together to minimize padding.
        chunks.sort(key=lambda indexed_chunk: len(indexed_chunk[1]))
        predictions = self._classifier(
            [chunk for _, chunk in chunks],
            batch_size=self._batch_size,
            truncation=True,
            max_length=MAX_TOKENS,
        )
        scores = pd.DataFrame(
            [{item["label"]: item["score"] for item in pred} for pred in predictions]
        )
        scores = scores.mul([max(len(chunk), 1) for _, chunk in chunks], axis=0)
        scores = scores.groupby(np.array([i for i, _ in chunks])).sum().iloc[text_ids]
        return (
            scores.idxmax(axis=1).to_numpy(),
            (scores.max(axis=1) / scores.sum(axis=1)).to_numpy(),
        )

    def _pieces(self, text: str) -> Sequence[str]:
        if not self._whole_texts:
            return [text]
        tokenizer = self._classifier.tokenizer
        encoded = tokenizer(text, add_special_tokens=False, return_offsets_mapping=True)
        spans = encoded["offset_mapping"]
        if len(spans) + tokenizer.num_special_tokens_to_add() <= MAX_TOKENS:
            return [text]
        boundaries = [start for start, _ in spans[_MAX_CHUNK_TOKENS::_MAX_CHUNK_TOKENS]]
        return [
            text[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, len(text)])
        ]


def build_transformer_scorer(
    spark: SparkSession,
    name: str = DEFAULT_MODEL,
    batch_size: int = BATCH_SIZE,
    whole_texts: bool = False,
) -> ModelScorer:
    """Build a scorer from a pretrained model's public name or its directory on the workers."""
    return ModelScorer(
        spark, lambda: TransformerModel(name, batch_size, whole_texts), batch_size
    )
