"""Run inference with any text model on the executors."""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.schemas import DOUBLE, INT, SCORE_SCHEMA, record

Model = TypeVar("Model")

# A model maps a batch of texts to their labels and confidence scores.
TextModel = Callable[[pd.Series], tuple[Sequence[str], Sequence[float]]]

# A scorer derives the `sentiment` and `sentiment_score` columns from the `text` column.
Scorer = Callable[[DataFrame], DataFrame]

# Maximum number of tokens kept when a text is truncated.
MAX_TOKENS = 512

_SCORE_WITH_METRICS_SCHEMA = record(SCORE_SCHEMA, call_texts=INT, call_ms=DOUBLE)


def cache_per_worker(
    spark: SparkSession, load: Callable[[], Model]
) -> Callable[[], Model]:
    """Return a getter for use in tasks that calls `load` once per worker and caches the result.

    Python workers retain a broadcast value across tasks, including anything they store in it.
    """
    broadcast_cache = spark.sparkContext.broadcast({"load": cloudpickle.dumps(load)})

    def get_model() -> Model:
        cache = broadcast_cache.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["load"])()
        return cache["model"]

    return get_model


class ModelScorer:
    """Scores batch or streaming posts with a model that `load` builds once per worker.

    Only the text is sent to Python, after `prepare`; null text is scored as an empty string. Each
    model call receives at most `batch_size` texts, or a whole Arrow batch if no size is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[], TextModel],
        batch_size: int | None = None,
        prepare: Callable[[Column], Column] = lambda text: text,
    ):
        get_model = cache_per_worker(spark, load)

        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield _score_in_batches(
                    get_model(), texts, batch_size or max(len(texts), 1)
                )

        self._classify = F.pandas_udf(classify, _SCORE_WITH_METRICS_SCHEMA)
        self._prepare = prepare

    def __call__(self, posts: DataFrame) -> DataFrame:
        return self.measured(posts).drop("call_texts", "call_ms")

    def measured(self, posts: DataFrame) -> DataFrame:
        """Score posts, recording `call_texts` and `call_ms` metrics on one row per model call."""
        text = self._prepare(F.coalesce("text", F.lit("")))
        results = {
            name: F.col(f"_score.{name}") for name in _SCORE_WITH_METRICS_SCHEMA.names
        }
        results["sentiment"] = F.lower(results["sentiment"])
        return (
            posts.withColumn("_score", self._classify(text))
            .withColumns(results)
            .drop("_score")
        )


def _score_in_batches(
    model: TextModel, texts: pd.Series, batch_size: int
) -> pd.DataFrame:
    dtypes = (object, float, np.int32, float)
    labels, confidences, sizes, durations = columns = [
        np.zeros(len(texts), dtype) for dtype in dtypes
    ]
    # Batch texts of similar length together to minimize overhead in models that pad their inputs.
    sorted_indices = np.argsort(list(map(len, texts)), kind="stable")
    for start in range(0, len(texts), batch_size):
        indices = sorted_indices[start : start + batch_size]
        start_time = time.perf_counter()
        labels[indices], confidences[indices] = model(texts.take(indices))
        sizes[indices[0]], durations[indices[0]] = (
            len(indices),
            (time.perf_counter() - start_time) * 1000,
        )
    return pd.DataFrame(dict(zip(_SCORE_WITH_METRICS_SCHEMA.names, columns)))
