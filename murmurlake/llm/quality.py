"""Document quality classification with boosted trees over full-text features.

Features are extracted on the executors, and the trees are fitted on a bounded sample of labelled
rows. The model is only a few kilobytes of arrays, so documents are scored without a shuffle.
"""

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.boosting import BoostingParams, Forest, fit_boosted_trees
from murmurlake.llm.corpus import (
    assign_fold,
    read_corpus_table,
    materialize,
    document_text,
)
from murmurlake.sources.storage import Folder

MIN_SCORE = 0.7

_MODEL_FILE = "classifier.json"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stop_or_comma": b".,",
    "other_symbol": string.punctuation.encode().translate(None, b".,"),
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def extract_text_features(text: bytes) -> dict[str, float]:
    """Extract length, character class and repetition features from UTF-8 text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = (
        np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    )
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_MEMBERS
    )
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_trigrams = max(len(words) - 2, 0)
    return {
        "log_bytes": math.log1p(len(text)),
        "log_words": math.log1p(len(words)),
        **dict(zip(_BYTE_CLASSES, class_counts / max(len(text), 1))),
        "mean_word_bytes": word_lengths.sum() / n_words,
        "log_longest_word": math.log1p(word_lengths.max()),
        "short_words": np.count_nonzero(word_lengths <= 3) / n_words,
        "distinct_words": len(word_counts) / n_words,
        "commonest_word": max(word_counts.values(), default=0) / n_words,
        "doubled_words": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_triples": (n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / n_words,
        "log_words_per_line": math.log1p(len(words) / n_lines),
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
    }


FEATURES = tuple(extract_text_features(b""))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = np.empty((len(texts), len(FEATURES)))
    for row, text in zip(features, texts):
        row[:] = list(extract_text_features(text.as_buffer().to_pybytes()).values())
    return features


@dataclass(frozen=True)
class QualityClassifier:
    forest: Forest
    training_rows: int

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the text alone, treating null as empty."""
        forest = self.forest

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(forest.predict(_build_feature_matrix(texts)))

        return F.arrow_udf(predict, "double")(F.coalesce(text, F.lit("")))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the full rows scoring at least `min_score`. An untrained model keeps every row."""
        if not self.training_rows:
            return documents
        return documents.filter(self.score(documents["text"]) >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so later batches are scored consistently. Fail if `path` has one."""
        folder = Folder(spark, path)
        if (folder / _MODEL_FILE).exists():
            raise FileExistsError(f"{path} already holds a classifier")
        model = {"features": FEATURES, **asdict(self)}
        folder.write_text(_MODEL_FILE, json.dumps(model, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved model. Raise `ValueError` if its features differ from `FEATURES`."""
        model = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        if tuple(model["features"]) != FEATURES:
            raise ValueError(f"The classifier in {path} was fitted on other features")
        return cls(Forest.from_lists(**model["forest"]), model["training_rows"])


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> QualityClassifier:
    """Fit to `labels` (`doc_id`, `quality` 0 or 1) using at most `max_training_rows` documents.

    Sampling uses a hash of the id, so it is independent of row order. Labels are ignored if their
    value is null or invalid, or their id is null or matches no document. Duplicate labels for an id
    are resolved by majority vote, and ties are dropped. Without labels, every score is 0.5.
    """
    valid_labels = labels.filter(labels["quality"].isin(0, 1)).select(
        "doc_id", "quality"
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
        .filter("vote != 0.5")
    )
    matched_labels = votes.join(documents.select("doc_id").distinct(), "doc_id")
    sample_order = F.xxhash64("doc_id"), "doc_id"
    with materialize(
        matched_labels.orderBy(*sample_order).limit(max_training_rows)
    ) as sampled_labels:
        texts = documents.select("doc_id", document_text(documents).alias("text"))
        labelled = texts.join(F.broadcast(sampled_labels.frame), "doc_id")
        featurized = labelled.mapInArrow(
            _featurize_batches, "doc_id long, vote double, row array<double>"
        )
        sample = (
            featurized.orderBy(*sample_order, "row").limit(max_training_rows).toArrow()
        )
    features = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    forest = fit_boosted_trees(
        features, (sample["vote"].to_numpy() > 0.5).astype(float), boosting_params
    )
    return QualityClassifier(forest, len(features))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(
            list(_build_feature_matrix(batch["text"])), pa.list_(pa.float64())
        )
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "vote": batch["vote"], "row": features}
        )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding one of four folds out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_quality_classifier(documents, labels).score(documents["text"])
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
