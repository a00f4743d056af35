"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each feature has its own
learning rate, and L1 regularization keeps most weights at exactly zero, so the model is small enough to broadcast and
scoring needs no shuffle. Learners train in parallel on shards of the examples, and their states are averaged after
each epoch (McDonald, Hall and Mann, 2010).

A few abusive words can make a long text toxic. To keep its thousands of other features from diluting that signal,
each feature's value is its smoothed log-odds ratio in the training examples (Wang and Manning, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from tillhouse.llm.arrays import (
    SLICE_BYTES,
    byte_sizes,
    flatten_bytes,
    to_list_array,
    runs,
    rebatch_by_bytes,
    slice_by_size,
)
from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.ngrams import extract_hashed_features
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.scratch import materialize

THRESHOLD = 0.7

_EXAMPLES_PER_LEARNER = 4000
_AGGREGATION_TASKS = 4


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal hyperparameters. Optimizer state has two rows, ``z`` and ``n``, and one column per coordinate."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def updated(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        """Return the state of an example's coordinates after one gradient update on that example."""
        (z, n), weights = state, self.weights(state)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        return np.array([z + gradient - sigma * weights, n + gradient**2])


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: hashed ``features`` in ascending order and their nonzero ``weights``."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic, scored over its full length."""
        model_broadcast = spark.sparkContext.broadcast((self.features, self.weights))
        hash_bits, bias = self.hash_bits, self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            features, weights = model_broadcast.value
            vocabulary = _Vocabulary(features, hash_bits)
            margins = np.full(len(texts), bias)
            for row_slice in slice_by_size(byte_sizes(texts), SLICE_BYTES):
                indices, offsets = vocabulary.places(texts[row_slice])
                np.add.at(
                    margins[row_slice],
                    np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
                    weights[indices],
                )
            return pa.array(_sigmoid(margins))

        return arrow_udf(score_batch, "double")(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 32_000,
    hash_bits: int = 24,
    epochs: int = 5,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled, by a hash of the id. Labels with a null id or value are ignored.
    Examples are deduplicated by id, keeping the maximum text and label. If either class is missing, the model gives
    every text the smoothed fraction of toxic examples as its score, which is 0.5 when there are no examples.
    """
    examples = _sample_examples(docs, labels, max_examples)
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not (num_toxic and num_clean):
        return ToxicityModel(
            hash_bits,
            np.empty(0, np.int32),
            np.empty(0),
            math.log((num_toxic + 1) / (num_clean + 1)),
        )

    broadcast = docs.sparkSession.sparkContext.broadcast
    features, toxic_counts = _recurring_features(
        examples.filter("toxic = 1"), hash_bits
    )
    num_learners = -(-(num_toxic + num_clean) // _EXAMPLES_PER_LEARNER)
    shards = _partition_examples(
        examples, broadcast(features), hash_bits, num_learners
    ).persist()
    try:
        clean_counts = _sum_over_learners(
            shards, partial(_count_non_toxic_features, len(features))
        )
        log_odds = partial(_log_odds, num_toxic / (num_toxic + num_clean))
        # Leave-one-out feature values: exclude an example's own count so that it is treated like unseen text.
        values = np.array(
            [
                log_odds(toxic_counts, np.maximum(clean_counts - 1, 0)),
                log_odds(toxic_counts - 1, clean_counts),
            ]
        )
        # Most features are too rare for their summed gradients to exceed the L1 threshold, so they need no state.
        is_trainable = epochs * toxic_counts * values[1] / num_learners > ftrl.l1
        layout = broadcast(
            (values * is_trainable, np.cumsum(is_trainable, dtype=np.int32) - 1)
        )
        state = np.zeros((2, is_trainable.sum() + 1), np.float32)
        for _ in range(epochs):
            state_sum = _sum_over_learners(
                shards, partial(_train_epoch, ftrl, layout, broadcast(state))
            )
            state = state_sum.reshape(state.shape) / num_learners
    finally:
        shards.unpersist()
    coefficients = ftrl.weights(state.astype(np.float64))
    features = features[is_trainable]
    weights = coefficients[:-1] * log_odds(toxic_counts, clean_counts)[is_trainable]
    return ToxicityModel(
        hash_bits,
        features[weights != 0],
        weights[weights != 0],
        float(coefficients[-1]),
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, computed from its ``text`` alone.

    Texts that are null or have no words are scored on the bias only. Duplicate rows and null ids are preserved.
    """
    return select_columns(
        docs, "doc_id", score=model.score(docs.sparkSession, empty_if_null("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(
        model.score(docs.sparkSession, empty_if_null("text")) < threshold
    )


class _Vocabulary:
    """A sorted subset of the hashed features."""

    def __init__(self, features: np.ndarray, hash_bits: int):
        self._features, self._bits = features, hash_bits
        self._wanted = np.zeros(1 << hash_bits, bool)
        self._wanted[features] = True

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each text's features as a flat array, plus per-text offsets."""
        features, offsets = extract_hashed_features(texts, self._bits, self._wanted)
        return np.searchsorted(self._features, features).astype(np.int32), offsets


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    sample = (
        aggregate_by(valid_labels, "doc_id", toxic=expr("max(int(toxic))"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled = docs.select("doc_id", empty_if_null("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return materialize(aggregate_by(labelled, "doc_id", "toxic", text=F.max("text")))


def _recurring_features(
    examples: DataFrame, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in two or more examples (at most ``2**hash_bits``) and their document frequencies."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            yield pa.record_batch(
                {"feature": extract_hashed_features(batch["text"], hash_bits)[0]}
            )

    counts = (
        examples.select("text")
        .mapInArrow(extract_features, "feature int")
        .groupBy("feature")
        .count()
    )
    recurring = counts.filter("count > 1").toArrow().sort_by("feature")
    return recurring["feature"].to_numpy(), recurring["count"].to_numpy()


def _partition_examples(
    examples: DataFrame, features: Broadcast, hash_bits: int, num_learners: int
) -> DataFrame:
    """Encode examples as feature indices (``places``) and shard them by learner in a fixed pseudo-random order."""

    def index_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(features.value, hash_bits)
        for batch in rebatch_by_bytes(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "places", to_list_array(*vocabulary.places(batch["text"]))
            )

    df = select_columns(examples, "toxic", "text", turn=xxhash64("doc_id", lit("turn")))
    df = df.mapInArrow(index_features, "toxic int, turn bigint, places array<int>")
    df = df.withColumn("learner", pmod("turn", lit(num_learners)).cast("int"))
    return df.repartitionById(num_learners, "learner").sortWithinPartitions(
        "learner", "turn"
    )


def _sum_over_learners(
    shards: DataFrame, shard_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``shard_fn`` to each learner's shard and sum the arrays on the executors, collecting only the total."""

    def map_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, ["learner"]):
            parts = np.array_split(
                shard_fn(shard).astype(np.float32).ravel(), _AGGREGATION_TASKS
            )
            learner = pa.repeat(shard["learner"][0], len(parts))
            yield pa.record_batch(
                {
                    "part": range(len(parts)),
                    "learner": learner,
                    "values": [*map(bytes, parts)],
                }
            )

    def sum_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, ["part"]):
            total = (
                flatten_bytes(part["values"])[0]
                .view(np.float32)
                .reshape(len(part), -1)
                .sum(axis=0)
            )
            yield pa.record_batch(
                {"part": part["part"][:1], "values": [total.tobytes()]}
            )

    parts = shards.mapInArrow(map_shards, "part bigint, learner int, values binary")
    parts = parts.repartitionById(
        _AGGREGATION_TASKS, col("part").cast("int")
    ).sortWithinPartitions("part", "learner")
    totals = sorted(parts.mapInArrow(sum_parts, "part bigint, values binary").collect())
    return np.frombuffer(b"".join(values for _, values in totals), np.float32)


def _count_non_toxic_features(features: int, share: pa.RecordBatch) -> np.ndarray:
    return np.bincount(
        share["places"].filter(share["toxic"].to_numpy() == 0).flatten(),
        minlength=features,
    )


def _train_epoch(
    ftrl: Ftrl, layout: Broadcast, start: Broadcast, share: pa.RecordBatch
) -> np.ndarray:
    """Train for one epoch on a learner's shard and return the updated state. The last coordinate is the bias."""
    (values_by_label, index_to_coordinate), state = layout.value, start.value.astype(
        np.float64
    )
    for label, indices in zip(share["toxic"].to_pylist(), share["places"]):
        indices = indices.values.to_numpy()
        values = values_by_label[label][indices]
        coordinates = np.append(index_to_coordinate[indices[values > 0]], -1)
        state[:, coordinates] = ftrl.updated(
            state[:, coordinates], np.append(values[values > 0], 1), label
        )
    return state


def _log_odds(
    toxic_share: float, in_toxic: np.ndarray, in_clean: np.ndarray, smoothing: float = 4
) -> np.ndarray:
    """Return each feature's smoothed log-odds ratio between toxic and clean examples, floored at zero."""
    ratios = (in_toxic / toxic_share + smoothing) / (
        in_clean / (1 - toxic_share) + smoothing
    )
    return np.log(np.maximum(ratios, 1), dtype=np.float32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
