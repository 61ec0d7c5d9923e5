"""Supervised document quality classifier based on subword embeddings.

Each hashed word, word bigram and character n-gram has a learned embedding. A document is represented by
the mean of its feature embeddings, which a softmax layer maps to class probabilities (Joulin, Grave,
Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2017). Training runs stochastic
gradient descent (SGD) in NumPy on shards of a bounded sample in parallel, averaging the models after each round.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import iter_text_slices
from rollbook.llm.corpus import (
    sample_by_hash,
    configure_arrow_batch_size,
    checkpoint_with_metric,
    text_or_empty,
    select_texts,
)
from rollbook.llm.memory import releases_memory
from rollbook.llm.subwords import NUM_BUCKETS, Features

MAX_EXAMPLES = 16_000
EXAMPLES_PER_SHARD = 2_000
EMBEDDING_DIM = 8
TRAINING_ROUNDS = 3
STEPS_PER_ROUND = 4_000
BATCH_BYTES = 2 << 20

_NUM_CLASSES = 2
_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 20.0
_DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> QualityModel:
        """Return an initial model that scores every text 0.5."""
        output_weights = (
            np.random.default_rng(seed)
            .normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, _NUM_CLASSES))
            .astype(np.float32)
        )
        return cls(
            np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32),
            output_weights,
            np.zeros(_NUM_CLASSES, np.float32),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> QualityModel:
        return cls(**np.load(io.BytesIO(data)))

    def learn(
        self, buckets: np.ndarray, weights: np.ndarray, label: int, pace: float
    ) -> None:
        """Apply one SGD step on a single example's cross-entropy loss. ``pace`` scales the learning rates."""
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = (np.arange(_NUM_CLASSES) == label) - _softmax(
            hidden @ self.output + self.bias
        )
        # Averaging thousands of embeddings dilutes their updates, so embeddings use a higher learning rate,
        # damped for texts with few features.
        embedding_lr = (
            pace
            * _EMBEDDING_LEARNING_RATE
            / (1 + _EMBEDDING_LEARNING_RATE * float(weights @ weights))
        )
        self.embeddings[buckets] = vectors + np.outer(
            embedding_lr * weights, self.output @ error
        )
        self.output[:] += pace * _LEARNING_RATE * np.outer(hidden, error)
        self.bias[:] += pace * _LEARNING_RATE * error

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text column."""
        configure_arrow_batch_size(spark)
        # The model is linear up to the softmax, so each bucket's logits can be precomputed.
        logits_broadcast = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        bias = self.bias

        @F.arrow_udf("double")
        @releases_memory
        def quality_score(batch: pa.Array) -> pa.Array:
            scores = np.empty(len(batch))
            for row_slice in iter_text_slices(batch, BATCH_BYTES):
                features = Features.of(batch[row_slice])
                scores[row_slice] = _softmax(
                    np.stack(
                        [features.mean(logits) for logits in logits_broadcast.value],
                        axis=1,
                    )
                    + bias
                )[:, 1]
            return pa.array(scores)

        return quality_score(text)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Fit ``labels_df`` (``doc_id``, ``label`` 0 or 1) on the full text of at most ``max_examples`` documents.

    Examples are sampled by a hash of their ID, and text is the only model input. Labels that are null,
    out of range or have no matching document are ignored. Rows are deduplicated, and conflicting labels
    resolve to the lower value. Returns an untrained model if there are no examples. Training is deterministic.
    """
    docs_df = select_texts(docs_df)
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_df = sample_by_hash(
        labels_df.join(docs_df, "doc_id", "left_semi"), "doc_id", max_examples, seed
    )
    examples_df = (
        docs_df.join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples_df, num_examples = checkpoint_with_metric(examples_df, F.count("*"))

    model = QualityModel.untrained(seed)
    num_shards = math.ceil(num_examples / EXAMPLES_PER_SHARD)
    for round_no in range(TRAINING_ROUNDS if num_examples else 0):
        model = _train_round(model, examples_df, num_shards, round_no, seed)
    return model


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if the score is at least 0.5).

    Texts are never truncated. Null or empty text has no features, so its score depends only on the bias.
    Rows are scored independently, so duplicate rows and null IDs are preserved. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    scored_df = select_texts(docs_df).select(
        "doc_id", model.score(docs_df.sparkSession, F.col("text")).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= _DECISION_THRESHOLD).cast("int")
    )


def filter_by_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, unchanged and without a shuffle."""
    return docs_df.filter(
        model.score(docs_df.sparkSession, text_or_empty()) >= _DECISION_THRESHOLD
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_feature_bags(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature bag. Bags are several times larger than the text, so they are built at the point of use."""
    for row_slice in iter_text_slices(batch, BATCH_BYTES):
        yield from map(
            Features.of(batch[row_slice]).bag, range(row_slice.stop - row_slice.start)
        )


def _train_round(
    model: QualityModel, examples: DataFrame, num_shards: int, round_no: int, seed: int
) -> QualityModel:
    """Train a copy of ``model`` on each shard and average the resulting models."""
    model_broadcast = examples.sparkSession.sparkContext.broadcast(model.to_bytes())
    sharded_df = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    ).repartitionById(num_shards, "shard")
    models_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(model_broadcast.value, shard, round_no, seed),
        "shard int, model binary",
    )
    # A single group is safe: there are at most max_examples / EXAMPLES_PER_SHARD models, a few megabytes each.
    (averaged,) = (
        models_df.withColumn("all", F.lit(0))
        .groupBy("all")
        .applyInArrow(_average_models, "model binary")
        .collect()
    )
    model_broadcast.destroy()
    return QualityModel.from_bytes(averaged.model)


def _average_models(outcomes: pa.Table) -> pa.Table:
    """Average the models, deserializing one at a time and summing in shard order for reproducible rounding."""
    sums = {}
    for row_index in np.argsort(outcomes["shard"].to_numpy()):
        model = QualityModel.from_bytes(outcomes["model"][row_index].as_py())
        sums = {
            name: sums.get(name, 0) + values for name, values in vars(model).items()
        }
    averaged_model = QualityModel(
        **{name: total / len(outcomes) for name, total in sums.items()}
    )
    return pa.table({"model": [averaged_model.to_bytes()]})


@releases_memory
def _train_shard(
    start: bytes, examples: pa.Table, round_no: int, seed: int
) -> pa.Table:
    """Train one shard for one round. The learning rate multiplier decays linearly from 1 to 0 across all rounds."""
    model = QualityModel.from_bytes(start)
    examples = examples.sort_by("doc_id")
    labels = examples["label"].to_pylist()
    bags = list(_iter_feature_bags(examples["text"].combine_chunks()))
    rng = np.random.default_rng([seed, round_no])
    epoch_orders = [
        rng.permutation(len(labels))
        for _ in range(math.ceil(STEPS_PER_ROUND / len(labels)))
    ]
    for step, example_index in enumerate(
        np.concatenate(epoch_orders)[:STEPS_PER_ROUND].tolist(),
        round_no * STEPS_PER_ROUND,
    ):
        model.learn(
            *bags[example_index],
            labels[example_index],
            pace=1 - step / (TRAINING_ROUNDS * STEPS_PER_ROUND),
        )
    return pa.table({"shard": examples["shard"][:1], "model": [model.to_bytes()]})
