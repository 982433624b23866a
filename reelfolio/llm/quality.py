"""Quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each feature has a weight and a latent factor vector, and each pairwise interaction is the dot
product of two such vectors. The sum over all pairs is half of `|sum(v x)|^2 - sum(|v x|^2)`, so
scoring is linear in document length (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.llm.batches import with_computed_columns, whole_text
from reelfolio.llm.ragged import (
    SparseRows,
    as_lists,
    from_binary,
    from_lists,
    parent_indices,
    segment_sums,
)
from reelfolio.llm.training import labelled_sample, sigmoid
from reelfolio.llm.words import Words, hash_strings, split_words

MAX_TRAINING_ROWS = 10_000

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"",
    "!?",
    "#$%&()*+-/<=>@[\\]^_`{|}~",
    "\n",
)

# Feature index layout: hashed words, then text statistics, then hashed metadata values.
_WORD_BUCKETS = 1 << 16
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
_METADATA_BUCKETS = 1 << 12
NUM_FEATURES = _WORD_BUCKETS + _NUM_STATISTICS + _METADATA_BUCKETS

_MINIBATCH_SIZE = 32
_LEARNING_RATE = 0.3
_FACTOR_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-3


def _text_statistics(
    texts: pa.Array, words: Words, word_counts: SparseRows
) -> np.ndarray:
    """Compute character, length and repetition statistics per text, scaled to roughly [0, 1]."""
    data, offsets = from_binary(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    class_lookup = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    class_features = [
        np.sqrt(
            segment_sums(byte_classes == class_id, offsets, np.int32)
            / np.maximum(n_bytes, 1)
        )
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    inv_n_words = 1 / np.maximum(n_words, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    repeats_previous = words.ids == np.roll(words.ids, 1)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False
    structure_features = [
        n_words == 0,
        np.log1p(n_words) / 10,
        np.log1p(n_bytes * inv_n_words) / 3,
        segment_sums(word_lengths <= 3, words.offsets, np.int32) * inv_n_words,
        segment_sums(repeats_previous, words.offsets, np.int32) * inv_n_words,
        np.diff(word_counts.offsets) * inv_n_words,
        segment_sums(word_counts.values == 1, word_counts.offsets, np.int32)
        * inv_n_words,
        np.sqrt(segment_sums(word_counts.values**2, word_counts.offsets)) * inv_n_words,
    ]
    return np.column_stack([*class_features, *structure_features])


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one sparse feature row per text. `metadata` holds equal-length lists of bucket ids."""
    words = split_words(texts)
    word_buckets = hash_strings(words.vocabulary) % np.uint64(_WORD_BUCKETS)
    counts = SparseRows.counting(
        parent_indices(words.offsets), word_buckets[words.ids], len(texts)
    )
    sqrt_tf = np.sqrt(
        counts.values / np.diff(words.offsets)[parent_indices(counts.offsets)]
    )
    statistics = _text_statistics(texts, words, counts)
    metadata_buckets = metadata.flatten().to_numpy().reshape(len(texts), -1)
    statistic_indices = np.broadcast_to(np.arange(_NUM_STATISTICS), statistics.shape)
    return SparseRows(
        counts.offsets, counts.columns, sqrt_tf.astype(np.float32)
    ).extended(
        _WORD_BUCKETS
        + np.hstack([statistic_indices, _NUM_STATISTICS + metadata_buckets]),
        np.hstack([statistics, np.ones(metadata_buckets.shape)]),
    )


def _metadata_buckets(columns: Sequence[str]) -> Column:
    """Hash each metadata column as a categorical feature, with null as its own category."""
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in columns)
    return F.array(*(F.pmod(value, _METADATA_BUCKETS) for value in hashes)).cast(
        "array<int>"
    )


@dataclass
class FactorisationMachine:
    """Model parameters: bias, per-feature weights and latent factors, and metadata column names."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the sum of its factor vectors scaled by feature value."""
        scaled = self.factors[features.columns] * features.values[:, None]
        factor_sums = segment_sums(scaled, features.offsets, np.float64)
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", scaled, scaled), features.offsets, np.float64
        )
        interactions = 0.5 * ((factor_sums**2).sum(axis=1) - sum_squares)
        return self.bias + features.dot(self.weights) + interactions, factor_sums


def _train_adagrad(
    model: FactorisationMachine, features: SparseRows, labels: np.ndarray, steps: int
) -> None:
    """Minimise logistic loss in place with AdaGrad, updating only each minibatch's features."""
    rng = np.random.default_rng(1)
    grad_sq_sum = np.full((NUM_FEATURES, 1 + model.factors.shape[1]), 0.1)
    bias_grad_sq_sum = 0.1
    for _ in range(steps):
        batch_indices = rng.integers(len(features), size=_MINIBATCH_SIZE)
        batch = features.take(batch_indices)
        logits, factor_sums = model.forward(batch)
        errors = sigmoid(logits) - labels[batch_indices]
        row_indices = parent_indices(batch.offsets)
        weight_grads = errors[row_indices] * batch.values
        other_factors = (
            factor_sums[row_indices]
            - model.factors[batch.columns] * batch.values[:, None]
        )
        active_ids, inverse = np.unique(batch.columns, return_inverse=True)
        entry_grads = (weight_grads, *(weight_grads * other_factors.T))
        grad = np.column_stack(
            [np.bincount(inverse, component) for component in entry_grads]
        )
        grad += _L2_PENALTY * np.column_stack(
            [model.weights[active_ids], model.factors[active_ids]]
        )
        grad_sq_sum[active_ids] += grad**2
        update = grad / np.sqrt(grad_sq_sum[active_ids])
        model.weights[active_ids] -= _LEARNING_RATE * update[:, 0]
        model.factors[active_ids] -= _FACTOR_LEARNING_RATE * update[:, 1:]
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    steps: int = 1500,
    max_rows: int = MAX_TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit a binary classifier on a sample of at most `max_rows` labelled documents.

    `labels` has `doc_id` and `label_col`; see `labelled_sample` for null and duplicate handling.
    `metadata` names categorical columns of `docs`. Features are extracted on the executors, so no
    text is collected. With no labelled documents, the model scores everything 0.5.
    """
    inputs = docs.select(
        "doc_id", "text", _metadata_buckets(metadata).alias("metadata")
    )

    def featurise(texts: pa.Array, buckets: pa.Array) -> tuple[pa.Array, pa.Array]:
        features = extract_features(texts, buckets)
        return as_lists(features.columns, features.offsets), as_lists(
            features.values, features.offsets
        )

    sample = labelled_sample(inputs, labels, label_col, max_rows)
    schema = "columns array<int>, values array<float>"
    featurised = with_computed_columns(
        sample, featurise, schema, whole_text(), F.col("metadata")
    )
    table = featurised.drop("text", "metadata").toArrow().sort_by("doc_id")
    factors = np.zeros((NUM_FEATURES, rank), np.float32)
    model = FactorisationMachine(0.0, np.zeros(NUM_FEATURES), factors, tuple(metadata))
    if len(table):
        columns, offsets = from_lists(table["columns"].combine_chunks())
        values, _ = from_lists(table["values"].combine_chunks())
        factors += np.random.default_rng(0).normal(0, 0.01, factors.shape)
        _train_adagrad(
            model,
            SparseRows(offsets, columns, values),
            table["label"].to_numpy() > 0,
            steps,
        )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 when `score` >= 0.5.

    Runs in one pass without a shuffle. Null or empty texts are scored on text statistics and
    metadata alone, and identical rows get identical scores. Model size is independent of the corpus.
    """

    def score_batch(
        texts: pa.Array, buckets: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(model.forward(extract_features(texts, buckets))[0])
        return scores, (scores >= 0.5).astype(np.int32)

    schema = "score double, predicted int"
    return with_computed_columns(
        docs, score_batch, schema, whole_text(), _metadata_buckets(model.metadata)
    )
