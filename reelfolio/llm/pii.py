"""PII detection and redaction using weak supervision, with no labeled spans.

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximization (EM)
estimates each labeler's accuracy from their agreement across the corpus, which turns votes into
probabilistic labels (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). A span
classifier is trained on those labels, with each span's shape and neighboring words as features.
It determines the prediction when all labelers abstain, and helps resolve conflicting votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions.arrays import numeric_array
from reelfolio.llm.batches import whole_text
from reelfolio.llm.pii_candidates import with_candidates
from reelfolio.llm.pii_labelers import LABELERS, Labeler
from reelfolio.llm.ragged import SparseRows
from reelfolio.llm.training import minimise, sigmoid
from reelfolio.operators.joins import unique_column_name
from reelfolio.operators.profiling import capped_sample
from reelfolio.sources.scratch import materialize, scratch_scope

MAX_TRAINING_SPANS = 50_000

# Smoothing prior: each labeler starts with this accuracy over this many pseudo-votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_EM_STEPS = 100
# Log-odds of a candidate on which all labelers abstain.
_NO_VOTE_LOGIT = -2.5
# Each vote on a span down-weights the classifier's logit by adding this to its divisor.
_DILUTION = 2
_NUM_BUCKETS = 1 << 12
_NUM_SPAN_FEATURES = 3
_L2_PENALTY = 5.0


def _labeler_votes(span: Column, labelers: Sequence[Labeler]) -> Column:
    """Return one vote per labeler: 1 for PII, -1 for non-PII and 0 for abstain."""
    return F.array(
        *(F.zeroifnull(2 * labeler(span).cast("int") - 1) for labeler in labelers)
    )


def _span_features(span: Column) -> Column:
    """Hash the span's shape, previous word and next word into feature buckets."""
    shape = F.regexp_replace(F.regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "9")
    prev_word = F.regexp_extract(
        F.lower(span.before), r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1
    )
    next_word = F.regexp_extract(F.lower(span.after), r"\p{L}+", 0)
    hashes = (
        F.xxhash64(span.kind, F.lit(i), col)
        for i, col in enumerate([shape, prev_word, next_word])
    )
    return F.array(*(F.pmod(value, _NUM_BUCKETS).cast("int") for value in hashes))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from distinct vote patterns and their counts using EM.

    The E-step weights the votes by the current accuracies. The M-step sets each accuracy to the
    expected fraction of correct votes. Single-vote patterns carry no agreement signal and are ignored.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = weights @ np.abs(votes) + _PRIOR_VOTES
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(accuracies))
        correct_votes = (weights * pii_probs) @ (votes > 0) + (
            weights * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = np.clip(
            (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes, 0.5, 0.99
        )
    return accuracies


@dataclass(frozen=True)
class SpanModel:
    """The labelers with their estimated accuracies, and the weights of the span classifier."""

    labelers: tuple[Labeler, ...]
    accuracies: np.ndarray
    trait_weights: np.ndarray

    def log_odds(self, span: Column) -> Column:
        """Return the log-odds that a candidate is PII, based on its features and labeler votes."""
        vote_weights = numeric_array(_log_odds(self.accuracies).tolist(), "double")
        feature_weights = numeric_array(self.trait_weights.tolist(), "double")
        feature_logit = (
            _array_sum(F.transform(_span_features(span), lambda i: feature_weights[i]))
            + _NO_VOTE_LOGIT
        )
        votes = _labeler_votes(span, self.labelers)
        vote_logit = _array_sum(
            F.zip_with(votes, vote_weights, lambda vote, weight: vote * weight)
        )
        return vote_logit + feature_logit / (
            1 + _DILUTION * F.size(F.array_remove(votes, 0))
        )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _train_classifier(
    votes: np.ndarray, features: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on span features, using the probabilistic labels as targets."""
    targets = sigmoid(
        np.where(votes.any(axis=1), votes @ _log_odds(accuracies), _NO_VOTE_LOGIT)
    )
    rows = SparseRows(
        np.arange(len(features) + 1) * _NUM_SPAN_FEATURES,
        features.ravel(),
        np.ones(features.size),
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(_NO_VOTE_LOGIT + rows.dot(weights)) - targets
        return rows.transposed_dot(errors, _NUM_BUCKETS) + _L2_PENALTY * weights

    return minimise(gradient, np.zeros(_NUM_BUCKETS), steps=300, rate=0.1)


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def fit_span_model(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    max_spans: int = MAX_TRAINING_SPANS,
) -> SpanModel:
    """Estimate labeler accuracies on all candidates in `docs`, and train the classifier.

    The driver collects only the counts of distinct vote patterns (at most `3 ** len(labelers)`) and
    a hash sample of at most `max_spans` distinct candidates for the classifier. If there are no
    candidates, the model falls back to labeler votes weighted by the prior accuracy.
    """
    spans_df = with_candidates(docs.select("text"), "spans").select(
        F.explode("spans").alias("span")
    )
    votes = _labeler_votes(F.col("span"), labelers)
    features = _span_features(F.col("span"))
    with scratch_scope():
        counts_df = materialize(
            spans_df.groupBy(votes.alias("votes"), features.alias("traits")).count()
        )
        vote_counts = (
            counts_df.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
        )
        sample = capped_sample(
            counts_df.drop("count"), [], fraction=1, cap=max_spans, seed=0
        ).toArrow()
    num_labelers = len(labelers)
    accuracies = estimate_accuracies(
        _to_matrix(vote_counts["votes"], num_labelers), vote_counts["count"].to_numpy()
    )
    examples = _to_matrix(sample["votes"], num_labelers), _to_matrix(
        sample["traits"], _NUM_SPAN_FEATURES
    )
    return SpanModel(
        tuple(labelers), accuracies, _train_classifier(*examples, accuracies).round(6)
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Add `spans`, an array of `(kind, start, end, base, byte_start, byte_end)`, without a shuffle.

    Base spans (emails, IP addresses, card numbers and international phone numbers that pass
    validation) are always included. Other candidates are included only if their predicted
    probability is strictly greater than `threshold`. Spans are ordered by kind, as in
    `pii_candidates.KINDS`, then by start, and may overlap. Null or empty texts have no spans.
    """
    logit_threshold = float(_log_odds(threshold))
    pii_spans = F.filter(
        "spans", lambda span: span.base | (model.log_odds(span) > logit_threshold)
    )
    spans = F.transform(
        pii_spans, lambda span: span.dropFields("valid", "value", "before", "after")
    )
    return with_candidates(docs, "spans").withColumn("spans", spans)


def redact_spans(docs: DataFrame) -> DataFrame:
    """Add `redacted_text`, replacing each of `spans` with a marker for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one marker, using the kind of the earliest span (the longest
    on ties). Null texts become empty strings.
    """
    bytes_col = unique_column_name(docs, "data")
    ends_col = unique_column_name(docs, "ends")

    def to_sort_key(span: Column) -> Column:
        marker = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            span.byte_start.alias("at"), -span.byte_end, marker.alias("marker")
        )

    def render_segment(span: Column, index: Column) -> Column:
        """Return the text since the previous span plus this span's marker, or null on overlap.

        A span overlaps no earlier span if at least `index` spans end at or before its start.
        """
        prev_end = F.zeroifnull(F.get(ends_col, index - 1))
        gap_text = F.substr(bytes_col, prev_end + 1, span.at - prev_end).cast("string")
        return F.when(span.at >= prev_end, F.concat(gap_text, span.marker))

    sorted_spans = F.sort_array(F.transform("spans", to_sort_key))
    redacted_prefix = F.array_join(F.transform(sorted_spans, render_segment), "")
    suffix = F.substr(bytes_col, F.zeroifnull(F.array_max(ends_col)) + 1).cast("string")
    temp_cols = {
        bytes_col: whole_text().cast("binary"),
        ends_col: F.sort_array("spans.byte_end"),
    }
    redacted_df = docs.withColumns(temp_cols).withColumn(
        "redacted_text", F.concat_ws("", redacted_prefix, suffix)
    )
    return redacted_df.drop(*temp_cols)
