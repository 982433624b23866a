"""Grade toxicity severity with cumulative-link ordinal regression on sparse text features.

Grade 0 is non-toxic and higher grades are more severe. All grades share one weight per term and
have increasing thresholds: `P(grade > k) = sigmoid(dot(weights, terms) - thresholds[k])` (McCullagh,
"Regression Models for Ordinal Data", 1980). A term is a word or word prefix, which also covers
inflections and compounds. Features are binary and weights are non-negative, so surrounding an
insult with non-toxic text cannot lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.llm.batches import with_computed_columns, map_slices, whole_text
from reelfolio.llm.ragged import SparseRows, as_lists, from_lists, parent_indices
from reelfolio.llm.training import labelled_sample, minimise, sigmoid
from reelfolio.llm.words import Words, fold_ascii, split_words
from reelfolio.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 20_000
# The jobs grade toxic documents as mild or severe.
SEVERITY_LEVELS = 2

# A word's terms are its prefixes of these lengths, taken after appending a space.
_TERM_LENGTHS = (4, 5, 6, 7, 9, 40)
# Minimum z-score and effect size of a term's mean grade relative to the overall mean.
_MIN_EVIDENCE = 4.0
_MIN_EFFECT = 0.5
_MIN_TEXTS = 2
_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
# A short screening fit selects the terms with non-zero weight; a longer fit trains on those.
_SCREENING_STEPS = 300
_TRAINING_STEPS = 3000
_MIN_THRESHOLD_GAP = 1e-3


def _extract_terms(words: Words) -> pa.Array:
    """Return the lowercased prefixes of all vocabulary words, grouped by prefix length."""
    lowercased = pc.utf8_lower(words.vocabulary).cast(pa.string())
    terminated = pc.binary_join_element_wise(lowercased, "", " ")
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated, 0, n) for n in _TERM_LENGTHS]
    )


def _term_presence_matrix(words: Words, term_ids: pa.Array) -> SparseRows:
    """Build a binary document-term matrix.

    `term_ids` is aligned with the output of `_extract_terms`, with null for unknown terms.
    """
    n_texts = len(words.offsets) - 1
    terms_by_word = term_ids.fill_null(-1).to_numpy().reshape(len(_TERM_LENGTHS), -1)
    has_term = (terms_by_word >= 0).any(axis=0)[words.ids]
    word_counts = SparseRows.counting(
        parent_indices(words.offsets)[has_term], words.ids[has_term], n_texts
    )
    terms = terms_by_word[:, word_counts.columns]
    row_indices = np.broadcast_to(parent_indices(word_counts.offsets), terms.shape)
    term_counts = SparseRows.counting(
        row_indices[terms >= 0], terms[terms >= 0], n_texts
    )
    return SparseRows(
        term_counts.offsets, term_counts.columns, np.ones(len(term_counts.columns))
    )


def extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Build one binary feature row per text, indicating which of `terms` it contains."""
    words = split_words(fold_ascii(texts))
    return _term_presence_matrix(words, pc.index_in(_extract_terms(words), terms))


def _count_terms(
    texts: pa.Array, grades: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = split_words(fold_ascii(texts))
    terms = _extract_terms(words).dictionary_encode()
    features = _term_presence_matrix(words, terms.indices)
    n_terms = len(terms.dictionary)
    n_texts = np.bincount(features.columns, minlength=n_terms)
    return (
        terms.dictionary,
        n_texts,
        features.transposed_dot(grades.to_numpy(), n_terms),
    )


def _select_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Select the terms whose `mean_grade` is most significantly above the sample mean."""
    mean, stddev = sample.agg(F.avg("label"), F.stddev_pop("label")).first()
    schema = "term string, n_texts long, total double"
    partial_counts = map_slices(
        sample, _count_terms, schema, whole_text(), F.col("label")
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("n_texts").alias("n_texts"),
        (F.sum("total") / F.sum("n_texts")).alias("mean_grade"),
    )
    effect_size = F.try_divide(F.col("mean_grade") - mean, F.lit(stddev))
    z_score = effect_size * F.sqrt("n_texts")
    frequent_terms = term_stats.filter(F.col("n_texts") >= _MIN_TEXTS)
    significant_terms = frequent_terms.filter(
        (effect_size >= _MIN_EFFECT) & (z_score >= _MIN_EVIDENCE)
    )
    return (
        significant_terms.orderBy(z_score.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with term weights and increasing thresholds between grades."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return `P(grade > k)` for each text and each grade `k` except the highest."""
        return sigmoid(
            extract_features(texts, self.terms).dot(self.weights)[:, None]
            - self.thresholds
        )


def _fit_ordinal_regression(
    features: SparseRows, grades: np.ndarray, n_terms: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty."""
    n_thresholds = max(grades.max(initial=0), 1)
    cum_counts = np.cumsum(
        np.bincount(grades, minlength=n_thresholds)[:n_thresholds] + 1
    )
    initial = np.concatenate(
        [
            np.zeros(n_terms),
            np.log(cum_counts / (len(grades) + n_thresholds + 0.1 - cum_counts)),
        ]
    )
    # Most texts have no terms, so collapse those into one weighted row per grade.
    group_keys = np.where(
        np.diff(features.offsets) > 0, np.arange(len(features)), -1 - grades
    )
    _, unique_indices, counts = np.unique(
        group_keys, return_index=True, return_counts=True
    )
    features, grades = features.take(unique_indices), grades[unique_indices]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:n_terms]
        edges = np.concatenate([[-np.inf], params[n_terms:], [np.inf]])
        scores = features.dot(weights)
        lower = sigmoid(edges[grades] - scores)
        upper = sigmoid(edges[grades + 1] - scores)
        gap_grad = 1 / np.expm1(edges[grades + 1] - edges[grades])
        edge_grad = np.bincount(grades, counts * (lower + gap_grad), n_thresholds + 2)
        edge_grad = edge_grad + np.bincount(
            grades + 1, counts * (upper - 1 - gap_grad), n_thresholds + 2
        )
        weight_grad = features.transposed_dot(counts * (1 - lower - upper), n_terms)
        return np.concatenate(
            [weight_grad + _L1_PENALTY + _L2_PENALTY * weights, edge_grad[1:-1]]
        )

    def project(params: np.ndarray) -> np.ndarray:
        gaps = _MIN_THRESHOLD_GAP * np.arange(n_thresholds)
        thresholds = np.maximum.accumulate(params[n_terms:] - gaps) + gaps
        return np.concatenate([np.maximum(params[:n_terms], 0), thresholds])

    params = minimise(compute_gradient, initial, steps, rate=0.3, project=project)
    return params[:n_terms], params[n_terms:]


def _split_by_intensity(
    intensity: np.ndarray, is_toxic: np.ndarray, levels: int
) -> np.ndarray:
    """Bin toxic texts into grades 1 to `levels` by intensity quantile, as evenly as ties allow."""
    bin_edges = np.unique(
        np.quantile(intensity[is_toxic], np.arange(1, levels) / levels)
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, intensity), 0)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    levels: int = 1,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Fit a model of the grades 0, 1, 2, ... in `label_col` on at most `max_rows` sampled documents.

    `labels` has `doc_id` and `label_col`; see `labelled_sample` for null and duplicate handling.
    Spark counts the sample's terms and keeps at most `max_terms`; only their presence is collected.

    Binary labels carry no severity. In that case, if `levels` is above 1, toxic documents are
    binned into that many grades by the ratio of their score to the threshold of an initial fit.
    With no toxic labels, the model has no terms and flags nothing.
    """
    with scratch_scope():
        sample = labelled_sample(
            docs.select("doc_id", "text"), labels, label_col, max_rows
        )
        sample = materialize(sample)
        terms = _select_terms(sample, max_terms)["term"].combine_chunks()

        def featurise(texts: pa.Array) -> tuple[pa.Array]:
            features = extract_features(texts, terms)
            return (as_lists(features.columns, features.offsets),)

        featurised = with_computed_columns(
            sample, featurise, "columns array<int>", whole_text()
        )
        table = featurised.drop("text").toArrow().sort_by("doc_id")
    columns, offsets = from_lists(table["columns"].combine_chunks())
    features, grades = (
        SparseRows(offsets, columns, np.ones(len(columns))),
        table["label"].to_numpy(),
    )
    is_active = (
        _fit_ordinal_regression(features, grades, len(terms), _SCREENING_STEPS)[0] > 0
    )
    features, terms = features.with_columns(is_active), terms.filter(is_active)
    weights, thresholds = _fit_ordinal_regression(
        features, grades, len(terms), _TRAINING_STEPS
    )
    if levels > 1 and grades.max(initial=0) == 1:
        intensity = np.maximum(features.dot(weights) // max(thresholds[0], 1), 1)
        grades = _split_by_intensity(intensity, grades > 0, levels)
        weights, thresholds = _fit_ordinal_regression(
            features, grades, len(terms), _TRAINING_STEPS
        )
    return SeverityModel(terms.filter(weights > 0), weights[weights > 0], thresholds)


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add toxicity predictions to each document, in one pass without a shuffle.

    `expected_severity` is the mean grade, `grade` the median, and `p_toxic` the probability of a
    grade above 0. `toxic` is true when `p_toxic` is strictly greater than `threshold`. Null or
    empty texts have no terms and get the model's lowest possible scores.
    """

    def grade_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        exceedance = model.exceedance(texts)
        median_grade = (exceedance > 0.5).sum(axis=1)
        return (
            exceedance.sum(axis=1),
            median_grade,
            exceedance[:, 0],
            exceedance[:, 0] > threshold,
        )

    schema = "expected_severity double, grade int, p_toxic double, toxic boolean"
    return with_computed_columns(docs, grade_batch, schema, whole_text())
