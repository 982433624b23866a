"""Ridge regressions of a movie's mean rating on its tags and genres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import GENRES, MISSING_YEAR
from reelfolio.functions.aggregates import std_dev
from reelfolio.functions.arrays import numeric_array
from reelfolio.functions.scoring import clip_to_scale
from reelfolio.models.features import (
    FeatureTable,
    assemble_features,
    genre_flags,
    tag_relevance,
)
from reelfolio.operators.tags import filter_movies_in_genome

# MLlib's normal equation solver supports this many features; more need an iterative solver.
MAX_DIRECT_FEATURES = 4096


@dataclass(frozen=True)
class RidgeModel:
    """A fitted linear model. `support` counts the training movies where each feature is nonzero."""

    intercept: float
    coefficients: np.ndarray
    support: np.ndarray

    def predict(self, features: Column) -> Column:
        """Predict the rating for a feature vector."""
        weights = numeric_array(self.coefficients.tolist(), "double")
        terms = F.zip_with(
            vector_to_array(features), weights, lambda x, weight: x * weight
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def fit_ridge(training: DataFrame, penalty: float) -> RidgeModel | None:
    """Minimise the squared errors of `avg_rating` plus `penalty` times the squared coefficients.

    The intercept is not penalised. Returns None if `training` is empty.
    """
    if training.isEmpty():
        return None
    label = F.col("avg_rating")
    feature_metrics = Summarizer.metrics("min", "max", "numNonZeros").summary(
        F.col("features")
    )
    summary = training.agg(F.count("*"), F.avg(label), std_dev(label), feature_metrics)
    num_rows, label_mean, label_std, feature_stats = summary.first()
    support = feature_stats.numNonZeros.toArray().astype(np.int64)
    coefficients = np.zeros(len(support))
    # Constant features have no effect, and MLlib leaves them unpenalised, making the fit singular.
    varying_idx = np.flatnonzero(
        feature_stats.min.toArray() < feature_stats.max.toArray()
    ).tolist()
    if not (varying_idx and label_std):
        return RidgeModel(label_mean, coefficients, support)
    # MLlib averages the errors and divides its penalty by the label's standard deviation, which
    # its two solvers define differently. Both scalings are undone here.
    use_normal_solver = len(varying_idx) <= MAX_DIRECT_FEATURES
    solver_std = (
        label_std
        if use_normal_solver
        else label_std * (num_rows / (num_rows - 1)) ** 0.5
    )
    slicer = VectorSlicer(inputCol="features", outputCol="varying", indices=varying_idx)
    model = LinearRegression(
        featuresCol="varying",
        labelCol="avg_rating",
        solver="normal" if use_normal_solver else "l-bfgs",
        regParam=penalty * solver_std / num_rows,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    ).fit(slicer.transform(training))
    coefficients[varying_idx] = model.coefficients.toArray()
    return RidgeModel(model.intercept, coefficients, support)


def feature_effects(movies: FeatureTable, name: str, penalty: float) -> DataFrame:
    """Estimate each binary feature's effect on a movie's mean rating, holding the others constant.

    Returns one row per feature present in at least one movie, identified by the column `name`.
    `expected_rating` is the prediction for a movie with only that feature.
    """
    model = fit_ridge(movies.rows, penalty) or RidgeModel(
        0.0, np.zeros(0), np.zeros(0, np.int64)
    )
    table = pa.table(
        {
            "slot": np.arange(len(model.support)) + 1,
            "movie_count": model.support,
            "effect": model.coefficients,
            "expected_rating": model.intercept + model.coefficients,
        }
    )
    effects = movies.rows.sparkSession.createDataFrame(table).filter(
        F.col("movie_count") > 0
    )
    return (
        movies.slots.withColumnRenamed("feature", name)
        .join(effects, "slot")
        .drop("slot")
    )


def forecast_new_releases(
    stats: DataFrame,
    movies: DataFrame,
    genome: DataFrame,
    first_new_year: int,
    penalty: float,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Predict mean ratings of movies released in or after `first_new_year`.

    The model is trained on earlier releases, with tag relevance and genres as its only features.
    """
    year = F.col("release_year")
    stats_with_year = stats.select("movie_id", "avg_rating").join(
        movies.filter(year != MISSING_YEAR).select("movie_id", year), "movie_id"
    )
    tag_features = tag_relevance(genome).withColumn(
        "feature", F.concat(F.lit("#"), "feature")
    )
    genre_features = genre_flags(movies, genres)
    tag_names = (
        genome.select("tag_id").distinct().select(F.concat(F.lit("#"), "tag_id"))
    )
    dataset = assemble_features(
        filter_movies_in_genome(stats_with_year, genome),
        tag_features.union(genre_features),
        tag_names.union(genre_features.select("feature")),
    ).rows
    model = fit_ridge(dataset.filter(year < first_new_year), penalty)
    forecast = clip_to_scale(model.predict(F.col("features"))) if model else F.lit(0.0)
    return dataset.filter((year >= first_new_year) & F.lit(model is not None)).select(
        "movie_id",
        F.col("avg_rating").alias("actual_rating"),
        forecast.alias("predicted_rating"),
    )
