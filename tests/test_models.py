"""Tests for the models against closed-form solutions, brute-force searches and held-out ratings."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelfolio import schemas
from reelfolio.models import bootstrap, features, regression, tastes
from reelfolio.models.box_search import top_k_points
from reelfolio.models.debiasing import debiased_ratings
from reelfolio.models.recommending import recommend
from reelfolio.models.segments import fill_empty_segments, segment_movies
from reelfolio.operators.joins import BROADCAST_SETTING
from reelfolio.plans import investment, investment_sql, learning
from reelfolio.plans.shared_sql import (
    RELEVANT_TAG_MOVIE_PAIRS,
    GENRE_MEMBERSHIP,
    PLAIN_STATS,
)
from reelfolio.sources.store import Store
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    create_df,
    collect_rows,
    count_table_rows_read,
    count_rows_shuffled,
    settings,
    write_store,
)

STORES = ["small_store", "awkward_store"]


def query_to_pandas(store_dir, query):
    with connect_duckdb(store_dir) as connection:
        return connection.sql(query).df()


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_exact_adjusted_ratings(ratings_pdf, reg_param=10):
    """Compute debiased movie ratings by solving the dense normal equations for all biases."""
    movie_dummies = pd.get_dummies(ratings_pdf.movie_id)
    design = np.hstack([movie_dummies, pd.get_dummies(ratings_pdf.user_id)]).astype(
        float
    )
    global_mean = ratings_pdf.rating.mean()
    normal_matrix = design.T @ design + reg_param * np.eye(design.shape[1])
    biases = np.linalg.solve(
        normal_matrix, design.T @ (ratings_pdf.rating - global_mean)
    )
    stats = (
        ratings_pdf.groupby("movie_id")
        .rating.agg(["count", "mean"])
        .loc[movie_dummies.columns]
    )
    adjusted = stats.assign(adjusted=global_mean + biases[: len(stats)])
    return list(adjusted.itertuples(name=None))


@pytest.mark.parametrize("store", STORES)
def test_debiased_ratings_match_closed_form(spark, request, store):
    store_dir = request.getfixturevalue(store)
    ratings_pdf = query_to_pandas(store_dir, "FROM ratings WHERE rating IS NOT NULL")
    result = learning.debiased_movie_ratings(spark, store_dir)
    assert_rows_equal(
        result, compute_exact_adjusted_ratings(ratings_pdf), tolerance=5e-4
    )


def test_debiased_ratings_match_closed_form_without_broadcast(spark, awkward_store):
    ratings_pdf = query_to_pandas(
        awkward_store, "FROM ratings WHERE rating IS NOT NULL"
    )
    with settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = learning.debiased_movie_ratings(spark, awkward_store)
    assert_rows_equal(
        result, compute_exact_adjusted_ratings(ratings_pdf), tolerance=5e-4
    )


def test_debiasing_iterations_do_not_shuffle_per_user_rows(spark):
    ratings_by_user = np.random.default_rng(0).integers(1, 6, size=(3000, 2)).tolist()
    rows = [
        (user, movie, float(rating), at(2018))
        for user, user_ratings in enumerate(ratings_by_user)
        for movie, rating in zip((user % 3, 3 + user % 7 // 2), user_ratings)
    ]
    solve = partial(debiased_ratings, create_df(spark, rows, schemas.RATINGS))
    with settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert count_rows_shuffled(spark, solve) < 2 * len(rows) + len(ratings_by_user)


def test_debiasing_raises_when_not_converged(spark, small_store):
    with pytest.raises(RuntimeError, match="did not converge"):
        debiased_ratings(Store(spark, small_store).ratings, tolerance=1e-9, max_steps=1)


def solve_ridge_regression(movie_means, movie_features, reg_param=10):
    """Solve ridge regression in closed form, centring features so the intercept is unpenalised."""
    movie_features = movie_features[movie_features.movie_id.isin(movie_means.movie_id)]
    indicators = pd.crosstab(movie_features.movie_id, movie_features.feature).reindex(
        movie_means.movie_id, fill_value=0
    )
    x = indicators.to_numpy(float)
    y = movie_means.avg_rating.to_numpy()
    centred = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + reg_param * np.eye(x.shape[1]), centred.T @ y
    )
    expected_ratings = y.mean() - x.mean(axis=0) @ coefficients + coefficients
    return list(
        zip(
            indicators.columns,
            indicators.sum().tolist(),
            coefficients.tolist(),
            expected_ratings.tolist(),
        )
    )


def compute_exact_tag_effects(store_dir):
    movie_means = query_to_pandas(
        store_dir,
        f"WITH {PLAIN_STATS} FROM rated SEMI JOIN genome USING (movie_id) WHERE rating_count > 10",
    )
    movie_features = query_to_pandas(
        store_dir,
        f"WITH {RELEVANT_TAG_MOVIE_PAIRS} SELECT movie_id, tag_id AS feature FROM applying",
    )
    return solve_ridge_regression(movie_means, movie_features)


@pytest.mark.parametrize("store", ["sample_store", "awkward_store"])
def test_tag_effects_match_closed_form(spark, request, store):
    store_dir = request.getfixturevalue(store)
    assert_rows_equal(
        learning.tag_effects_model(spark, store_dir),
        compute_exact_tag_effects(store_dir),
        1e-6,
    )


def test_iterative_tag_effects_match_closed_form_for_large_vocabulary(
    spark, small_store, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_DIRECT_FEATURES", 10)
    result = learning.tag_effects_model(spark, small_store)
    assert_rows_equal(result, compute_exact_tag_effects(small_store), 1e-3)


@pytest.mark.parametrize("store", ["sample_store", "awkward_store"])
def test_genre_effects_match_closed_form(spark, request, store):
    store_dir = request.getfixturevalue(store)
    movie_means = query_to_pandas(
        store_dir, f"WITH {PLAIN_STATS} FROM rated WHERE rating_count > 10"
    )
    movie_features = query_to_pandas(
        store_dir,
        f"WITH {GENRE_MEMBERSHIP} SELECT movie_id, genre AS feature FROM membership",
    )
    assert_rows_equal(
        learning.genre_effects_model(spark, store_dir),
        solve_ridge_regression(movie_means, movie_features),
        1e-6,
    )


def test_constant_ratings_produce_zero_effects(spark, tmp_path):
    store_dir = write_store(
        tmp_path,
        movies=[(1, "A", 2000, ["War"]), (2, "B", 2000, ["War", "Drama"])],
        ratings=[
            (user, movie, 3.5, at(2018)) for user in range(11) for movie in (1, 2)
        ],
    )
    expected = [("War", 2, 0.0, 3.5), ("Drama", 1, 0.0, 3.5)]
    assert_rows_equal(learning.genre_effects_model(spark, store_dir), expected)
    assert_rows_equal(learning.tag_effects_model(spark, store_dir), [])


FORECAST_POPULATION_SQL = f"""
WITH {PLAIN_STATS}
SELECT movie_id, avg_rating, release_year >= 2015 AS is_new
FROM rated JOIN movies USING (movie_id) SEMI JOIN genome USING (movie_id)
WHERE rating_count > 10 AND release_year <> 9999"""


def test_forecast_outperforms_training_mean_baseline(spark, sample_store):
    population_pdf = query_to_pandas(sample_store, FORECAST_POPULATION_SQL)
    new_releases = population_pdf[population_pdf.is_new]
    result = learning.new_release_forecast(spark, sample_store)
    assert_rows_equal(
        result.drop("predicted_rating"),
        list(zip(new_releases.movie_id, new_releases.avg_rating)),
    )
    forecast = result.toPandas()
    baseline_rmse = rmse(
        new_releases.avg_rating
        - population_pdf[~population_pdf.is_new].avg_rating.mean()
    )
    assert forecast.predicted_rating.between(0.5, 5).all()
    assert (
        rmse(forecast.actual_rating - forecast.predicted_rating) < 0.7 * baseline_rmse
    )


def test_forecast_ignores_new_release_ratings(spark, small_store):
    store = Store(spark, small_store)
    population_df = spark.createDataFrame(
        query_to_pandas(small_store, FORECAST_POPULATION_SQL)
    )
    perturbed_rating = F.when(population_df.is_new, 0.5).otherwise(
        population_df.avg_rating
    )
    perturbed_df = population_df.withColumn("avg_rating", perturbed_rating)
    before, after = (
        collect_rows(
            regression.forecast_new_releases(
                movie_means, store.movies, store.genome, 2015, 10.0
            ).drop("actual_rating")
        )
        for movie_means in (population_df, perturbed_df)
    )
    assert before
    assert_rows_equal(after, before)


def test_forecast_is_empty_without_training_movies(spark, awkward_store):
    assert learning.new_release_forecast(spark, awkward_store).count() == 1
    assert learning.new_release_forecast(
        spark, awkward_store, first_new_year=1900
    ).isEmpty()


def compute_best_kmeans_cost(points, k, num_restarts=30):
    """Return the lowest k-means cost found by Lloyd's algorithm with random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("store", ["sample_store", "awkward_store"])
def test_segments_converge_with_low_kmeans_cost(spark, request, store):
    store_dir = request.getfixturevalue(store)
    relevance_pdf = query_to_pandas(
        store_dir,
        "SELECT movie_id, tag_id, max(relevance) AS v FROM genome GROUP BY ALL",
    )
    profiles = relevance_pdf.pivot(
        index="movie_id", columns="tag_id", values="v"
    ).fillna(0)
    result = (
        learning.movie_segments(spark, store_dir)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert set(result.segment) == set(range(1, 9))
    points = profiles.to_numpy()
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    if len(points) >= 100:
        assert (assigned_distances**2).sum() <= 1.1 * compute_best_kmeans_cost(
            points, 8
        )


def test_empty_segments_are_filled_with_outliers(spark):
    common_rows = [(1, movie, "common", 0.1) for movie in range(200)]
    outlier_rows = [(1, 200 + step, "common", 0.1 + step / 10) for step in (1, 2, 3)]
    genome = create_df(spark, common_rows + outlier_rows, schemas.GENOME)
    profiles = features.assemble_features(
        genome.select("movie_id"),
        features.tag_relevance(genome),
        genome.select("tag_id"),
    )
    result = fill_empty_segments(
        profiles.rows.withColumn("segment", F.lit(0)), k=8
    ).toPandas()
    assert result.groupby("segment").size().to_dict() == {1: 200, 2: 1, 3: 1, 4: 1}
    assert result.distance.max() < 1e-12


def test_segmentation_handles_fewer_sparse_profiles_than_segments(spark):
    rows = [(tag, 1, "unused", None) for tag in range(50)] + [
        (7, 2, "a", 0.9),
        (7, 3, "a", 0.9),
    ]
    segments = segment_movies(create_df(spark, rows, schemas.GENOME))
    assert_rows_equal(segments, [(1, 2, 0.0), (2, 1, 0.0), (3, 1, 0.0)])


def test_segmentation_treats_null_and_missing_relevance_as_zero(spark):
    rows = [(1, 1, "a", None), (1, 2, "a", 0.0), (2, 3, "b", -0.0)]
    segments = segment_movies(create_df(spark, rows, schemas.GENOME))
    assert_rows_equal(segments, [(movie, 1, 0.0) for movie in (1, 2, 3)])


SPLIT_RATINGS_SQL = """
SELECT user_id, movie_id, rating,
       count(*) OVER (PARTITION BY user_id) >= 5 AND row_number() OVER (
           PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1 AS held_out
FROM (
    SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
    WHERE rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL ORDER BY rated_at DESC, rating DESC
)"""


def test_biases_improve_on_movie_means_and_latent_factors_improve_on_biases(
    spark, sample_store
):
    ratings_pdf = query_to_pandas(sample_store, SPLIT_RATINGS_SQL)
    training = ratings_pdf[~ratings_pdf.held_out]
    held_out = ratings_pdf[ratings_pdf.held_out].drop(columns="held_out")
    movie_means = held_out.movie_id.map(training.groupby("movie_id").rating.mean())
    rmse_scores = [rmse(held_out.rating - movie_means.fillna(training.rating.mean()))]
    for hyperparams in ({"rank": 0, "sweeps": 1}, {}):
        result = learning.rating_predictions(spark, sample_store, **hyperparams)
        assert_rows_equal(
            result.drop("predicted_rating"), list(held_out.itertuples(False, None))
        )
        predictions = result.toPandas()
        assert predictions.predicted_rating.between(0.5, 5).all()
        rmse_scores.append(
            rmse(predictions.actual_rating - predictions.predicted_rating)
        )
    assert rmse_scores[1] < 0.92 * rmse_scores[0]
    assert rmse_scores[2] < 0.98 * rmse_scores[1]


def test_matrix_factorization_is_unchanged_without_broadcast(spark, awkward_store):
    training = tastes.select_trainable_ratings(Store(spark, awkward_store).ratings)
    default_model = tastes.fit_matrix_factorization(training, rank=2, sweeps=2)
    with settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        no_broadcast_model = tastes.fit_matrix_factorization(training, rank=2, sweeps=2)
    assert_rows_equal(no_broadcast_model.users, default_model.users)
    assert_rows_equal(no_broadcast_model.movies, default_model.movies)


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    training_rows = [
        (u, m, 1.0 + (u * m) % 5, at(2010 + m)) for u in range(6) for m in range(4)
    ]

    def collect_predictions(held_out_rating):
        held_out_rows = [
            (user, 100 + user, held_out_rating, at(2018)) for user in range(6)
        ]
        store_dir = write_store(
            tmp_path / str(held_out_rating), ratings=training_rows + held_out_rows
        )
        return collect_rows(
            learning.rating_predictions(spark, store_dir).drop("actual_rating")
        )

    baseline = collect_predictions(0.5)
    assert len(baseline) == 6 and all(
        0.5 <= predicted <= 5 for _, _, predicted in baseline
    )
    assert_rows_equal(collect_predictions(5.0), baseline)


def generate_model_terms(rng, id_col, num_rows):
    factors = rng.normal(size=(num_rows, 3)) * rng.exponential(0.5, size=(num_rows, 1))
    terms = pd.DataFrame(factors, columns=["a", "b", "c"])
    return terms.assign(
        offset=rng.normal(0, 0.3, num_rows), **{id_col: np.arange(num_rows)}
    )


@pytest.mark.parametrize("shelf_size", [7, 150, 10_000])
def test_recommendations_match_brute_force_search(spark, shelf_size):
    rng = np.random.default_rng(1)
    users = generate_model_terms(rng, "user_id", 60)
    movies = generate_model_terms(rng, "movie_id", 600)
    rated_mask = rng.random((60, 600)) < 0.05
    rated_mask[0, 4:], rated_mask[1] = True, True
    rated_mask[0, :4] = False
    scores = users[["a", "b", "c"]].to_numpy() @ movies[["a", "b", "c"]].to_numpy().T
    scores += movies.offset.to_numpy()
    expected = [
        (
            user,
            rank,
            movie,
            float(np.clip(3 + users.offset[user] + scores[user, movie], 0.5, 5)),
        )
        for user in range(60)
        for rank, movie in enumerate(
            [m for m in np.argsort(-scores[user]).tolist() if not rated_mask[user, m]][
                :10
            ],
            start=1,
        )
    ]
    catalogue = spark.createDataFrame(movies)
    model = tastes.MatrixFactorizationModel(
        3.0, spark.createDataFrame(users), catalogue, ("a", "b", "c")
    )
    ratings = create_df(
        spark, np.argwhere(rated_mask).tolist(), "user_id long, movie_id long"
    )
    assert_rows_equal(recommend(model, catalogue, ratings, 10, shelf_size), expected)


def test_candidates_scored_per_user_stay_bounded_as_catalogue_grows():
    def count_scored_per_user(catalogue_size):
        rng = np.random.default_rng(2)
        points = rng.normal(size=(catalogue_size, 5)) * [0.4, 0.07, 0.05, 0.02, 0.01]
        queries = np.column_stack([np.ones(500), rng.normal(size=(500, 4))])
        points = points[np.argsort(-points[:, 0])]
        min_scores = np.full(500, -np.inf)
        excluded = np.zeros(0, int)
        _, scores, num_scored = top_k_points(points, queries, min_scores, excluded, 10)
        assert scores == pytest.approx(np.sort(queries @ points.T)[:, -10:])
        return num_scored / 500

    assert count_scored_per_user(20_000) < 1.5 * count_scored_per_user(2000) < 200


def test_recommend_scans_ratings_twice_regardless_of_block_count(spark, small_store):
    store = Store(spark, small_store)
    model = tastes.fit_matrix_factorization(
        tastes.select_trainable_ratings(store.ratings), rank=2, sweeps=1
    )
    run_recommend = partial(
        recommend, model, store.movies, store.ratings, shelf_size=10
    )
    assert (
        count_table_rows_read(spark, run_recommend, "ratings")
        == 2 * store.ratings.count()
    )


@pytest.mark.parametrize("rank", [0, 2])
def test_recommends_unrated_catalogue_movies_to_every_user(spark, awkward_store, rank):
    rated_by_user = (
        query_to_pandas(awkward_store, "FROM ratings")
        .groupby("user_id")
        .movie_id.agg(set)
    )
    catalogue = set(query_to_pandas(awkward_store, "FROM movies").movie_id)
    result = learning.movie_recommendations(
        spark, awkward_store, rank=rank, sweeps=2
    ).toPandas()
    assert set(result.user_id) == set(rated_by_user.index)
    for user, recommendations in result.sort_values("place").groupby("user_id"):
        unrated = catalogue - rated_by_user[user]
        assert list(recommendations.place) == list(range(1, min(10, len(unrated)) + 1))
        assert (
            recommendations.movie_id.is_unique
            and set(recommendations.movie_id) <= unrated
        )
        assert recommendations.predicted_rating.is_monotonic_decreasing


def test_resample_counts_follow_unit_poisson_distribution(spark):
    resample_count = bootstrap.resample_count(F.col("id"), F.lit(1), seed=0)
    mean, variance, zero_fraction = (
        spark.range(200_000).agg(
            F.avg(resample_count),
            F.var_pop(resample_count),
            F.avg((resample_count == 0).cast("int")),
        )
    ).first()
    assert (mean, variance, zero_fraction) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.015
    )


@pytest.mark.parametrize("options", [{}, {"centred": True}])
def test_confidence_intervals_match_explicit_resampling(spark, small_store, options):
    replicates = 12
    resample_counts_df = (
        Store(spark, small_store)
        .ratings.select(
            "user_id", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("run")
        )
        .distinct()
        .withColumn(
            "times", bootstrap.resample_count(F.col("user_id"), F.col("run"), seed=3)
        )
    )
    scores_by_replicate = {}
    with connect_duckdb(small_store) as connection:
        connection.register("draws", resample_counts_df.toArrow())
        connection.sql("CREATE TABLE observed AS FROM ratings")
        for replicate in range(replicates + 1):
            connection.sql(
                "CREATE OR REPLACE VIEW ratings AS SELECT observed.*, unnest(range(times)) AS copy"
                f" FROM observed JOIN draws USING (user_id) WHERE run = {replicate}"
            )
            reliability = connection.sql(investment_sql.TAG_RELIABILITY).df()
            scores_by_replicate[replicate] = reliability.set_index(
                "tag_id"
            ).standardised
    scores = pd.DataFrame(scores_by_replicate).drop(index=1099, errors="ignore")
    bias = (
        (scores.drop(columns=0).median(axis=1) - scores[0]).fillna(0) if options else 0
    )
    excess = scores.sub(bias, axis=0) - 2.5
    excess[0] = scores[0] - 2.5
    excess = excess[excess >= 0].dropna(how="all")
    allocations = 100 * excess / excess.sum()
    bootstrap_allocations = allocations.drop(columns=0).fillna(0)
    expected = pd.DataFrame(
        {
            "allocation": allocations[0].fillna(0),
            "lower": bootstrap_allocations.quantile(0.05, axis=1),
            "upper": bootstrap_allocations.quantile(0.95, axis=1),
            "std_error": bootstrap_allocations.std(axis=1),
            "selection_rate": allocations.drop(columns=0).notna().mean(axis=1),
        }
    )
    result = investment.allocation_confidence(
        spark, small_store, replicates=replicates, seed=3, **options
    )
    assert_rows_equal(
        result.select("tag_id", *expected), list(expected.itertuples(name=None)), 1e-7
    )


def test_confidence_intervals_contain_observed_allocations(spark, sample_store):
    intervals = investment.allocation_confidence(spark, sample_store).toPandas()
    assert intervals.allocation.sum() == pytest.approx(100)
    assert intervals.allocation.between(intervals.lower, intervals.upper).all()
    assert (intervals.lower < intervals.upper)[intervals.allocation > 0].all()


@pytest.mark.parametrize(
    "job",
    [
        learning.debiased_movie_ratings,
        learning.tag_effects_model,
        learning.genre_effects_model,
        learning.new_release_forecast,
        learning.movie_segments,
        learning.rating_predictions,
        learning.movie_recommendations,
        investment.allocation_confidence,
    ],
)
def test_model_jobs_return_no_rows_for_empty_store(spark, empty_store, job):
    assert_rows_equal(job(spark, empty_store), [])
