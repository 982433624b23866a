"""Jobs that allocate an investment across tags, genres and movies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.defaults import (
    CURRENT_YEAR,
    EXCLUDED_TAGS,
    GENRE_DIVISOR,
    GENRES,
    MEAN_THRESHOLD,
    MIN_RELEVANCE,
    RELIABILITY_THRESHOLD,
)
from reelfolio.models import bootstrap
from reelfolio.operators import allocation, cleaning, merging, overlap
from reelfolio.operators import genres as genre_operators
from reelfolio.operators.allocation import allocation_sort_order
from reelfolio.operators.movies import (
    decayed_means,
    movie_dispersion,
    movie_stats_decayed,
)
from reelfolio.operators.tags import attach_tag_names, join_tag_movies, tag_scores
from reelfolio.parallel import run_concurrently
from reelfolio.plans.ingest import load_tag_dictionary
from reelfolio.sources import files
from reelfolio.sources.delivery import Delivery
from reelfolio.sources.parquet import load_or_build_table
from reelfolio.sources.scratch import materialize, output_folder, scratch_scope
from reelfolio.sources.sheets import save_report
from reelfolio.sources.store import Store, get_table_path


def _decayed_tag_movies(
    store: Store, current_year: int, min_relevance: float
) -> DataFrame:
    stats = movie_stats_decayed(store.movies, store.ratings, current_year)
    return join_tag_movies(store.genome, stats, min_relevance)


def tag_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Allocate an investment across tags whose movies have consistently high scores.

    A movie's weight is the log of its rating count times its time-decayed mean rating. A tag's
    share is proportional to how far mean(weight) / stddev(weight) exceeds `threshold`.
    """
    tag_movies = _decayed_tag_movies(
        Store(spark, data_dir), current_year, min_relevance
    )
    shares = allocation.tag_allocation(tag_movies, threshold, exclude_tags)
    return shares.orderBy(*allocation_sort_order("tag_id"))


def tag_allocation_by_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = MEAN_THRESHOLD,
) -> DataFrame:
    """Allocate an investment across tags by mean score alone, ignoring standard deviation."""
    tag_movies = _decayed_tag_movies(
        Store(spark, data_dir), current_year, min_relevance
    )
    shares = allocation.tag_allocation_by_mean(tag_movies, threshold)
    return shares.orderBy(*allocation_sort_order("tag_id"))


def tag_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Return each tag's score and standard deviation; export selected tags as `reliable_tags`."""
    tag_movies = _decayed_tag_movies(
        Store(spark, data_dir), current_year, min_relevance
    )
    scores = materialize(tag_scores(tag_movies))
    reliable_tags = allocation.select_reliable_tags(scores, threshold, exclude_tags)
    save_report(
        reliable_tags, output_dir, "reliable_tags", [F.desc("standardised"), "tag_id"]
    )
    return scores.withColumn(
        "selected", allocation.is_reliable(threshold, exclude_tags)
    )


def allocation_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 3.5),
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Compute the tag allocation at each reliability threshold to compare its concentration."""
    tag_movies = _decayed_tag_movies(
        Store(spark, data_dir), current_year, min_relevance
    )
    return allocation.sweep_thresholds(tag_movies, thresholds, exclude_tags)


def tag_allocation_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = tuple(range(CURRENT_YEAR - 4, CURRENT_YEAR + 1)),
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Backtest the tag allocation as of the end of each year."""
    store = Store(spark, data_dir)
    totals = allocation.yearly_totals(store.movies, store.ratings)
    return allocation.backtest(
        totals, store.genome, years, min_relevance, threshold, exclude_tags
    )


def allocation_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = tuple(range(CURRENT_YEAR - 4, CURRENT_YEAR)),
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Evaluate the backtest by comparing next-year ratings of funded and unfunded tags."""
    store = Store(spark, data_dir)
    genome = store.genome
    totals = materialize(allocation.yearly_totals(store.movies, store.ratings))
    shares = allocation.backtest(
        totals, genome, years, min_relevance, threshold, exclude_tags
    )
    outcomes = allocation.evaluate_backtest(
        totals, genome, shares, years, min_relevance, exclude_tags
    )
    return outcomes.orderBy("as_of_year", "funded")


def allocation_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = 100,
    confidence: float = 0.9,
    seed: int = 0,
    centred: bool = False,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Estimate a confidence interval for each tag's share by resampling users.

    Uses the standard percentile bootstrap, so `selection_rate` is how often a replicate funds a
    tag. With `centred`, each tag's resampled scores are first centred on its observed score.
    """
    store = Store(spark, data_dir)
    scores = bootstrap.resampled_tag_scores(
        store.movies,
        store.ratings,
        store.genome,
        replicates,
        seed,
        current_year,
        min_relevance,
    )
    if centred:
        scores = bootstrap.centre_on_observed(scores)
    shares = allocation.allocate_to_reliable(
        scores, threshold, exclude_tags, "replicate"
    )
    intervals = bootstrap.share_intervals(shares, replicates, confidence)
    return attach_tag_names(intervals, store.genome).orderBy(
        *allocation_sort_order("tag_id")
    )


def family_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = overlap.FAMILY_JACCARD,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Allocate across families of near-synonymous tags, so each theme is funded only once."""
    store = Store(spark, data_dir)
    overlap_counts = overlap.shared_movie_counts(store.genome, min_relevance)
    families = overlap.tag_families(overlap_counts, min_jaccard)
    tag_movies = _decayed_tag_movies(store, current_year, min_relevance)
    shares = allocation.family_allocation(tag_movies, families, threshold, exclude_tags)
    return shares.orderBy(*allocation_sort_order("family_id"))


def movie_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Distribute each funded tag's share across the movies with that tag."""
    store = Store(spark, data_dir)
    tag_movies = _decayed_tag_movies(store, current_year, min_relevance)
    return allocation.movie_allocation(
        tag_movies, store.movies, threshold, exclude_tags
    )


def genre_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    genres: Sequence[str] = GENRES,
    divisor: float = GENRE_DIVISOR,
) -> DataFrame:
    """Score each genre by its movies' time-decayed mean ratings and export `genre_allocation`.

    A genre's `allocation` is its mean as a percentage of `divisor`, regardless of which other
    `genres` are requested.
    """
    store = Store(spark, data_dir)
    mean_ratings = decayed_means(store.ratings, current_year)
    return _save_genre_report(mean_ratings, store.movies, genres, divisor, output_dir)


def _save_genre_report(
    stats: DataFrame,
    movies: DataFrame,
    genres: Sequence[str],
    divisor: float,
    output_dir: str | None,
) -> DataFrame:
    genre_movies = genre_operators.genre_movies(stats, movies, genres)
    shares = genre_operators.genre_allocation(genre_movies, divisor)
    return save_report(
        shares, output_dir, "genre_allocation", allocation_sort_order("genre")
    )


def _save_tag_report(
    tag_movies: DataFrame,
    threshold: float,
    exclude_tags: Sequence[int],
    output_dir: str,
) -> DataFrame:
    shares = allocation.tag_allocation(tag_movies, threshold, exclude_tags)
    return save_report(
        shares, output_dir, "tag_allocation", allocation_sort_order("tag_id")
    )


def _load_or_build_movie_stats(
    movies: DataFrame, ratings: DataFrame, current_year: int, inputs: str, folder: str
) -> DataFrame:
    return load_or_build_table(
        movies.sparkSession,
        get_table_path(folder, "movie_stats"),
        lambda: movie_dispersion(movies, ratings, current_year),
        inputs=inputs,
        current_year=current_year,
    )


def investment_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
    genres: Sequence[str] = GENRES,
    divisor: float = GENRE_DIVISOR,
) -> DataFrame:
    """Compute the tag and genre allocations in one run and export each as a report.

    Both depend on the `movie_stats` table, the only step that reads the ratings. A rerun into the
    same folder reuses that table unless the inputs or the year have changed.
    """
    store = Store(spark, data_dir)
    folder = output_folder(spark, output_dir)
    movies = store.movies
    ratings = store.ratings
    genome = store.genome
    fingerprint = store.fingerprint("movies", "ratings")
    stats = _load_or_build_movie_stats(
        movies, ratings, current_year, fingerprint, folder
    )
    tag_movies = join_tag_movies(genome, stats, min_relevance)
    tag_shares, genre_shares = run_concurrently(
        spark,
        lambda: _save_tag_report(tag_movies, threshold, exclude_tags, folder),
        lambda: _save_genre_report(stats, movies, genres, divisor, folder),
    )
    tag_item = F.col("tag_id").cast("string")
    tag_rows = tag_shares.select(F.lit("tag"), tag_item, "standardised", "allocation")
    genre_rows = genre_shares.select(
        F.lit("genre"), "genre", "avg_rating", "allocation"
    )
    return tag_rows.union(genre_rows).toDF("kind", "item", "basis", "allocation")


def delivery_to_tag_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Build typed tables, movie statistics and the tag allocation report from a raw delivery.

    A rerun into the same folder skips tables already built from the same inputs.
    """
    delivery = Delivery(spark, data_dir)
    folder = output_folder(spark, output_dir)
    cleaners: dict[str, tuple[list[str], Callable[[DataFrame], DataFrame]]] = {
        "ratings": (["rating_lines"], cleaning.clean_ratings),
        "movies": (["movie_lines"], cleaning.latest_movies),
        "genome": (
            ["genome_lines", "dictionary_lines"],
            lambda lines: cleaning.clean_genome(
                lines, load_tag_dictionary(spark, data_dir)
            ),
        ),
    }
    fingerprints: dict[str, str] = {}

    def ingest_table(name: str) -> DataFrame:
        sources, clean = cleaners[name]
        fingerprints[name] = delivery.fingerprint(*sources)
        return load_or_build_table(
            spark,
            get_table_path(folder, name),
            lambda: clean(delivery.read(sources[0]).body),
            inputs=fingerprints[name],
        )

    ratings, movies, genome = run_concurrently(
        spark, *(partial(ingest_table, t) for t in cleaners)
    )
    fingerprint = f"{fingerprints['movies']} {fingerprints['ratings']}"
    stats = _load_or_build_movie_stats(
        movies, ratings, current_year, fingerprint, folder
    )
    tag_movies = join_tag_movies(genome, stats, min_relevance)
    return _save_tag_report(tag_movies, threshold, exclude_tags, folder)


def delivery_rebalance(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Merge a delivery into a copy of the store and report the change in each tag's share.

    `output_dir` becomes a store with the merged ratings, movies and genome, plus the `rebalance`
    report. A rerun skips tables already built from the same inputs.
    """
    store = Store(spark, data_dir)
    delivery = Delivery(spark, delivery_dir or data_dir)
    target = Store(spark, output_folder(spark, output_dir))
    if files.qualify_path(spark, target.folder) == files.qualify_path(spark, data_dir):
        raise ValueError("the merged tables need a folder other than the store")

    def merge_ratings(lines: DataFrame) -> DataFrame:
        return merging.merged_ratings(store.ratings, cleaning.clean_ratings(lines))

    def merge_movies(lines: DataFrame) -> DataFrame:
        return merging.upsert(store.movies, cleaning.latest_movies(lines), ["movie_id"])

    def merge_genome(lines: DataFrame) -> DataFrame:
        incoming_genome = cleaning.clean_genome(
            lines, load_tag_dictionary(spark, delivery.folder)
        )
        return merging.upsert(store.genome, incoming_genome, ["tag_id", "movie_id"])

    def write_table(
        name: str, merge: Callable[[DataFrame], DataFrame], *sources: str
    ) -> None:
        fingerprint = files.fingerprint(
            spark, store.path(name), *map(delivery.path, sources)
        )
        raw = delivery.read(sources[0])
        with scratch_scope():
            load_or_build_table(
                spark, target.path(name), lambda: merge(raw.body), inputs=fingerprint
            )

    def compute_shares(table_store: Store) -> DataFrame:
        tag_movies = _decayed_tag_movies(table_store, current_year, min_relevance)
        return allocation.tag_allocation(tag_movies, threshold, exclude_tags)

    old_shares, *_ = run_concurrently(
        spark,
        partial(compute_shares, store),
        partial(write_table, "ratings", merge_ratings, "rating_lines"),
        partial(write_table, "movies", merge_movies, "movie_lines"),
        partial(
            write_table, "genome", merge_genome, "genome_lines", "dictionary_lines"
        ),
    )
    changes = allocation.compare_allocations(old_shares, compute_shares(target))
    return save_report(
        changes, target.folder, "rebalance", [F.desc("new_allocation"), "tag_id"]
    )
