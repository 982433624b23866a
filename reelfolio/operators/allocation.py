"""Convert tag scores into percentage allocations of an investment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import (
    EXCLUDED_TAGS,
    MEAN_THRESHOLD,
    MIN_RELEVANCE,
    RELIABILITY_THRESHOLD,
)
from reelfolio.functions.dates import utc_year
from reelfolio.functions.scoring import decision_score, popularity_weight
from reelfolio.operators.joins import adaptive_join
from reelfolio.operators.movies import attach_titles, dated_ratings
from reelfolio.operators.tags import (
    relevant_tag_movie_pairs,
    filter_relevant,
    named_tag_scores,
    tag_scores,
)
from reelfolio.sources.scratch import materialize


def allocation_sort_order(tie_break: str) -> list[Column]:
    """Return the sort order used by all allocation reports."""
    return [F.desc("allocation"), F.asc(tie_break)]


def is_reliable(
    threshold: Column | float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> Column:
    """Return a non-null predicate for tags that meet the threshold and are not excluded."""
    meets_threshold = F.coalesce(F.col("standardised") >= threshold, F.lit(False))
    return meets_threshold & ~F.col("tag_id").isin(list(exclude_tags))


def select_reliable_tags(
    scores: DataFrame,
    threshold: Column | float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Select tags whose mean weight is at least `threshold` times their standard deviation."""
    return scores.filter(is_reliable(threshold, exclude_tags))


def select_top_tags(scores: DataFrame, threshold: float = MEAN_THRESHOLD) -> DataFrame:
    """Select tags whose mean weight is at least `threshold`."""
    return scores.filter(F.col("score") >= threshold)


def allocate(
    selected: DataFrame,
    score_col: str,
    threshold: Column | float,
    scenario_col: str | None = None,
) -> DataFrame:
    """Allocate 100% across the rows according to how far `score_col` exceeds the threshold.

    Adds `decision_score` and `allocation`, which is null if no row exceeds the threshold.
    If `scenario_col` is given, each scenario is allocated its own 100%. Scenarios are listed by
    the caller, so their totals are small enough to broadcast. The rows are materialized before
    aggregation to avoid recomputing them.
    """
    if not isinstance(threshold, Column) and threshold <= 0:
        raise ValueError(f"the threshold must be positive, not {threshold}")
    excess = decision_score(F.col(score_col), threshold)
    scored = materialize(selected.withColumn("decision_score", excess))
    total = F.sum("decision_score").alias("total")
    if scenario_col is None:
        with_total = scored.withColumn("total", scored.agg(total).scalar())
    else:
        with_total = scored.join(
            F.broadcast(scored.groupBy(scenario_col).agg(total)), scenario_col
        )
    percentage = F.try_divide("decision_score", "total") * 100
    return with_total.withColumn("allocation", percentage).drop("total")


def allocate_to_reliable(
    scores: DataFrame,
    threshold: Column | float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
    scenario_col: str | None = None,
) -> DataFrame:
    """Select the reliable tags and allocate 100% across them."""
    selected = select_reliable_tags(scores, threshold, exclude_tags)
    return allocate(selected, "standardised", threshold, scenario_col)


def tag_allocation(
    tag_movies: DataFrame,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Allocate to tags whose movies have consistently high scores."""
    allocations = allocate_to_reliable(
        named_tag_scores(tag_movies), threshold, exclude_tags
    )
    return allocations.drop("row_count", "std_dev")


def tag_allocation_by_mean(
    tag_movies: DataFrame, threshold: float = MEAN_THRESHOLD
) -> DataFrame:
    """Allocate to tags based only on their mean weight."""
    allocations = allocate(
        select_top_tags(named_tag_scores(tag_movies), threshold), "score", threshold
    )
    return allocations.drop("row_count", "std_dev", "standardised")


def sweep_thresholds(
    tag_movies: DataFrame,
    thresholds: Sequence[float],
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Compute a full allocation for each reliability threshold, scoring the tags only once."""
    if min(thresholds) <= 0:
        raise ValueError(f"all thresholds must be positive, not {thresholds}")
    exploded_thresholds = F.explode(F.lit(sorted(set(map(float, thresholds)))))
    scores = tag_scores(tag_movies).withColumn("threshold", exploded_thresholds)
    allocations = allocate_to_reliable(
        scores, F.col("threshold"), exclude_tags, "threshold"
    )
    return allocations.select("threshold", "tag_id", "standardised", "allocation")


def yearly_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count (`n`) and sum (`total`) per catalogued movie and `year`."""
    return (
        dated_ratings(ratings)
        .groupBy("movie_id", utc_year(F.col("rated_at")).alias("year"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(movies.select("movie_id"), "movie_id")
    )


def backtest(
    yearly: DataFrame,
    genome: DataFrame,
    years: Sequence[int],
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Compute the point-in-time allocation at the end of each of `years` from `yearly_totals`.

    Years stay in wide format through the movie aggregation and the genome join, and are
    unpivoted only in the final aggregation.
    """

    def weight_as_of(as_of: int) -> Column:
        is_available = F.col("year") <= as_of
        age = as_of + 1 - F.col("year")
        count = F.sum(F.when(is_available, F.col("n")))
        return popularity_weight(
            F.sum(F.when(is_available, F.col("total") / age)) / count, count
        )

    weight_cols = {year: f"weight_{year}" for year in years}
    weights = yearly.groupBy("movie_id").agg(
        *(weight_as_of(year).alias(weight_cols[year]) for year in weight_cols)
    )
    year_structs = [
        F.struct(F.lit(year).alias("as_of_year"), F.col(name).alias("weighted_avg"))
        for year, name in weight_cols.items()
    ]
    tag_weights = adaptive_join(
        filter_relevant(genome, min_relevance), weights, "movie_id"
    )
    unpivoted = tag_weights.select("tag_id", F.inline(F.array(*year_structs)))
    scores = tag_scores(unpivoted, ["as_of_year", "tag_id"])
    allocations = allocate_to_reliable(scores, threshold, exclude_tags, "as_of_year")
    return allocations.select("as_of_year", "tag_id", "standardised", "allocation")


def evaluate_backtest(
    yearly: DataFrame,
    genome: DataFrame,
    allocations: DataFrame,
    years: Sequence[int],
    min_relevance: float = MIN_RELEVANCE,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Compare next-year ratings of the funded and unfunded tags from a `backtest`.

    Only movies already rated by the allocation year are included.
    """
    first_year = F.min("year").over(Window.partitionBy("movie_id"))
    as_of = F.col("as_of_year")
    avg_rating = F.col("total") / F.col("n")
    allocation = F.col("allocation")
    weight = popularity_weight(avg_rating, F.col("n"))
    next_year_totals = yearly.withColumns(
        {"first_year": first_year, "as_of_year": F.col("year") - 1}
    )
    next_year_totals = next_year_totals.filter(
        as_of.isin(list(years)) & (F.col("first_year") <= as_of)
    )
    tag_movies = relevant_tag_movie_pairs(genome, min_relevance).filter(
        ~F.col("tag_id").isin(list(exclude_tags))
    )
    return (
        adaptive_join(tag_movies, next_year_totals, "movie_id")
        .groupBy("as_of_year", "tag_id")
        .agg(F.avg(avg_rating).alias("level"), F.avg(weight).alias("score"))
        .join(allocations, ["as_of_year", "tag_id"], "left")
        .groupBy("as_of_year", F.isnotnull("standardised").alias("funded"))
        .agg(
            F.count("*").alias("tag_count"),
            F.avg("level").alias("next_rating"),
            F.avg("score").alias("next_score"),
            F.try_divide(F.sum(allocation * F.col("level")), F.sum(allocation)).alias(
                "portfolio_rating"
            ),
        )
    )


def compare_allocations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute each tag's change in allocation, treating missing or null allocations as 0."""
    before, after = (
        allocations.select("tag_id", F.struct("tag_name", "allocation").alias(name))
        for name, allocations in (("old", old), ("new", new))
    )
    old_allocation = F.zeroifnull("old.allocation")
    new_allocation = F.zeroifnull("new.allocation")
    outcome = (
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "left")
        .otherwise("stayed")
    )
    return before.join(after, "tag_id", "full").select(
        "tag_id",
        F.coalesce("new.tag_name", "old.tag_name").alias("tag_name"),
        old_allocation.alias("old_allocation"),
        new_allocation.alias("new_allocation"),
        (new_allocation - old_allocation).alias("allocation_change"),
        outcome.alias("outcome"),
    )


def family_allocation(
    tag_movies: DataFrame,
    families: DataFrame,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Allocate to tag families, scoring each as a single tag over its distinct movies.

    Excluded tags contribute no movies to their family.
    """
    eligible_tags = families.filter(~F.col("tag_id").isin(list(exclude_tags)))
    family_movies = (
        adaptive_join(tag_movies, eligible_tags, "tag_id")
        .groupBy("family_id", "family_size", "movie_id")
        .agg(F.max("weighted_avg").alias("weighted_avg"))
    )
    scores = tag_scores(family_movies, ["family_id", "family_size"])
    allocations = allocate(
        scores.filter(F.col("standardised") >= threshold), "standardised", threshold
    )
    return allocations.withColumnRenamed("row_count", "movie_count").drop(
        "std_dev", "decision_score"
    )


def movie_allocation(
    tag_movies: DataFrame,
    movies: DataFrame,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Split each funded tag's allocation equally across its rows, then sum by movie."""
    weighted = tag_movies.filter(F.col("weighted_avg").isNotNull())
    tag_weights = materialize(weighted.select("tag_id", "movie_id", "weighted_avg"))
    portions = (
        allocate_to_reliable(tag_scores(tag_weights), threshold, exclude_tags)
        .filter(F.col("standardised") > threshold)
        .select("tag_id", (F.col("allocation") / F.col("row_count")).alias("portion"))
    )
    allocations = (
        tag_weights.join(portions, "tag_id")
        .groupBy("movie_id")
        .agg(
            F.count_distinct("tag_id").alias("tag_count"),
            F.sum("portion").alias("allocation"),
        )
    )
    return attach_titles(allocations, movies)
