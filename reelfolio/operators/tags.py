"""Genome tag scores, aggregated from the ratings of each tag's relevant movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import HIGH_RATING_THRESHOLD, CURRENT_YEAR, MIN_RELEVANCE
from reelfolio.functions.scoring import round_score
from reelfolio.functions.text import ascii_lower
from reelfolio.operators import moments
from reelfolio.operators.joins import adaptive_join, partitions_for, prefilter
from reelfolio.operators.movies import decayed_rating, movie_weights, with_weight
from reelfolio.operators.ranking import first_per_group, with_row_number
from reelfolio.sources.scratch import materialize


def filter_relevant(
    genome: DataFrame, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Keep genome rows above `min_relevance`. Relevance is used as a filter, never a weight."""
    return genome.filter(F.col("relevance") > min_relevance)


def relevant_tag_movie_pairs(
    genome: DataFrame, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Return the distinct `(tag_id, movie_id)` pairs with relevance above `min_relevance`."""
    return (
        filter_relevant(genome, min_relevance).select("tag_id", "movie_id").distinct()
    )


def join_tag_movies(
    genome: DataFrame, stats: DataFrame, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Join relevant genome rows to each movie's mean rating, rating count and `weighted_avg`."""
    weights = with_weight(stats.select("movie_id", "avg_rating", "rating_count"))
    return adaptive_join(
        filter_relevant(genome, min_relevance), weights, "movie_id"
    ).select(
        "tag_id",
        "tag_name",
        "movie_id",
        "relevance",
        "avg_rating",
        "rating_count",
        "weighted_avg",
    )


def _summarise_weights(tag_movies: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = F.col("weighted_avg")
    return moments.summarise(tag_movies.filter(weight.isNotNull()), keys, weight)


def _summaries_to_scores(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.select(
        *keys,
        F.col("n").alias("row_count"),
        F.col("mean").alias("score"),
        moments.population_stddev().alias("std_dev"),
    ).withColumn("standardised", F.try_divide("score", "std_dev"))


def tag_scores(tag_movies: DataFrame, keys: Sequence[str] = ("tag_id",)) -> DataFrame:
    """Aggregate the movies' `weighted_avg` values into a score for each tag.

    `score` and `std_dev` are the mean and population standard deviation of the `row_count`
    non-null values. `standardised` is `score / std_dev`, or null if all values are equal.
    """
    return _summaries_to_scores(_summarise_weights(tag_movies, keys), keys)


def named_tag_scores(tag_movies: DataFrame) -> DataFrame:
    """Compute `tag_scores` per tag ID, labelled with the minimum `tag_name` among its rows.

    A string `min` would force a sort aggregate over every row. Pre-aggregating by name keeps
    the large stage a hash aggregate, leaving only the partial summaries to merge.
    """
    per_name = _summarise_weights(tag_movies, ["tag_id", "tag_name"])
    per_id = moments.merge(per_name, ["tag_id"], F.min("tag_name").alias("tag_name"))
    return _summaries_to_scores(per_id, ["tag_id", "tag_name"])


def attach_tag_names(per_tag: DataFrame, genome: DataFrame) -> DataFrame:
    """Add `tag_name` to a per-tag table, using each ID's lexicographically first genome name."""
    name_variants = genome.select("tag_id", "tag_name").distinct()
    names = first_per_group(name_variants, ["tag_id"], ["tag_name"])
    return names.join(per_tag, "tag_id", "right")


def _rank_by_score(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    return with_row_number(
        df, [round_score(F.col(column)).desc_nulls_last(), "tag_name"], rank_col
    )


def tag_leaderboard(tag_movies: DataFrame) -> DataFrame:
    """Rank all tag names by mean `weighted_avg`, with `place` 1 for the highest score."""
    scores = tag_scores(tag_movies, ["tag_name"]).select(
        "tag_name", "row_count", "score"
    )
    return _rank_by_score(scores, "score", "place")


def compare_decay(
    movies: DataFrame,
    ratings: DataFrame,
    genome: DataFrame,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Score and rank each tag name with and without time decay, in a single pass."""
    weights = movie_weights(
        movies, ratings, plain=F.col("rating"), decayed=decayed_rating(current_year)
    ).filter(F.col("plain").isNotNull())
    scores = (
        adaptive_join(filter_relevant(genome, min_relevance), weights, "movie_id")
        .groupBy("tag_name")
        .agg(
            F.avg("plain").alias("plain_score"), F.avg("decayed").alias("decayed_score")
        )
    )
    ranked = _rank_by_score(scores, "plain_score", "plain_place")
    return _rank_by_score(ranked, "decayed_score", "decayed_place")


def sweep_relevance(
    genome: DataFrame, stats: DataFrame, percents: Sequence[int], base_percent: int
) -> DataFrame:
    """Compute each tag's score per relevance threshold and its ratio to the baseline score.

    Each threshold adds a conditional aggregate, so rows are joined and grouped only once.
    """

    def weight_above(percent: int) -> Column:
        return F.when(F.col("relevance") > percent / 100, F.col("weighted_avg"))

    level_aggs = [
        F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count(weight_above(percent)).alias("row_count"),
            F.avg(weight_above(percent)).alias("score"),
        )
        for percent in sorted(set(percents))
    ]
    return (
        join_tag_movies(genome, stats, min(*percents, base_percent) / 100)
        .groupBy("tag_id")
        .agg(
            F.array(*level_aggs).alias("levels"),
            F.avg(weight_above(base_percent)).alias("base"),
        )
        .select("tag_id", "base", F.inline("levels"))
        .filter(F.col("row_count") > 0)
        .withColumn("score_ratio", F.try_divide("score", "base"))
        .select("threshold_pct", "tag_id", "row_count", "score", "score_ratio")
    )


def filter_movies_in_genome(per_movie: DataFrame, genome: DataFrame) -> DataFrame:
    """Keep movies that have at least one genome row."""
    return per_movie.join(genome.select("movie_id").distinct(), "movie_id")


def acclaim_lift(
    genome: DataFrame,
    stats: DataFrame,
    rating_threshold: float = HIGH_RATING_THRESHOLD,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Compute lift per tag: its share of highly rated movies divided by the genome-wide share."""
    acclaimed = (F.col("avg_rating") > rating_threshold).alias("acclaimed")
    population = materialize(
        filter_movies_in_genome(stats.select("movie_id", acclaimed), genome)
    )
    base_rate = population.agg(F.avg(F.col("acclaimed").cast("double"))).scalar()
    return (
        relevant_tag_movie_pairs(genome, min_relevance)
        .join(population, "movie_id")
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if("acclaimed").alias("acclaimed_count"),
        )
        .withColumn(
            "lift",
            F.try_divide(F.try_divide("acclaimed_count", "movie_count"), base_rate),
        )
    )


def user_tag_agreement(
    user_tags: DataFrame, genome: DataFrame, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Measure, per tag name, how often the genome marks a user's tag as relevant to the movie.

    User tags are pre-aggregated by movie and name so duplicates cannot cause join fan-out.
    The genome is the streamed side of a shuffle hash join with fixed-size partitions, and only
    its matching rows are aggregated.
    """
    name = ascii_lower(F.col("tag_name")).alias("tag_name")
    relevance = F.col("relevance")
    uses = F.col("uses")
    keys = ["movie_id", "tag_name"]
    tag_counts = materialize(
        user_tags.groupBy("movie_id", name).agg(F.count("*").alias("uses"))
    )
    genome_scores = genome.filter(relevance.isNotNull()).select(
        "movie_id", name, relevance
    )
    num_partitions = partitions_for(
        genome.sparkSession, genome.count() + tag_counts.count()
    )
    filtered = prefilter(genome_scores, tag_counts.select(*keys)).repartition(
        num_partitions, *keys
    )
    return (
        filtered.join(
            tag_counts.repartition(num_partitions, *keys).hint("shuffle_hash"), keys
        )
        .groupBy(*keys, uses)
        .agg(F.max(relevance).alias("relevance"))
        .groupBy("tag_name")
        .agg(
            F.sum(uses).alias("use_count"),
            F.count("*").alias("movie_count"),
            F.sum(F.when(relevance > min_relevance, uses).otherwise(0)).alias(
                "confirmed_count"
            ),
            (F.sum(uses * relevance) / F.sum(uses)).alias("avg_relevance"),
        )
    )
