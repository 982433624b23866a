"""Item-item movie similarity based on shared fans.

Each pair is counted once, under the movie with fewer fans. That movie is paired only with the more
popular movies each of its fans likes, so very little data is shuffled for the most popular movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import RATING_COUNT_THRESHOLD, FAN_RATING
from reelfolio.functions.scoring import round_score
from reelfolio.operators.joins import (
    adaptive_join,
    lookup_join,
    partitions_for,
    prefilter,
)
from reelfolio.operators.ranking import top_k_per_group
from reelfolio.settings import session_settings
from reelfolio.sources.scratch import materialize

# Each user's liked movies are split into lists of at most this length.
_LIST_LENGTH = 1000
# Target number of pairs per salt bucket (`part`) of a movie.
_PAIRS_PER_PART = 1_000_000
# Similarities that differ by more than this cannot tie after rounding.
_TIE_TOLERANCE = 2e-9


def _cosine_similarity(shared_fans: Column) -> Column:
    return shared_fans / F.sqrt(F.col("fans").cast("double") * F.col("other_fans"))


def _build_user_movie_lists(likes: DataFrame) -> DataFrame:
    """Split each user's movies, most popular first, into lists with a `start` offset."""
    popularity_window = Window.partitionBy("user_id").orderBy(
        F.desc("fans"), F.desc("movie_id")
    )
    position = F.row_number().over(popularity_window) - 1
    liked_movies = F.sort_array(F.collect_list(F.struct("fans", "movie_id")), asc=False)
    has_single_like = F.col("start") + F.size("liked") < min(2, _LIST_LENGTH)
    return (
        likes.dropna(subset="user_id")
        .withColumn("start", F.floor(position / _LIST_LENGTH) * _LIST_LENGTH)
        .groupBy("user_id", "start")
        .agg(liked_movies.alias("liked"))
        .filter(~has_single_like)
    )


def _explode_movie_lists(movie_lists: DataFrame) -> DataFrame:
    """Explode the lists into one row per user and liked movie.

    `ahead` counts the user's more popular movies, and `partners` holds those in the same list.
    """
    exploded = F.posexplode("liked").alias("index", "movie")
    return movie_lists.select(
        "user_id", "start", F.col("liked.movie_id").alias("ids"), exploded
    ).select(
        "user_id",
        "movie.*",
        (F.col("start") + F.col("index")).alias("ahead"),
        F.slice("ids", 1, F.col("index")).alias("partners"),
    )


def _compute_pair_stats(likes: DataFrame) -> DataFrame:
    """Compute each movie's dominant fan (`broadest`), if any, and number of `pairs` to count.

    A dominant fan contributes more than `_LIST_LENGTH` pairs and more than all other fans
    combined. That fan's pairs are excluded from `pairs`.
    """
    max_pairs = F.max("ahead")
    total_pairs = F.sum("ahead")
    has_dominant_fan = (max_pairs > _LIST_LENGTH) & (2 * max_pairs > total_pairs)
    return likes.groupBy("movie_id", "fans").agg(
        F.when(has_dominant_fan, F.max_by("user_id", "ahead")).alias("broadest"),
        F.when(has_dominant_fan, total_pairs - max_pairs)
        .otherwise(total_pairs)
        .alias("pairs"),
    )


def _count_shared_fans(
    movie_lists: DataFrame, pair_stats: DataFrame, num_partitions: int
) -> DataFrame:
    """Count the fans a movie shares with each more popular movie, per salt bucket (`part`).

    The dominant fan is excluded. Lists are repartitioned by movie and bucket before being exploded
    into pairs, so the count needs no further shuffle. Only users with multiple lists need a join,
    to pair their movies with those in earlier lists.
    """
    skewed_movies = pair_stats.filter(
        F.isnotnull("broadest") | (F.col("pairs") > _PAIRS_PER_PART)
    )
    likes = _explode_movie_lists(movie_lists).filter(F.col("ahead") > 0)
    likes = lookup_join(
        likes, skewed_movies.drop("fans"), "movie_id", "left", count="pairs"
    )
    likes = likes.filter(~F.col("user_id").eqNullSafe(F.col("broadest")))
    overflow_likes = likes.filter(F.col("ahead") >= _LIST_LENGTH).drop("partners")
    id_lists = movie_lists.select(
        "user_id", "start", F.col("liked.movie_id").alias("partners")
    )
    cross_list_likes = adaptive_join(
        overflow_likes, id_lists.filter(F.size("partners") == _LIST_LENGTH), "user_id"
    )
    cross_list_likes = cross_list_likes.filter(
        F.col("start") + _LIST_LENGTH <= F.col("ahead")
    )
    num_buckets = F.greatest(F.ceil(F.col("pairs") / _PAIRS_PER_PART), F.lit(1))
    bucket_cols = {
        "part": F.pmod(F.xxhash64("user_id", "start"), num_buckets),
        "whole": num_buckets == 1,
        "uncounted": F.isnotnull("broadest").cast("int"),
    }
    return (
        likes.unionByName(cross_list_likes, allowMissingColumns=True)
        .withColumns(bucket_cols)
        .repartition(num_partitions, "movie_id", "part")
        .select(
            "movie_id",
            "fans",
            *bucket_cols,
            F.explode("partners").alias("similar_movie_id"),
        )
        .groupBy("movie_id", "fans", *bucket_cols, "similar_movie_id")
        .count()
    )


def _select_candidate_pairs(
    partial_counts: DataFrame, pair_stats: DataFrame, k: int
) -> DataFrame:
    """Return total counts for the pairs that could rank in the top `k` of either movie.

    A movie's pruning threshold (`bar`) is a lower bound on the similarity of the top `k` pairs
    counted under it. A pair counted in a single bucket is a candidate (`wanted`) for a movie if
    its upper bound, which assumes the dominant fan is shared, reaches that threshold. Pairs
    counted in multiple buckets are summed without pruning. Pairs are materialized until all
    thresholds are known, so that only candidates are shuffled.
    """
    count = F.col("count")
    max_count = F.col("count") + F.col("uncounted")
    is_partial = ~F.col("whole")
    other_movies = pair_stats.select("movie_id", "fans").toDF(
        "similar_movie_id", "other_fans"
    )
    eligible_pairs = partial_counts.filter(is_partial | (max_count >= 2))
    lower_bound = F.when(count >= 2, _cosine_similarity(count))
    window = Window.partitionBy("movie_id", "part").orderBy(lower_bound.desc())
    threshold = F.nth_value(lower_bound, max(k, 1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pairs = lookup_join(
        eligible_pairs, other_movies, "similar_movie_id", count="other_fans"
    )
    pairs = materialize(
        pairs.withColumn("bar", F.zeroifnull(threshold)).drop("part", "other_fans")
    )
    thresholds = (
        pairs.groupBy("movie_id")
        .agg(F.max("bar"))
        .toDF("similar_movie_id", "other_bar")
    )
    other_movies = materialize(
        other_movies.join(thresholds, "similar_movie_id", "left")
    )
    upper_bound = _cosine_similarity(max_count) + _TIE_TOLERANCE
    return (
        lookup_join(pairs, other_movies, "similar_movie_id", count="other_fans")
        .withColumn("wanted", is_partial | (upper_bound >= F.col("bar")))
        .withColumn(
            "other_wanted", is_partial | (upper_bound >= F.zeroifnull("other_bar"))
        )
        .filter(F.col("wanted") | F.col("other_wanted"))
        .groupBy("movie_id", "similar_movie_id", "other_fans", "wanted", "other_wanted")
        .agg(F.sum(count).alias("count"))
    )


def similar_movies(
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    fan_rating: float = FAN_RATING,
    fans_above: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Return each movie's `k` most similar movies, by cosine similarity of their fan sets.

    A fan is a user who rated the movie at least `fan_rating`. Movies need more than `fans_above`
    fans, and a pair must share at least two. Every such pair can therefore be found without a
    movie's dominant fan, who is added afterwards by a lookup. This prevents a user who likes
    everything from generating every possible pair of movies.
    """
    spark = ratings.sparkSession
    user_likes = (
        ratings.filter(F.col("rating") >= fan_rating)
        .select("user_id", "movie_id")
        .distinct()
    )
    user_likes = materialize(user_likes)
    fan_counts = user_likes.groupBy("movie_id").agg(F.count("*").alias("fans"))
    popular_movies = fan_counts.filter(F.col("fans") > fans_above).join(
        movies, "movie_id", "left_semi"
    )
    movie_lists = materialize(
        _build_user_movie_lists(
            lookup_join(
                user_likes, materialize(popular_movies), "movie_id", count="fans"
            )
        )
    )
    ranked_likes = _explode_movie_lists(movie_lists)
    pair_stats = materialize(_compute_pair_stats(ranked_likes))
    num_partitions = partitions_for(
        spark, pair_stats.agg(F.zeroifnull(F.sum("pairs"))).first()[0]
    )
    # The lists explode to far more than their size on disk, so size the scan by pair count too.
    with session_settings(
        spark, {}, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    ):
        pairs = _select_candidate_pairs(
            _count_shared_fans(movie_lists, pair_stats, num_partitions), pair_stats, k
        )
    join_keys = ["broadest", "similar_movie_id"]
    dominant_likes = ranked_likes.select("user_id", "movie_id", F.lit(1)).toDF(
        *join_keys, "also"
    )
    dominant_likes = prefilter(
        dominant_likes, pair_stats.select("broadest").dropna().distinct()
    )
    shared_fans = F.col("count") + F.zeroifnull("also")
    pair_cols = ["movie_id", "similar_movie_id"]
    symmetric_pairs = F.stack(
        F.lit(2), *pair_cols, "wanted", *reversed(pair_cols), "other_wanted"
    )
    candidates = (
        pairs.join(pair_stats, "movie_id")
        .join(dominant_likes, join_keys, "left")
        .filter(shared_fans >= 2)
        .withColumns(
            {"shared_fans": shared_fans, "similarity": _cosine_similarity(shared_fans)}
        )
        .select(
            symmetric_pairs.alias(*pair_cols, "wanted"), "shared_fans", "similarity"
        )
        .filter("wanted")
    )
    order_by = [round_score(F.col("similarity")).desc(), "similar_movie_id"]
    top_matches = top_k_per_group(candidates, ["movie_id"], order_by, k)
    return top_matches.select(
        "movie_id", "place", "similar_movie_id", "shared_fans", "similarity"
    )
