"""DuckDB SQL reference queries for the genre jobs."""

from reelfolio.plans.shared_sql import (
    DECAYED_STATS,
    GENRE_MEMBERSHIP,
    POPULATION_COMPARISON,
    PLAIN_STATS,
    UTC_RATINGS,
)

ACTION_MOVIES = "SELECT * FROM movies WHERE list_contains(genres, 'Action')"

GENRE_MOVIE_STATS = f"""
WITH {DECAYED_STATS}, {GENRE_MEMBERSHIP}
SELECT genre, movie_id, title, avg_rating, rating_count
FROM decayed_stats JOIN membership USING (movie_id)"""

WESTERN_MOVIE_STATS = f"""
SELECT movie_id, genre, title, avg_rating, rating_count
FROM ({GENRE_MOVIE_STATS}) WHERE genre = 'Western'"""

ACTION_AND_WESTERN_STATS = (
    f"FROM ({GENRE_MOVIE_STATS}) WHERE genre IN ('Action', 'Western')"
)

GENRE_MOVIE_INDEX = f"""
WITH {GENRE_MEMBERSHIP}
SELECT genre,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS movie_ids
FROM listed LEFT JOIN membership USING (genre) GROUP BY genre"""

GENRE_MOVIE_PAGES = f"""
WITH {GENRE_MEMBERSHIP}
SELECT genre, page, list(movie_id ORDER BY movie_id) AS movie_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY genre ORDER BY movie_id) - 1) // 1000 + 1 AS page
    FROM membership
) GROUP BY genre, page"""

GENRE_MOVIE_COUNT = f"""
WITH {GENRE_MEMBERSHIP}
SELECT genre, count(movie_id) AS movie_count
FROM listed LEFT JOIN membership USING (genre) GROUP BY genre"""

GENRE_TOTALS = f"""
SELECT genre, count(*) AS movie_count, sum(movie_id)::DECIMAL(38, 0) AS movie_id_sum,
       sum(rating_count)::BIGINT AS rating_total
FROM ({GENRE_MOVIE_STATS}) GROUP BY genre"""

MOVIES_WITH_UNLISTED_GENRE = f"""
WITH {GENRE_MEMBERSHIP}
SELECT movie_id, title, genres FROM movies WHERE movie_id IN (
    SELECT movie_id FROM (SELECT movie_id, unnest(genres) AS label FROM movies)
    WHERE label NOT IN (SELECT genre FROM listed)
)"""

GENRE_VS_OVERALL = f"""
WITH {PLAIN_STATS}, {GENRE_MEMBERSHIP},
means AS (
    SELECT genre, count(*) AS movie_count, avg(avg_rating) AS mean
    FROM membership JOIN rated USING (movie_id) GROUP BY genre
)
SELECT genre, movie_count, mean AS genre_mean, {POPULATION_COMPARISON} FROM means"""

ACCLAIMED_GENRE_SHARES = f"""
WITH {PLAIN_STATS}, {GENRE_MEMBERSHIP},
established AS (SELECT * FROM membership JOIN rated USING (movie_id) WHERE rating_count > 10)
SELECT *, 100 * acclaimed_count / nullif(sum(acclaimed_count) OVER (), 0) AS allocation
FROM (
    SELECT genre, count(movie_id) AS movie_count,
           count(*) FILTER (avg_rating > 4) AS acclaimed_count
    FROM listed LEFT JOIN established USING (genre) GROUP BY genre
)"""

TOP_MOVIES_PER_GENRE = f"""
WITH {DECAYED_STATS}, {GENRE_MEMBERSHIP}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(weight, 9) DESC, movie_id) AS place,
       movie_id, title, weight AS weighted_avg
FROM decayed_stats JOIN membership USING (movie_id) WHERE weight IS NOT NULL QUALIFY place <= 10"""

GENRE_YEAR_TREND = f"""
WITH {UTC_RATINGS}, {GENRE_MEMBERSHIP},
used AS (
    SELECT movie_id, rating, year(rated_at)::INTEGER AS rating_year,
           count(*) OVER (PARTITION BY year(rated_at)) AS year_rows
    FROM utc_ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND rated_at IS NOT NULL
),
yearly AS (
    SELECT genre, rating_year, count(*) AS rating_count, avg(rating) AS avg_rating,
           count(*) / min(year_rows) AS year_share
    FROM used JOIN membership USING (movie_id) GROUP BY genre, rating_year
)
SELECT now.*, earlier.avg_rating AS previous_avg
FROM yearly now LEFT JOIN yearly earlier
ON earlier.genre = now.genre AND earlier.rating_year = now.rating_year - 1"""
