"""Common table expressions shared by the reference queries, using default job parameters."""

from reelfolio.defaults import GENRES

# Use timezone-naive UTC timestamps so results do not depend on the DuckDB session time zone.
UTC_RATINGS = """
utc_ratings AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch_us(rated_at)) AS rated_at FROM ratings
)"""

VALUED_RATINGS = f"""{UTC_RATINGS},
valued AS (SELECT *, rating / nullif(2019 - year(rated_at), 0) AS value FROM utc_ratings)"""

PLAIN_STATS = """
plain_stats AS (
    SELECT movie_id, title, avg(rating) AS avg_rating, count(rating) AS rating_count,
           ln(nullif(count(rating), 0)) * avg(rating) AS weight
    FROM ratings JOIN movies USING (movie_id) GROUP BY movie_id, title
),
rated AS (SELECT * FROM plain_stats WHERE rating_count > 0)"""

DECAYED_STATS = f"""{VALUED_RATINGS},
decayed_stats AS (
    SELECT movie_id, title, avg(value) AS avg_rating, count(value) AS rating_count,
           CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std_dev,
           ln(nullif(count(value), 0)) * avg(value) AS weight
    FROM valued JOIN movies USING (movie_id) GROUP BY movie_id, title
)"""

TAG_SCORES = f"""{DECAYED_STATS},
tag_rows AS (
    SELECT tag_id, tag_name, movie_id, weight FROM genome JOIN decayed_stats USING (movie_id)
    WHERE relevance > 0.5 AND weight IS NOT NULL
),
tag_scores AS (
    SELECT tag_id, min(tag_name) AS tag_name, count(*) AS row_count, avg(weight) AS score,
           CASE WHEN min(weight) = max(weight) THEN 0 ELSE stddev_pop(weight) END AS std_dev,
           score / nullif(std_dev, 0) AS standardised
    FROM tag_rows GROUP BY tag_id
)"""

RELEVANT_TAG_MOVIE_PAIRS = """
applying AS (SELECT DISTINCT tag_id, movie_id FROM genome WHERE relevance > 0.5)"""

GENRE_MEMBERSHIP = f"""
listed AS (SELECT unnest({list(GENRES)}) AS genre),
membership AS (
    SELECT DISTINCT genre, movie_id
    FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) JOIN listed USING (genre)
)"""

# Requires the PLAIN_STATS CTEs and must be selected from a `means` table with a `mean` column.
POPULATION_COMPARISON = """
(mean - (SELECT avg(avg_rating) FROM rated))
    / (SELECT stddev_pop(avg_rating) FROM rated HAVING min(avg_rating) < max(avg_rating))
    AS z_score,
(SELECT count(*) FROM rated WHERE round(avg_rating, 9) < round(mean, 9))
    / (SELECT count(*) FROM rated) AS share_below"""
