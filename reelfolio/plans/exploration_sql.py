"""DuckDB reference queries for the exploration jobs."""

from reelfolio.plans.shared_sql import UTC_RATINGS
from reelfolio.plans.tags_sql import TAG_LEADERBOARD

EXPLORATION_REPORT = f"""
WITH {UTC_RATINGS}
SELECT 'earliest_rating' AS section, 'all' AS label, min(rated_at) AS earliest,
       NULL::BIGINT AS tag_count, NULL::DOUBLE AS score
FROM utc_ratings
UNION ALL
SELECT 'tags_per_year', year(make_timestamp(epoch_us(tagged_at)))::VARCHAR,
       NULL, count(tag_name), NULL
FROM user_tags WHERE tagged_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'top_tags', tag_name, NULL, NULL, score FROM ({TAG_LEADERBOARD}) WHERE place <= 20"""

YEARLY_RATING_STATS = f"""
WITH {UTC_RATINGS}
SELECT year(rated_at)::INTEGER AS rating_year, count(rating) AS rating_count,
       avg(rating) AS avg_rating, min(rated_at) AS first_rated_at
FROM utc_ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

MOVIE_FREQUENCIES = """
SELECT movie_id, count(*) AS frequency,
       row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
FROM ratings GROUP BY movie_id"""

TITLE_WORD_COUNTS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(lower(title), '[\x09-\x0D ]+')) AS word FROM movies)
WHERE word <> '' GROUP BY word"""

RATER_PROFILES = f"""
WITH {UTC_RATINGS}
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating,
       CASE WHEN min(rating) = max(rating) THEN 0 ELSE stddev_pop(rating) END AS std_dev,
       avg(movie_avg) AS crowd_avg, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_avg
    FROM utc_ratings WHERE rating IS NOT NULL
) GROUP BY user_id"""

_AGED = f"""{UTC_RATINGS},
aged AS (
    SELECT *, round((DATE '2018-09-26' - rated_at::DATE) / 7)::INTEGER AS weeks,
           CASE WHEN rating > 0 THEN greatest(ln(rating), 1) END AS base
    FROM utc_ratings
)"""

RATING_HOTNESS = f"""
WITH {_AGED}
SELECT user_id, movie_id, rating, rated_at, weeks,
       CASE WHEN weeks > 1 THEN base * exp(-8 * pow(weeks - 1, 2)) END AS hotness,
       CASE WHEN weeks > 1 THEN ln(base) - 8 * pow(weeks - 1, 2) END AS log_hotness
FROM aged"""

TRENDING_MOVIES = f"""
WITH {_AGED}
SELECT row_number() OVER (ORDER BY round(hotness, 6) DESC, movie_id) AS place, *
FROM (
    SELECT movie_id, title, sum(base * if(weeks > 1, exp(-8 * pow(weeks - 1, 2)), 1)) AS hotness,
           count(*) FILTER (weeks <= 1) AS recent_count
    FROM aged JOIN movies USING (movie_id)
    WHERE rating > 0 AND rated_at <= TIMESTAMP '2018-09-26 07:59:09' GROUP BY movie_id, title
) QUALIFY place <= 100"""

ENGAGEMENT_HOTNESS = """
SELECT *, ln(greatest(engagement, 1)) * if(weeks <= 1, 1, exp(-8 * pow(weeks - 1, 2))) AS hotness
FROM (
    SELECT track_id,
           coalesce(played_count, 0) + 2 * coalesce(download_count, 0)
               + 3 * coalesce(like_count, 0) + 4 * coalesce(fav_count, 0) AS engagement,
           if(age < 0, 0, age // 604800000)::INTEGER AS weeks
    FROM (
        SELECT *, epoch_ms(TIMESTAMP '2018-09-26 07:59:09') - epoch_ms(uploaded_at) AS age
        FROM tracks
    )
)"""
