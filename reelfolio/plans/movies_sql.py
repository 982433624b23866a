"""DuckDB SQL reference queries for the movie jobs."""

from reelfolio.plans.shared_sql import DECAYED_STATS, PLAIN_STATS, VALUED_RATINGS

DECAYED_RATINGS = f"""
WITH {VALUED_RATINGS}
SELECT user_id, movie_id, title, rating, year(rated_at)::INTEGER AS rating_year, value AS decayed
FROM valued JOIN movies USING (movie_id)"""

MOVIE_DISPERSION = f"""
WITH {DECAYED_STATS}
SELECT movie_id, title, avg_rating, rating_count, std_dev, std_dev / nullif(avg_rating, 0) AS cv
FROM decayed_stats"""

MOVIE_SHEET = f"""
WITH {PLAIN_STATS}
SELECT movie_id, avg_rating, title, rating_count FROM plain_stats"""

MOVIE_MEANS = f"SELECT movie_id, title, avg_rating FROM ({MOVIE_SHEET})"

MOVIE_COUNTS = f"SELECT movie_id, title, rating_count FROM ({MOVIE_SHEET})"

ESTABLISHED_MOVIES = f"""
WITH {PLAIN_STATS}
SELECT movie_id, title, avg_rating, rating_count FROM rated WHERE rating_count > 10"""

TOP_MOVIES = f"""
WITH {PLAIN_STATS}
SELECT row_number() OVER (ORDER BY round(weight, 9) DESC, movie_id) AS place,
       movie_id, title, avg_rating, rating_count, weight AS weighted_avg
FROM rated QUALIFY place <= 20"""

RATING_COUNT_SERIES = f"""
WITH {PLAIN_STATS}
SELECT movie_id, avg_rating, rating_count,
       row_number() OVER (ORDER BY round(avg_rating, 9), rating_count, movie_id) AS place
FROM rated"""

SIMILAR_MOVIES = """
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4)
    SEMI JOIN movies USING (movie_id) QUALIFY fans > 10
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_fans,
           shared_fans / sqrt(a.fans * b.fans) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans HAVING shared_fans >= 2
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id) AS place,
       similar_movie_id, shared_fans, similarity
FROM pairs QUALIFY place <= 10"""
