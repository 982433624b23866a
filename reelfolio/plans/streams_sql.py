"""DuckDB SQL reference queries for the streaming jobs' final output over their full input."""

from reelfolio.plans.investment_sql import TAG_ALLOCATION
from reelfolio.plans.shared_sql import DECAYED_STATS, GENRE_MEMBERSHIP, UTC_RATINGS

LATEST_RATINGS = f"""
WITH {UTC_RATINGS}
SELECT DISTINCT ON (user_id, movie_id)
       *, count(*) OVER (PARTITION BY user_id, movie_id) AS row_count
FROM utc_ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
ORDER BY rated_at DESC, rating DESC"""

MOVIE_STATS = f"""
WITH {DECAYED_STATS}
SELECT movie_id, title, avg_rating, rating_count, std_dev FROM decayed_stats"""

TAG_SHARES = f"SELECT tag_id, standardised, allocation FROM ({TAG_ALLOCATION})"

WEEKLY_GENRE_RATINGS = f"""
WITH {UTC_RATINGS}, {GENRE_MEMBERSHIP}
SELECT genre, date_trunc('week', rated_at)::DATE AS week_start, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM utc_ratings JOIN membership USING (movie_id)
WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2"""

YEARLY_TAGGINGS = """
SELECT year(make_timestamp(epoch_us(tagged_at)))::INTEGER AS tag_year, count(*) AS tag_count
FROM (SELECT DISTINCT * FROM user_tags WHERE tag_name IS NOT NULL AND tagged_at IS NOT NULL)
GROUP BY 1"""
