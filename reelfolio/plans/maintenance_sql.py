"""DuckDB SQL reference queries for the maintenance jobs."""

from reelfolio.plans.ingest_sql import CLEAN_RATINGS, LATEST_MOVIES
from reelfolio.plans.shared_sql import UTC_RATINGS

_ORPHANS = "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))"

AUDIT_FINDINGS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, {failure_count_sql} AS failing_rows,"
    f" count(*) AS table_rows FROM {table}"
    for table, check, failure_count_sql in [
        (
            "ratings",
            "missing_value",
            "count(*) FILTER (rating IS NULL OR rated_at IS NULL)",
        ),
        (
            "ratings",
            "off_scale",
            "count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))",
        ),
        (
            "ratings",
            "future",
            "count(*) FILTER (rated_at > TIMESTAMPTZ '2018-09-26 07:59:09Z')",
        ),
        ("ratings", "repeated", "count(*) - count(DISTINCT (user_id, movie_id))"),
        ("ratings", "orphan", _ORPHANS),
        ("genome", "missing_value", "count(*) FILTER (relevance IS NULL)"),
        ("genome", "off_scale", "count(*) FILTER (relevance < 0 OR relevance > 1)"),
        ("genome", "repeated", "count(*) - count(DISTINCT (tag_id, movie_id))"),
        ("genome", "orphan", _ORPHANS),
        (
            "user_tags",
            "missing_value",
            "count(*) FILTER (tag_name IS NULL OR tagged_at IS NULL)",
        ),
        ("user_tags", "orphan", _ORPHANS),
        ("movies", "no_year", "count(*) FILTER (release_year = 9999)"),
        (
            "movies",
            "unrated",
            "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings))",
        ),
    ]
)

_ALL_RATINGS = f"""{UTC_RATINGS},
candidates AS (
    SELECT *, 'stored' AS origin FROM utc_ratings
    UNION ALL SELECT *, 'delivered' FROM ({CLEAN_RATINGS})
)"""

MERGED_RATINGS = f"""
WITH {_ALL_RATINGS}
SELECT DISTINCT ON (user_id, movie_id) * FROM candidates
ORDER BY rated_at DESC NULLS LAST, origin = 'delivered' DESC, rating DESC NULLS LAST"""

MERGED_MOVIES = f"""
WITH delivered AS ({LATEST_MOVIES})
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM delivered)"""

REFRESHED_MOVIE_STATS = f"""
WITH {_ALL_RATINGS}
SELECT movie_id, count(value) AS rating_count, avg(value) AS avg_rating,
       CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std_dev,
       count(value) FILTER (origin = 'delivered') AS added_count
FROM (SELECT *, rating / nullif(2019 - year(rated_at), 0) AS value FROM candidates)
JOIN movies USING (movie_id) GROUP BY movie_id"""
