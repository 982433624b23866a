"""DuckDB SQL reference queries for the tag jobs."""

from string import ascii_lowercase, ascii_uppercase

from reelfolio.plans.shared_sql import (
    RELEVANT_TAG_MOVIE_PAIRS,
    DECAYED_STATS,
    POPULATION_COMPARISON,
    PLAIN_STATS,
)

TAG_MOVIE_WEIGHTS = f"""
WITH {PLAIN_STATS}
SELECT tag_id, tag_name, movie_id, relevance, avg_rating, rating_count, weight AS weighted_avg
FROM genome JOIN plain_stats USING (movie_id) WHERE relevance > 0.5"""

TAG_LEADERBOARD = f"""
WITH {PLAIN_STATS}
SELECT tag_name, count(*) AS row_count, avg(weight) AS score,
       row_number() OVER (ORDER BY round(avg(weight), 9) DESC, tag_name) AS place
FROM genome JOIN rated USING (movie_id) WHERE relevance > 0.5 GROUP BY tag_name"""

TAG_DECAY_COMPARISON = f"""
WITH {PLAIN_STATS}, {DECAYED_STATS}
SELECT *,
       row_number() OVER (ORDER BY round(plain_score, 9) DESC, tag_name) AS plain_place,
       row_number() OVER (ORDER BY round(decayed_score, 9) DESC NULLS LAST, tag_name)
           AS decayed_place
FROM (
    SELECT tag_name, avg(rated.weight) AS plain_score, avg(decayed_stats.weight) AS decayed_score
    FROM genome JOIN rated USING (movie_id) JOIN decayed_stats USING (movie_id)
    WHERE relevance > 0.5 GROUP BY tag_name
)"""

SCORES_BY_RELEVANCE = f"""
WITH {DECAYED_STATS},
scores AS (
    SELECT threshold_pct, tag_id, count(*) AS row_count, avg(weight) AS score
    FROM (SELECT *, unnest(range(30, 100, 10))::INTEGER AS threshold_pct FROM genome)
    JOIN decayed_stats USING (movie_id)
    WHERE relevance > threshold_pct / 100 AND weight IS NOT NULL GROUP BY threshold_pct, tag_id
)
SELECT threshold_pct, tag_id, row_count, score, score / nullif(base, 0) AS score_ratio
FROM scores LEFT JOIN (SELECT tag_id, score AS base FROM scores WHERE threshold_pct = 50)
USING (tag_id)"""

TAG_VS_OVERALL = f"""
WITH {PLAIN_STATS}, {RELEVANT_TAG_MOVIE_PAIRS},
means AS (
    SELECT tag_id, count(*) AS movie_count, avg(avg_rating) AS mean
    FROM applying JOIN rated USING (movie_id) GROUP BY tag_id
)
SELECT tag_id, movie_count, mean AS tag_mean, {POPULATION_COMPARISON} FROM means"""

ACCLAIMED_TAG_LIFT = f"""
WITH {PLAIN_STATS}, {RELEVANT_TAG_MOVIE_PAIRS},
population AS (
    SELECT movie_id, (avg_rating > 4)::INTEGER AS acclaimed FROM rated
    WHERE rating_count > 10 AND movie_id IN (SELECT movie_id FROM genome)
)
SELECT tag_id, count(*) AS movie_count, sum(acclaimed)::BIGINT AS acclaimed_count,
       avg(acclaimed) / (SELECT nullif(avg(acclaimed), 0) FROM population) AS lift
FROM applying JOIN population USING (movie_id) GROUP BY tag_id"""

_LOWERED = f"translate(tag_name, '{ascii_uppercase}', '{ascii_lowercase}')"

USER_TAG_AGREEMENT = f"""
WITH given AS (SELECT row_number() OVER () AS use, movie_id, {_LOWERED} AS name FROM user_tags),
matched AS (
    SELECT use, name, movie_id, max(relevance) AS relevance
    FROM given JOIN (SELECT *, {_LOWERED} AS name FROM genome) USING (movie_id, name)
    WHERE relevance IS NOT NULL GROUP BY use, name, movie_id
)
SELECT name AS tag_name, count(*) AS use_count, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (relevance > 0.5) AS confirmed_count, avg(relevance) AS avg_relevance
FROM matched GROUP BY name"""

TAG_OVERLAP = f"""
WITH {RELEVANT_TAG_MOVIE_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS size FROM applying)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared_movies,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id, a.size, b.size"""

TAG_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there
    FROM ({TAG_OVERLAP}) WHERE jaccard >= 0.5
),
reached(tag_id, here) AS (
    SELECT DISTINCT tag_id, tag_id FROM genome WHERE relevance > 0.5
    UNION
    SELECT tag_id, there FROM reached JOIN links USING (here)
)
SELECT tag_id, min(here) AS family_id, count(*) AS family_size FROM reached GROUP BY tag_id"""
