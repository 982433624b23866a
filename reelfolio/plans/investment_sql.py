"""DuckDB SQL reference queries for the investment jobs."""

from reelfolio.plans.ingest_sql import CLEAN_GENOME, CLEAN_MOVIES, CLEAN_RATINGS
from reelfolio.plans.maintenance_sql import MERGED_MOVIES, MERGED_RATINGS
from reelfolio.plans.shared_sql import (
    RELEVANT_TAG_MOVIE_PAIRS,
    DECAYED_STATS,
    GENRE_MEMBERSHIP,
    TAG_SCORES,
    UTC_RATINGS,
)
from reelfolio.plans.tags_sql import TAG_FAMILIES

TAG_ALLOCATION = f"""
WITH {TAG_SCORES}
SELECT *, 100 * decision_score / nullif(sum(decision_score) OVER (), 0) AS allocation
FROM (
    SELECT tag_id, tag_name, score, standardised, (standardised - 2.5) / 2.5 * 100 AS decision_score
    FROM tag_scores WHERE standardised >= 2.5 AND tag_id <> 1099
)"""

TAG_ALLOCATION_BY_MEAN = f"""
WITH {TAG_SCORES}
SELECT *, 100 * decision_score / nullif(sum(decision_score) OVER (), 0) AS allocation
FROM (
    SELECT tag_id, tag_name, score, (score - 7) / 7 * 100 AS decision_score
    FROM tag_scores WHERE score >= 7
)"""

TAG_RELIABILITY = f"""
WITH {TAG_SCORES}
SELECT tag_id, row_count, score, std_dev, standardised,
       coalesce(standardised >= 2.5 AND tag_id <> 1099, false) AS selected
FROM tag_scores"""

ALLOCATION_BY_THRESHOLD = f"""
WITH {TAG_SCORES}
SELECT threshold, tag_id, standardised,
       100 * (standardised - threshold)
           / nullif(sum(standardised - threshold) OVER (PARTITION BY threshold), 0) AS allocation
FROM (SELECT *, unnest([1.5, 2, 2.5, 3, 3.5]::DOUBLE[]) AS threshold FROM tag_scores)
WHERE standardised >= threshold AND tag_id <> 1099"""

ALLOCATION_BY_YEAR = f"""
WITH {UTC_RATINGS},
weights AS (
    SELECT as_of_year, movie_id,
           ln(count(*)) * avg(rating / (as_of_year + 1 - year(rated_at))) AS weight
    FROM (SELECT *, unnest(range(2014, 2019))::INTEGER AS as_of_year FROM utc_ratings)
    JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND year(rated_at) <= as_of_year
    GROUP BY as_of_year, movie_id
),
scores AS (
    SELECT as_of_year, tag_id, avg(weight) / stddev_pop(weight) AS standardised
    FROM genome JOIN weights USING (movie_id) WHERE relevance > 0.5 AND tag_id <> 1099
    GROUP BY as_of_year, tag_id HAVING min(weight) < max(weight)
)
SELECT *, 100 * (standardised - 2.5)
              / nullif(sum(standardised - 2.5) OVER (PARTITION BY as_of_year), 0) AS allocation
FROM scores WHERE standardised >= 2.5"""

ALLOCATION_OUTCOMES = f"""
WITH {UTC_RATINGS}, {RELEVANT_TAG_MOVIE_PAIRS},
dated AS (SELECT movie_id, rating, year(rated_at) AS y FROM utc_ratings WHERE rating IS NOT NULL),
levels AS (
    SELECT (y - 1)::INTEGER AS as_of_year, movie_id, avg(rating) AS level, count(*) AS n
    FROM dated later JOIN movies USING (movie_id)
    WHERE y BETWEEN 2015 AND 2018
      AND EXISTS (FROM dated WHERE dated.movie_id = later.movie_id AND dated.y < later.y)
    GROUP BY y, movie_id
),
tags AS (
    SELECT as_of_year, tag_id, avg(level) AS tag_level, avg(ln(n) * level) AS tag_weight
    FROM applying JOIN levels USING (movie_id) WHERE tag_id <> 1099 GROUP BY ALL
)
SELECT as_of_year, standardised IS NOT NULL AS funded, count(*) AS tag_count,
       avg(tag_level) AS next_rating, avg(tag_weight) AS next_score,
       sum(allocation * tag_level) / nullif(sum(allocation), 0) AS portfolio_rating
FROM tags LEFT JOIN ({ALLOCATION_BY_YEAR}) USING (as_of_year, tag_id) GROUP BY ALL"""

FAMILY_ALLOCATION = f"""
WITH {TAG_SCORES},
family_rows AS (
    SELECT DISTINCT family_id, family_size, movie_id, weight
    FROM tag_rows JOIN ({TAG_FAMILIES}) USING (tag_id) WHERE tag_id <> 1099
),
scores AS (
    SELECT family_id, family_size, count(*) AS movie_count, avg(weight) AS score,
           score / stddev_pop(weight) AS standardised
    FROM family_rows GROUP BY family_id, family_size HAVING min(weight) < max(weight)
)
SELECT *, 100 * (standardised - 2.5) / nullif(sum(standardised - 2.5) OVER (), 0) AS allocation
FROM scores WHERE standardised >= 2.5"""

MOVIE_ALLOCATION = f"""
WITH {TAG_SCORES},
portions AS (
    SELECT tag_id,
           100 * (standardised - 2.5) / sum(standardised - 2.5) OVER () / row_count AS portion
    FROM tag_scores WHERE standardised > 2.5 AND tag_id <> 1099
)
SELECT movie_id, title, count(DISTINCT tag_id) AS tag_count, sum(portion) AS allocation
FROM tag_rows JOIN portions USING (tag_id) JOIN movies USING (movie_id)
GROUP BY movie_id, title"""

GENRE_ALLOCATION = f"""
WITH {DECAYED_STATS}, {GENRE_MEMBERSHIP}
SELECT *, avg_rating / 18 * 100 AS allocation,
       100 * avg_rating / nullif(sum(avg_rating) OVER (), 0) AS normalised
FROM (
    SELECT genre, avg(avg_rating) AS avg_rating FROM decayed_stats JOIN membership USING (movie_id)
    WHERE rating_count > 0 GROUP BY genre
)"""

INVESTMENT_PLAN = f"""
SELECT 'tag' AS kind, tag_id::VARCHAR AS item, standardised AS basis, allocation
FROM ({TAG_ALLOCATION})
UNION ALL
SELECT 'genre', genre, avg_rating, allocation FROM ({GENRE_ALLOCATION})"""

DELIVERED_TAG_ALLOCATION = f"""
WITH ratings AS ({CLEAN_RATINGS}),
movies AS (SELECT DISTINCT ON (movie_id) * FROM ({CLEAN_MOVIES})),
genome AS ({CLEAN_GENOME})
SELECT * FROM ({TAG_ALLOCATION})"""

REBALANCED_SHARES = f"""
WITH delivered AS ({CLEAN_GENOME}),
merged_ratings AS MATERIALIZED ({MERGED_RATINGS}),
merged_movies AS MATERIALIZED ({MERGED_MOVIES}),
merged_genome AS MATERIALIZED (
    FROM delivered UNION ALL BY NAME FROM genome ANTI JOIN delivered USING (tag_id, movie_id)
),
earlier AS ({TAG_ALLOCATION}),
later AS (
    WITH ratings AS (FROM merged_ratings), movies AS (FROM merged_movies),
         genome AS (FROM merged_genome)
    FROM ({TAG_ALLOCATION})
)
SELECT tag_id, coalesce(later.tag_name, earlier.tag_name) AS tag_name,
       coalesce(earlier.allocation, 0) AS old_allocation,
       coalesce(later.allocation, 0) AS new_allocation,
       new_allocation - old_allocation AS allocation_change,
       CASE WHEN earlier.tag_id IS NULL THEN 'entered' WHEN later.tag_id IS NULL THEN 'left'
            ELSE 'stayed' END AS outcome
FROM earlier FULL JOIN later USING (tag_id)"""
