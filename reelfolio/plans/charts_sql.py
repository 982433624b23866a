"""DuckDB reference queries for the chart jobs."""

from reelfolio.plans.shared_sql import PLAIN_STATS, TAG_SCORES, UTC_RATINGS


def _bins_cte(edges: str) -> str:
    return f"""
bins AS (
    SELECT bin::INTEGER AS bin, edges[bin] AS lo, edges[bin + 1] AS hi
    FROM (SELECT edges, unnest(range(1, len(edges))) AS bin FROM (SELECT {edges} AS edges))
)"""


_COUNT_BINS = _bins_cte("[0, 10, 100, 1000, 5000, 10000, 50000]::BIGINT[]")
_RATING_BINS = _bins_cte("[0, 1, 2, 3, 4, 5]::DOUBLE[]")
_WEIGHT_BINS = _bins_cte("[0, 2, 4, 6, 8, 10, 15]::DOUBLE[]")

RATINGS_PER_SCORE_BIN = f"""
WITH {_RATING_BINS}
SELECT bin, lo, hi, count(rating) AS rating_count
FROM bins LEFT JOIN ratings ON rating > lo AND rating <= hi GROUP BY bin, lo, hi"""

MEAN_PER_COUNT_BIN = f"""
WITH {PLAIN_STATS}, {_COUNT_BINS}
SELECT bin, lo, hi, count(movie_id) AS movie_count, avg(avg_rating) AS mean_of_means
FROM bins LEFT JOIN rated ON rating_count > lo AND rating_count <= hi GROUP BY bin, lo, hi"""

MOVIES_PER_COUNT_BIN = f"SELECT bin, lo, hi, movie_count FROM ({MEAN_PER_COUNT_BIN})"

MOVIES_PER_MEAN_BIN = f"""
WITH {PLAIN_STATS}, {_RATING_BINS}
SELECT bin, lo, hi, count(movie_id) AS movie_count
FROM bins LEFT JOIN rated ON avg_rating > lo AND avg_rating <= hi GROUP BY bin, lo, hi"""

ESTABLISHED_MOVIES_PER_MEAN_BIN = f"""
WITH {PLAIN_STATS}, {_RATING_BINS}
SELECT bin, lo, hi, count(*) FILTER (rating_count > 10) AS movie_count
FROM bins LEFT JOIN rated ON avg_rating > lo AND avg_rating <= hi GROUP BY bin, lo, hi"""

TAG_ROWS_PER_WEIGHT_BIN = f"""
WITH {TAG_SCORES}, {_WEIGHT_BINS}
SELECT bin, lo, hi, count(movie_id) AS row_count
FROM bins LEFT JOIN tag_rows ON weight > lo AND weight <= hi GROUP BY bin, lo, hi"""

MOVIES_WITH_COUNT_BIN = f"""
WITH {PLAIN_STATS}, {_COUNT_BINS}
SELECT movie_id, avg_rating, rating_count, bin, lo, hi
FROM rated JOIN bins ON rating_count > lo AND rating_count <= hi"""

# Double the counts so the +/-0.5 padding around a constant series can use integer arithmetic.
EQUAL_WIDTH_HISTOGRAMS = f"""
WITH {PLAIN_STATS},
points AS (
    SELECT 'coarse' AS series, 5 AS bins, 2 * rating_count AS x FROM rated
    UNION ALL SELECT 'rare', 20, 2 * rating_count FROM rated WHERE rating_count < 50
    UNION ALL SELECT 'fine', 10000, 2 * rating_count FROM rated
),
spans AS (
    SELECT series, bins, count(*) AS total, min(x) - (min(x) = max(x))::INTEGER AS a,
           max(x) + (min(x) = max(x))::INTEGER AS b
    FROM points GROUP BY series, bins
),
filled AS (
    SELECT series, least((x - a) * bins // (b - a) + 1, bins) AS bin, count(*) AS n
    FROM points JOIN spans USING (series, bins) GROUP BY ALL
)
SELECT series, bin::INTEGER AS bin, (a + (bin - 1) * (b - a) / bins) / 2 AS lo,
       (a + bin * (b - a) / bins) / 2 AS hi, coalesce(n, 0) AS movie_count,
       coalesce(n, 0) / (total * (b - a) / bins / 2) AS density
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM spans)
LEFT JOIN filled USING (series, bin)"""

KERNEL_DENSITIES = f"""
WITH {PLAIN_STATS},
points AS (
    SELECT 'mean' AS series, avg_rating AS v FROM rated
    UNION ALL SELECT 'log_count', ln(rating_count) FROM rated
    UNION ALL SELECT 'few', (rating_count < 20)::DOUBLE FROM rated
),
shapes AS (
    SELECT series, stddev_samp(v) * pow(count(*), -0.2) AS h,
           min(v) - 3 * h AS a, max(v) + 3 * h AS b
    FROM points GROUP BY series HAVING min(v) < max(v)
),
grid AS (
    SELECT series, h, grid_no, a + (grid_no - 1) * (b - a) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101))::INTEGER AS grid_no FROM shapes)
)
SELECT series, grid_no, x, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN points USING (series) GROUP BY series, grid_no, x, h"""

RATING_COUNT_BOX = f"""
WITH {PLAIN_STATS},
boxed AS (
    SELECT rating_count AS n, quantile_cont(rating_count::DOUBLE, [0.25, 0.5, 0.75]) OVER () AS q,
           n BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM rated
)
SELECT count(*) AS movie_count, min(q[1]) AS q1, min(q[2]) AS q2, min(q[3]) AS q3,
       min(n) FILTER (inside) AS whisker_lo, max(n) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS outlier_count
FROM boxed"""

_DATED = f"""{UTC_RATINGS},
dated AS (SELECT * FROM utc_ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL)"""

_SUMMARY = """count(rating) AS rating_count, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating"""

RATINGS_BY_MONTH = f"""
WITH {_DATED}
SELECT date_trunc('month', rated_at)::DATE AS month_start, {_SUMMARY} FROM dated GROUP BY 1"""

RATINGS_BY_PERIOD = f"""
WITH {_DATED},
span AS (
    SELECT date_trunc('month', min(rated_at)) AS origin,
           date_diff('month', min(rated_at), max(rated_at)) + 1 AS months,
           ceil(months / 8)::INTEGER AS length
    FROM dated
),
periods AS (
    SELECT step // length + 1 AS bin, (origin + to_months(step))::DATE AS period_start,
           (origin + to_months(step + length))::DATE AS period_end
    FROM (SELECT *, unnest(range(0, months, length))::INTEGER AS step FROM span)
)
SELECT bin, period_start, period_end, {_SUMMARY}
FROM periods LEFT JOIN dated ON rated_at >= period_start AND rated_at < period_end GROUP BY ALL"""

FIRST_RATINGS = f"""
WITH {_DATED}
SELECT row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS place,
       user_id, movie_id, rating, epoch_ms(rated_at) AS epoch_ms
FROM dated QUALIFY place <= 100"""
