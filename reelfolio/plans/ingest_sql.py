"""DuckDB SQL reference queries for the ingest jobs."""


def _trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _integer(expr: str, quantifier: str = "+") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]{quantifier}'), try_cast({expr} AS BIGINT), NULL)"


def _epoch(expr: str) -> str:
    return _integer(_trimmed(expr), "{1,10}")


def _decimal(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast({_trimmed(expr)} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({_trimmed(expr)}, '{pattern}') AND isfinite({number})"
    )
    return f"if({is_valid}, {number}, NULL)"


def _header(table: str) -> str:
    return f"(SELECT arg_min(line, line_no) FROM {table})"


def _plain_fields(table: str) -> str:
    return f"(SELECT *, string_split(line, ',') AS f FROM {table} WHERE line <> {_header(table)})"


def _quoted_fields(table: str) -> str:
    """Build a subquery that splits on unquoted commas (followed by an even number of quotes)."""
    return f"""(
        SELECT line_no, [text[cuts[i] + 1:cuts[i + 1] - 1] FOR i IN range(1, len(cuts))] AS f
        FROM (
            SELECT line_no, rtrim(line, ',') AS text,
                   [0] || [
                       i FOR i IN range(1, len(rtrim(line, ',')) + 1)
                       IF line[i] = ',' AND len(string_split(line[i:], '"')) % 2 = 1
                   ] || [len(rtrim(line, ',')) + 1] AS cuts
            FROM {table} WHERE line <> {_header(table)}
        )
    )"""


_RATING_FIELDS = f"""
    {_integer("f[1]")} AS user_id, {_integer("f[2]")} AS movie_id,
    {_decimal("f[3]")} AS rating, {_epoch("f[4]")} AS seconds"""

VALID_RATING_LINES = f"""
SELECT line_no, user_id, movie_id, rating, make_timestamp(seconds * 1000000) AS rated_at
FROM (SELECT *, {_RATING_FIELDS} FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines))
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND seconds > 0"""

CLEAN_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at
FROM ({VALID_RATING_LINES}) JOIN rating_lines USING (line_no)
WHERE line <> {_header("rating_lines")}"""

REJECTED_RATING_LINES = f"""
SELECT line_no, line,
       CASE WHEN line = {_header("rating_lines")} THEN 'header'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN seconds IS NULL THEN 'bad_epoch'
            WHEN seconds <= 0 THEN 'epoch_not_positive' END AS reason
FROM (SELECT *, {_RATING_FIELDS} FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines))
WHERE reason IS NOT NULL"""


def _user_tags(fields_query: str, tag_expr: str) -> str:
    return f"""
SELECT * FROM (
    SELECT {tag_expr} AS tag_name, {_integer("f[1]")} AS user_id, {_integer("f[2]")} AS movie_id,
           make_timestamp({_epoch("f[4]")} * 1000000) AS tagged_at
    FROM {fields_query}
) WHERE tag_name <> '' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND tagged_at IS NOT NULL"""


ONE_WORD_USER_TAGS = _user_tags(
    _plain_fields("tag_lines"),
    "if(regexp_full_match(f[3], '[A-Za-z0-9]+'), lower(f[3]), NULL)",
)
NORMALISED_USER_TAGS = _user_tags(
    _quoted_fields("tag_lines"),
    "trim(lower(regexp_replace(f[3], '[^A-Za-z0-9]', ' ', 'g')))",
)


def _movies(title_expr: str) -> str:
    year_regex = r"'\(([0-9]{4})\)'"
    return f"""
SELECT line_no, {_integer(_trimmed("f[1]"))} AS movie_id,
       {_trimmed(f"regexp_replace({title_expr}, {year_regex}, '', 'g')")} AS title,
       coalesce(try_cast(regexp_extract(f[2], {year_regex}, 1) AS INTEGER), 9999) AS release_year,
       if(rtrim(f[3], '|') = '', [], string_split(rtrim(f[3], '|'), '|')) AS genres
FROM {_quoted_fields("movie_lines")}
WHERE len(f) >= 3 AND movie_id IS NOT NULL AND NOT regexp_full_match(f[2], {year_regex})"""


_UNQUOTED_TITLE = """if(f[2] LIKE '"%"', replace(f[2][2:-2], '""', '"'), f[2])"""

CLEAN_MOVIES = f"SELECT * EXCLUDE (line_no) FROM ({_movies('f[2]')})"
UNQUOTED_MOVIES = f"SELECT * EXCLUDE (line_no) FROM ({_movies(_UNQUOTED_TITLE)})"
LATEST_MOVIES = (
    f"{CLEAN_MOVIES} QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)"
)

TAG_DICTIONARY = f"""
SELECT {_integer("f[1]")} AS tag_id, arg_max({_trimmed("f[2]")}, line_no) AS tag_name
FROM (SELECT line_no, string_split(rtrim(line, ','), ',') AS f FROM dictionary_lines)
WHERE line_no > (SELECT min(line_no) FROM dictionary_lines) AND len(f) >= 2 AND tag_id IS NOT NULL
GROUP BY tag_id"""

CLEAN_GENOME = f"""
SELECT tag_id, movie_id, tag_name, relevance
FROM (
    SELECT {_integer("f[1]")} AS movie_id, {_integer("f[2]")} AS tag_id,
           {_decimal("f[3]")} AS relevance
    FROM {_plain_fields("genome_lines")}
) JOIN ({TAG_DICTIONARY}) USING (tag_id)
WHERE movie_id IS NOT NULL AND relevance IS NOT NULL"""

LINE_COUNT_RECONCILIATION = "\nUNION ALL".join(
    f"""
SELECT '{table_name}' AS table_name,
       (SELECT count(*) FROM {source}) AS lines_read,
       (SELECT count(*) FROM {source} WHERE line = {_header(source)}) AS header_lines,
       count(*) AS rows_written,
       (SELECT count(*) FROM {source} WHERE line <> {_header(source)}) - count(*) AS lines_dropped,
       count(DISTINCT movie_id) AS distinct_movies
FROM ({clean_query})"""
    for table_name, source, clean_query in [
        ("ratings", "rating_lines", CLEAN_RATINGS),
        ("user_tags", "tag_lines", ONE_WORD_USER_TAGS),
        ("movies", "movie_lines", CLEAN_MOVIES),
        ("genome", "genome_lines", CLEAN_GENOME),
    ]
)
