"""DuckDB reference queries for the corpus jobs expressible in SQL, using default parameters."""

# Must follow a `links` CTE of `(a, b)` edges in both directions, with a self-loop for every id.
_COMPONENTS_CTE = """
reached(id, source) AS (
    SELECT a, a FROM links
    UNION SELECT b, source FROM reached JOIN links ON id = a WHERE source < b
),
components AS (SELECT id, min(source) AS component_id FROM reached GROUP BY id)"""


def _words_sql(table: str, key_col: str, pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words = f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}')"
    return f"SELECT {key_col}, {words} AS w FROM {table}"


def _shingles_sql(width: int) -> str:
    """Build SQL for the `width`-word shingles of the list `w`; a shorter list is one shingle."""
    starts = f"range(1, greatest(len(w) - {width} + 2, 2))"
    return f"unnest([array_to_string(w[i:i + {width} - 1], ' ') FOR i IN {starts}])"


_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE words AS ({_words_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN)}),
shingles AS (
    SELECT DISTINCT doc_id, {_shingles_sql(5)} AS s
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s)
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
    UNION ALL SELECT doc_id, doc_id FROM documents
), {_COMPONENTS_CTE}
SELECT doc_id, n AS n_shingles, component_id FROM sizes JOIN components ON id = doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_words_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN)}),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS n, {_shingles_sql(10)} AS s
    FROM ({_words_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN)}) WHERE len(w) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first_word,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS s
    FROM words, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT *, first_word + unnest(range(n)) AS place FROM runs JOIN windows USING (s))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98
    UNION ALL SELECT vec_id, vec_id FROM embeddings
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(*) - 1 AS n_links, component_id, id = component_id AS kept
FROM components JOIN links ON id = a GROUP BY id, component_id"""
