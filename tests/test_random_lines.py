"""Fuzz tests comparing ingest jobs with reference SQL on randomly corrupted synthetic lines."""

import random

import pytest

from reelfolio.plans import ingest, ingest_sql
from tests.support import assert_matches_sql, connect_duckdb, number_lines, write_store
from tests.test_against_sql import REFERENCE_QUERIES

VALID_LINES = {
    "rating_lines": ["12,34,4.5,1500000000", "9223372036854775807,-3,.5e1,7"],
    "tag_lines": ["12,34,Funny,1500000000", '1,2,"slow, long",0'],
    "movie_lines": [
        "12,Lamp (1995),Comedy|Drama",
        '3,"Road, ""The"" (1994)",War',
        "4,(1999),War",
    ],
    "genome_lines": ["12,1,0.75", "3,12,7.5E-1"],
    "dictionary_lines": ["1,space", "12,red, green"],
}
CORRUPTION_TOKENS = [
    *',,,""||  \t\x00\x7f\x85\xa0+-.eE09()dé\U0001f3ac',
    "(2001)",
    "",
    "",
    "",
]


def corrupt_line(rng, line):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(CORRUPTION_TOKENS)
            + line[position + rng.choice([0, 0, 1, 4]) :]
        )
    return line


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    rng = random.Random(0)
    tables = {
        name: number_lines(*(corrupt_line(rng, rng.choice(lines)) for _ in range(5000)))
        for name, lines in VALID_LINES.items()
    }
    return write_store(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.mark.parametrize(
    "job",
    [job for job in REFERENCE_QUERIES if job.__module__ == ingest.__name__],
    ids=lambda job: job.__name__,
)
def test_ingest_job_matches_sql_on_corrupted_lines(spark, delivery, job):
    assert_matches_sql(job(spark, delivery), REFERENCE_QUERIES[job], delivery)


def test_quarantine_contains_exactly_the_rejected_lines(spark, delivery):
    rejected = ingest.quarantine_delivery(spark, delivery).toArrow()
    reconciliation_query = f"""
        SELECT lines_read, rows_written FROM ({ingest_sql.LINE_COUNT_RECONCILIATION}) ORDER BY table_name"""
    with connect_duckdb(delivery) as connection:
        counts_before = connection.sql(reconciliation_query).fetchall()
        connection.register("rejected", rejected)
        for source in set(rejected["source"].to_pylist()):
            connection.sql(f"""
                CREATE OR REPLACE VIEW {source} AS
                FROM '{delivery}/{source}.parquet'
                ANTI JOIN (FROM rejected WHERE source = '{source}') USING (line_no)
                UNION ALL SELECT 0, 'a new header'""")
        counts_after = connection.sql(reconciliation_query).fetchall()
    assert len(rejected) == sum(
        lines_read - rows_written for lines_read, rows_written in counts_before
    )
    assert counts_after == [
        (rows_written + 1, rows_written) for _, rows_written in counts_before
    ]
    assert "unknown_tag" in rejected["reason"].to_pylist()
