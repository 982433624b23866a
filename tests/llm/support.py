"""Small test corpora of synthetic text generated from syllables."""

import os
import random

from pyspark.sql import functions as F

from tests.support import create_df

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "123 ?!",
    "É ß İ 中文 \U0001f3ac \u00a0\u2003 e\u0301",
]

# Names that operators use for their temporary columns.
CONFLICTING_COLUMNS = [
    *"result digest document found chosen place row lot _salt key size group count".split(),
    *[
        "Label_",
        "a.b",
        "input_0",
        "content",
        "end",
        "metadata",
        "copies",
        "node",
        "first",
    ],
]

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed, num_words=60, syllables="ka lo mi ren tas vo ne shi pu dar el gu"
):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, list(rows), "doc_id long, text string")


def add_conflicting_columns(df, *extra_columns):
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_and_check_columns(df):
    """Collect rows as dicts, asserting unique column names and unchanged `CONFLICTING_COLUMNS`."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def create_edge_case_documents(spark, *extra_columns, long_text=None):
    """Build edge-case, very long, duplicate and null-id documents, with conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text or generate_text(1, 400_000)),
        (None, generate_text(2)),
    ]
    return add_conflicting_columns(
        create_documents_df(spark, rows + [(60, generate_text(3))] * 2), *extra_columns
    )


def index_by_id(rows):
    """Index rows by `doc_id`, asserting that rows with the same id are identical."""
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert all(rows_by_id[row["doc_id"]] == row for row in rows)
    return rows_by_id
