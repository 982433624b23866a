"""Tests for line and passage deduplication, which keeps the first occurrence."""

import random
import re

from pyspark.sql import functions as F

from reelfolio.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    index_by_id,
    collect_and_check_columns,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, settings

BOILERPLATE_LINE = "Все права защищены, all rights reserved."


def run_line_dedup(spark, rows, **options):
    """Return cleaned texts by ID, asserting that the reported spans match the removed text."""
    rows_by_id = index_by_id(
        collect_and_check_columns(
            remove_repeated_lines(
                add_conflicting_columns(create_documents_df(spark, rows)), **options
            )
        )
    )
    for row in rows_by_id.values():
        text = row["text"] or ""
        offsets = [
            0,
            *(offset for span in row["removed"] for offset in span.values()),
            len(text),
        ]
        assert offsets == sorted(offsets)
        assert (
            "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
            == row["clean_text"]
        )
        assert row["n_removed_chars"] == len(text) - len(row["clean_text"])
    return {doc_id: row["clean_text"] for doc_id, row in rows_by_id.items()}


def test_matches_sequential_deduplication(spark):
    rng = random.Random(0)
    line_pool = [generate_text(n, rng.randint(1, 8)) for n in range(60)] + [
        "",
        "--",
        BOILERPLATE_LINE,
    ] * 5
    formatters = [
        str,
        str.upper,
        "  {} !".format,
        lambda line: line.replace(" ", " \t"),
        "{}\r".format,
    ]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(0, 6))
        )
        for _ in range(150)
    ]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        masked_text = ""
        for line in re.findall(r"[^\n]*\n?", text):
            words = tuple(re.findall(r"\w+", line.lower()))
            masked_text += "#" if words in seen and len("".join(words)) >= 20 else line
            seen.add(words)
        expected[doc_id] = re.sub(r"#(\s*#)*", "", masked_text)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            run_line_dedup(
                spark, list(enumerate(texts))[::-1], min_passage_letters=None
            )
            == expected
        )


def test_keeps_first_occurrence_by_rank_then_id_then_position(spark):
    rows = [
        (None, BOILERPLATE_LINE),
        (2, f"{BOILERPLATE_LINE}\nown\n{BOILERPLATE_LINE}"),
        (3, f"top\n{BOILERPLATE_LINE}\nend"),
    ]
    assert run_line_dedup(spark, rows) == {
        None: "",
        2: f"{BOILERPLATE_LINE}\nown\n",
        3: "top\nend",
    }
    assert run_line_dedup(spark, rows, rank=-F.col("doc_id")) == {
        None: "",
        2: "own\n",
        3: rows[2][1],
    }


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE} more\n\nfirst"),
        (2, f"second\n \n{BOILERPLATE_LINE}\nmore\n\n{BOILERPLATE_LINE}\nother"),
    ]
    clean_texts = run_line_dedup(
        spark, rows, unit="paragraph", min_passage_letters=None
    )
    assert clean_texts == {1: rows[0][1], 2: f"second\n \n{BOILERPLATE_LINE}\nother"}


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    clauses = [f"{generate_text(n, 5)}{'.,'[n % 2]}" for n in range(11)]
    passage = " ".join(clauses)
    phrase = " ".join(clauses[2:4])
    rows = [
        (1, f"one {passage} host"),
        (2, f"another {passage} one"),
        (3, f"third {phrase} end"),
    ]
    assert run_line_dedup(spark, rows) == dict(rows) | {2: f"another {clauses[0]} one"}


def test_removes_duplicate_passages_without_punctuation(spark):
    rows = [
        (
            n,
            f"{generate_text(n + 100, 9)} {generate_text(n % 30, 51)} {generate_text(n + 200, 9)}",
        )
        for n in range(60)
    ]
    clean_texts = run_line_dedup(spark, rows)
    assert all(clean_texts[n] == text for n, text in rows[:30])
    assert all(len(clean_texts[n].split()) <= 69 - 20 for n in range(30, 60))


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(
        spark, "Removed", "kept", long_text=f"{BOILERPLATE_LINE}\n" * 100_000
    )
    rows = index_by_id(collect_and_check_columns(remove_repeated_lines(docs)))
    assert rows.pop(50)["clean_text"] == f"{BOILERPLATE_LINE}\n"
    assert all(row["clean_text"] == (row["text"] or "") for row in rows.values())
    assert collect_rows(remove_repeated_lines(docs.limit(0))) == []
