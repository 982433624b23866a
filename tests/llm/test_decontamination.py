"""Tests for benchmark contamination detection against a brute-force word n-gram lookup."""

import random

import pytest

from reelfolio.llm.decontamination import find_contamination
from tests.llm.brute_force import compute_contamination
from tests.llm.support import (
    index_by_id,
    collect_and_check_columns,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("automaton_bytes", [1 << 19, 150])
def test_hits_match_brute_force_ngram_lookup(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_noisy_text(num_words):
        words = rng.choices(["a", "A", "ab", "b", "é", "É", "7", "\u00a0"], k=num_words)
        return "".join(
            word + rng.choice([" ", "_", "\n", "?! ", "\x00", ""]) for word in words
        )

    items = [
        (n % 15 or None, generate_noisy_text(rng.randint(4, 9))) for n in range(20)
    ] + [(1, None), (2, "?")]
    texts = [generate_noisy_text(rng.randint(0, 80)) for _ in range(300)]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, items, ITEMS_SCHEMA),
        ["text"],
        4,
        automaton_bytes,
    )
    expected = list(compute_contamination(texts, items, 4))
    assert 30 < sum(n_hit > 0 for _, n_hit, _ in expected) < 290
    assert (
        collect_rows(result_df.orderBy("doc_id").select("n_words", "n_hit", "item_ids"))
        == expected
    )


def test_question_and_answer_hit_offsets_refer_to_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark = create_df(spark, [("q1", "Où est Zorbia?", "North of Quell")], schema)
    text = "\U0001f3ac -- Où  EST\nzorbia!! Then: north-of-QUELL. North of Quellton."
    docs = create_documents_df(spark, [(1, text)])
    (row,) = find_contamination(docs, benchmark, ["question", "answer"]).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "Où  EST\nzorbia",
        "north-of-QUELL",
    ]
    assert (row.item_ids, row.n_words, row.n_hit, row.contaminated) == (
        ["q1"],
        11,
        6,
        True,
    )


def test_handles_edge_cases_and_empty_input(spark):
    benchmark = create_df(
        spark, [(9, generate_text(9, 30)), (10, generate_text(9, 12))], ITEMS_SCHEMA
    )
    docs = create_edge_case_documents(
        spark,
        "Hits",
        "n_hit",
        long_text=f"{generate_text(1, 400_000)} {generate_text(9, 11)}",
    )
    rows = index_by_id(collect_and_check_columns(find_contamination(docs, benchmark)))
    long_doc = rows.pop(50)
    assert (long_doc["n_words"], long_doc["n_hit"], long_doc["item_ids"]) == (
        400_011,
        11,
        ["10", "9"],
    )
    assert rows[0]["n_words"] == 0 and not any(
        row["contaminated"] for row in rows.values()
    )
    assert find_contamination(docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert collect_rows(find_contamination(docs.limit(0), benchmark)) == []
