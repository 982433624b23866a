"""Tests for the Jaccard similarity join against brute-force shingle overlap counts."""

import random
from collections import Counter

import pytest

from reelfolio.llm import jaccard_join
from reelfolio.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from tests.llm.brute_force import (
    find_connected_components,
    shingle_set,
    find_similar_pairs,
)
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    collect_and_check_columns,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, settings


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            "abc", k=rng.randint(1, 2)
        )
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate duplicates, chained edits and texts sharing a passage, many near the threshold."""
    rng = random.Random(seed)
    texts = [None, "", " ", "a b", "A\tB", "b a", "É", "é"]
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, rng.choice([3, 6, 30, 90]))]
        for _ in range(20):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.choice([0, 1, 1, 2]))
            )
        texts += variants
    texts += [
        f"{generate_text(99, 50)} {generate_text(100 + n, n % 14)}" for n in range(40)
    ]
    texts += [" ".join(rng.choices("abcdefg", k=rng.randint(1, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 70), (2, 100)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "_TILE", 5)
    texts = generate_near_duplicates(width)
    shingles = [shingle_set(text, width) for text in texts]
    component_ids = find_connected_components(
        range(len(texts)), find_similar_pairs(shingles, percent)
    )
    with settings(spark, MANY_PARTITIONS_CONF if width == 5 else {}):
        components_df = near_duplicate_classes(
            create_documents_df(spark, enumerate(texts)), width, percent / 100
        )
    assert_rows_equal(
        components_df.drop("text"),
        list(zip(range(len(texts)), map(len, shingles), component_ids)),
    )


def test_join_returns_each_similar_pair_of_distinct_texts_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE", 5)
    texts = generate_near_duplicates(0)
    shingles = list(map(shingle_set, texts))
    pairs = find_similar_pairs(shingles)
    join_result = jaccard_join.jaccard_join(
        create_documents_df(spark, enumerate(texts))
    )
    members = sorted(collect_rows(join_result.members))
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    assert [n_links for _, _, n_links in members] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]
    expected = {
        (
            *sorted([members[a][1], members[b][1]]),
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
        )
        for a, b in pairs
        if texts[a] != texts[b]
    }
    assert_rows_equal(
        [(*sorted(link[:2]), link[2]) for link in collect_rows(join_result.links)],
        list(expected),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h i"), (2, "a b c d e f g h"), (3, "a b c d e f g")]
    components_df = near_duplicate_classes(create_documents_df(spark, rows)).drop(
        "text"
    )
    assert_rows_equal(components_df, [(1, 5, 1), (2, 4, 1), (3, 3, 3)])


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._Corpus.verify
    pair_counts = []

    def count_and_verify(corpus, pairs):
        pair_counts.append(pairs.count())
        return original_verify(corpus, pairs)

    monkeypatch.setattr(jaccard_join._Corpus, "verify", count_and_verify)
    rng = random.Random(0)
    base_text = generate_text(0, 200)
    texts = [
        f"{apply_random_edits(rng, base_text, n % 2)} copy{n}" for n in range(2000)
    ]
    components_df = near_duplicate_classes(create_documents_df(spark, enumerate(texts)))
    assert collect_rows(components_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) <= 3 * len(texts)


def test_edge_cases_preserve_columns_and_keep_one_row_per_component(spark):
    extra_rows = [
        (51, f"{generate_text(1, 400_000)} end"),
        (70, generate_text(2)),
        (60, generate_text(4)),
        (None, "y"),
        (71, ""),
    ]
    combined_df = (
        create_edge_case_documents(spark)
        .select("doc_id", "text")
        .union(create_documents_df(spark, extra_rows))
    )
    docs = add_conflicting_columns(combined_df, "Component_ID")
    rows = collect_and_check_columns(near_duplicate_classes(docs))
    assignments = [(row["doc_id"], row["component_id"]) for row in rows]
    assert {pair for pair in assignments if pair[0] != pair[1]} == {
        (51, 50),
        (None, 70),
    }
    assert len(assignments) == docs.count()
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [*range(7), 50, 60, 60, 70, 71, None]
    assert Counter(
        row["doc_id"] for row in collect_and_check_columns(deduplicated_df)
    ) == Counter(expected_ids)


def test_empty_input_returns_no_components(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_rows(near_duplicate_classes(docs))
        == collect_rows(drop_near_duplicates(docs))
        == []
    )
    assert collect_rows(jaccard_join.jaccard_join(docs).members) == []
