"""Tests for the quality, toxicity and language models: formulas, held-out accuracy, edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelfolio.llm import language, quality, toxicity
from reelfolio.llm.training import labelled_sample
from tests.llm.support import (
    index_by_id,
    collect_and_check_columns,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = create_documents_df(
        spark, [(None, "a"), *((n % 10, f"text {n}") for n in range(300))]
    )
    labels = create_df(
        spark,
        [(0, 0), (0, 1), (1, None), (2, -1), (None, 1), (3, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    sample_df = labelled_sample(docs, labels, "label", 100)
    assert sorted(collect_rows(sample_df.select("doc_id", "label"))) == [(0, 1), (3, 0)]
    all_labels = docs.withColumn("label", F.lit(1))
    assert labelled_sample(docs, all_labels, "label", 4).count() == 4


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=quality.NUM_FEATURES)
    factors = rng.normal(size=(quality.NUM_FEATURES, 3))
    features = quality.extract_features(
        pa.array([generate_text(0), "", "A a A!"]), pa.array([[1], [2], [3]])
    )
    logits, _ = quality.FactorisationMachine(0.5, weights, factors).forward(features)
    for logit, start, end in zip(logits, features.offsets, features.offsets[1:]):
        entries = list(
            zip(features.columns[start:end], features.values[start:end].astype(float))
        )
        pairwise_sum = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            0.5 + sum(weights[i] * x for i, x in entries) + pairwise_sum
        )


def test_factors_learn_word_metadata_interaction_that_linear_model_cannot(spark):
    rows = [
        (
            n,
            f"{('up', 'down')[n % 2]} {generate_text(n, 3)}",
            ("web", None)[n // 2 % 2],
            n % 4 in (0, 3),
        )
        for n in range(600)
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, origin string, quality boolean"
    )

    def compute_held_out_accuracy(rank):
        labels = docs.where("doc_id < 400")
        model = quality.fit_quality_model(docs, labels, metadata=["origin"], rank=rank)
        scored_df = quality.score_quality(docs.where("doc_id >= 400"), model)
        return scored_df.where("predicted = int(quality)").count() / 200

    assert compute_held_out_accuracy(8) > 0.95
    assert compute_held_out_accuracy(0) < 0.7


def test_quality_model_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark, "Score", "quality")
    labels = create_df(
        spark, [(0, 0), (1, 0), (60, 1), (60, 1)], "doc_id long, quality int"
    )
    model = quality.fit_quality_model(docs, labels)
    rows = index_by_id(collect_and_check_columns(quality.score_quality(docs, model)))
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert rows[0]["score"] == rows[1]["score"] < 0.5 < rows[60]["score"]
    untrained_model = quality.fit_quality_model(docs.limit(0), labels.limit(0))
    default_scores_df = quality.score_quality(docs, untrained_model).select(
        "score", "predicted"
    )
    assert set(collect_rows(default_scores_df)) == {(0.5, 1)}
    assert collect_rows(quality.score_quality(docs.limit(0), model)) == []


# Synthetic insults, each mapped to the amount it adds to a text's severity.
INSULTS = {"blorf": 1, "zindle": 1, "quaggit": 2, "wrexnor": 3}


@pytest.fixture(scope="module")
def graded(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        insults = rng.sample(sorted(INSULTS), rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 2]))
        severity = min(sum(INSULTS[word] for word in insults), 3)
        rows.append((doc_id, " ".join([generate_text(doc_id, 20), *insults]), severity))
    return create_df(spark, rows, "doc_id long, text string, severity int")


def test_ordinal_model_learns_increasing_thresholds_and_predicts_held_out_grades(
    graded,
):
    model = toxicity.fit_severity_model(
        graded, graded.where("doc_id < 900"), "severity"
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 1).all()
    held_out = toxicity.grade_toxicity(graded.where("doc_id >= 900"), model).toPandas()
    assert (held_out.grade == held_out.severity).mean() > 0.98
    assert (held_out.toxic == (held_out.severity > 0)).all()
    assert (held_out.expected_severity - held_out.severity).abs().mean() < 0.05


def test_binary_label_model_grades_severity_and_detects_insult_in_long_text(
    spark, graded
):
    labels = graded.withColumn("toxic", F.col("severity") > 0)
    model = toxicity.fit_severity_model(
        add_conflicting_columns(graded), labels, levels=2
    )
    docs = create_edge_case_documents(
        spark, "TOXIC", long_text=f"{generate_text(1, 400_000)} (BLORFS!)"
    )
    rows = index_by_id(collect_and_check_columns(toxicity.grade_toxicity(docs, model)))
    assert [doc_id for doc_id, row in rows.items() if row["toxic"]] == [50]
    assert rows[0]["expected_severity"] == min(
        row["expected_severity"] for row in rows.values()
    )
    increasing_severity_df = create_documents_df(
        spark, enumerate(["fine", "blorf", "blorf, zindle and wrexnor"])
    )
    assert collect_rows(
        toxicity.grade_toxicity(increasing_severity_df, model).select("grade")
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("condition", ["severity = 0", "false"])
def test_flags_no_documents_when_trained_without_toxic_labels(graded, condition):
    model = toxicity.fit_severity_model(
        graded, graded.where(condition), "severity", levels=2
    )
    assert toxicity.grade_toxicity(graded, model).where("toxic").isEmpty()
    assert collect_rows(toxicity.grade_toxicity(graded.limit(0), model)) == []


@pytest.fixture(scope="module")
def multilingual(spark):
    """Documents in ten synthetic languages sharing an alphabet, with ~5% wrong or null labels."""
    rng, rows = random.Random(0), []
    syllables = [consonant + vowel for consonant in "bdklmnрсτ" for vowel in "aeiöу"]
    languages = [" ".join(rng.sample(syllables, 12)) for _ in range(10)]
    for doc_id in range(1100):
        true_lang = doc_id % 11 % 10
        label = rng.choice([None, "l3"]) if rng.random() < 0.05 else f"l{true_lang}"
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 30, languages[true_lang]),
                label,
                f"l{true_lang}",
            )
        )
    return create_df(spark, rows, "doc_id long, text string, lang string, truth string")


@pytest.mark.parametrize("slot_bits", [20, 11])
def test_identifies_held_out_languages_even_at_high_filter_load(
    multilingual, slot_bits
):
    model = language.fit_language_filters(
        multilingual.where("doc_id < 880"), slot_bits=slot_bits
    )
    (filters,) = model.banks()
    assert filters.planes.shape == (2, 1 << slot_bits)
    held_out = language.identify_language(
        multilingual.where("doc_id >= 880"), model
    ).toPandas()
    assert (held_out.lang_pred == held_out.truth).mean() > 0.98
    unseen_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    assert (filters.lookup(unseen_hashes, 0) & 1).mean() == pytest.approx(
        filters.chance[0], abs=0.02
    )
    _, coverage = filters.coverage(
        pa.array([generate_text(0, 500, "qw xz jj fh gq vx wj zf hh")])
    )
    assert coverage.max() < 0.5


def test_identifies_many_languages_identically_in_single_and_multiple_passes(spark):
    """Each synthetic language has two unique characters and the same amount of training text."""
    rows = [(n, f"{chr(0x4E00 + n)}{chr(0x6E00 + n)}", f"l{n:03d}") for n in range(600)]
    schema = "doc_id long, text string, lang string"
    model = language.fit_language_filters(create_df(spark, rows, schema), slot_bits=14)
    ambiguous_text = f"{rows[599][1]} {rows[7][1]}"
    rows += [
        (600, ambiguous_text, "l007"),
        (601, "unknown", "l000"),
        (602, None, "und"),
    ]
    docs = add_conflicting_columns(create_df(spark, rows, schema), "Score")
    single_pass, multi_pass = (
        index_by_id(
            collect_and_check_columns(language.identify_language(docs, model, planes))
        )
        for planes in (75, 30)
    )
    assert single_pass == multi_pass and len(single_pass) == len(rows)
    assert all(row["lang_pred"] == row["lang"] for row in multi_pass.values())


def test_language_identification_handles_edge_cases_and_empty_input(
    spark, multilingual
):
    model = language.fit_language_filters(multilingual)
    docs = create_edge_case_documents(spark, "score")
    rows = index_by_id(
        collect_and_check_columns(language.identify_language(docs, model))
    )
    assert {doc_id for doc_id, row in rows.items() if row["lang_pred"] == "und"} == {
        0,
        1,
        2,
        4,
        5,
    }
    assert (rows[3]["lang_pred"], rows[3]["score"]) == ("l0", 0)
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert collect_rows(language.identify_language(docs.limit(0), model)) == []
    labelled_df = docs.withColumn("lang", F.lit("xx"))
    assert [
        bank.languages for bank in language.fit_language_filters(labelled_df).banks()
    ] == [("xx",)]
    for train_df in (labelled_df.limit(0), labelled_df.where("doc_id < 3")):
        predictions_df = language.identify_language(
            docs, language.fit_language_filters(train_df)
        )
        assert set(collect_rows(predictions_df.select("lang_pred", "score"))) == {
            ("und", 0)
        }
