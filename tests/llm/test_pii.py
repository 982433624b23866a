"""Personal data. Every name, address, number and secret here is made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfolio.llm import pii
from reelfolio.llm.pii_candidates import find_candidates
from reelfolio.llm.pii_labelers import LABELERS
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.support import (
    index_by_id,
    collect_and_check_columns,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_rows

REDACTION_CASES = {
    "é mail a.b+c@mail.example.com.": "é mail [EMAIL].",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "4111 1111 1111 1111 or +1 (555) 555-0100": "[CARD] or [PHONE]",
    "version 1.2.3.4": "version [IP]",
    "write to 10.0.0.1@example.com": "write to [EMAIL]",
    "Dear Maria Garcia, call (555) 555-0123.": "Dear [NAME], call [LOCAL_PHONE].",
    "Mr. Zorb Quell lives at 12 Quell Tree Road": "Mr. [NAME] lives at [ADDRESS]",
    "SSN 123-45-6789, amex 378282246310005": "SSN [NATIONAL_ID], amex [ACCOUNT]",
    "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
    'token = "f3a9c2d41b7e"': 'token = "[SECRET]"',
    "for zorb [at] example [dot] org": "for [SPELLED_EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The Great Plains lie west of Thomas Jones University.",
    "order no. 555-201-7788 on 2018-09-26 07:59",
    "password=changeme and 4111 1111 1111 1112",
    "Anna Anna Anna",
]


def redact_texts(spark, texts, model=None):
    docs = create_documents_df(spark, enumerate(texts))
    spans_df = pii.find_personal_data(docs, model or pii.fit_span_model(docs))
    return dict(
        collect_rows(pii.redact_spans(spans_df).select("text", "redacted_text"))
    )


def test_base_spans_match_reference_patterns():
    rng, pii_types = random.Random(0), set()
    fragments = [
        *"a@.+- (é_",
        *"1 25 256 007 1. 2.3 4111111111111111 @b.c 5550100".split(),
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        expected = find_base_pii_spans(text)
        assert [span[:3] for span in find_candidates(text) if span[3]] == expected
        pii_types.update(pii_type for pii_type, _, _ in expected)
    assert len(pii_types) == 4


def test_redacts_pii_and_preserves_other_text(spark):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    assert redact_texts(spark, expected) == expected
    assert (
        redact_texts(
            spark, expected, pii.fit_span_model(create_documents_df(spark, []))
        )
        == expected
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_conflicting_labeler_gets_chance_accuracy(spark):
    docs = create_documents_df(
        spark, [(n, f"call (555) 555-{n:04}") for n in range(300)]
    )
    model = pii.fit_span_model(docs, [*LABELERS, lambda span: F.lit(False)])
    assert model.accuracies[-1] == 0.5 and model.accuracies.max() > 0.95


def test_classifier_detects_spans_when_all_labelers_abstain(spark):
    keywords = ["Telefon", "Tel.", "fax", "call", "mobile", "phone"]
    keyword_texts = [
        f"{keywords[n % 6]} 030/{1234567 + n} {generate_text(n, 1)}" for n in range(600)
    ]
    phone_text = "unter 030/7654321"
    non_phone_text = "unter 12.345.678.901"
    assert redact_texts(spark, [phone_text])[phone_text] == phone_text
    redacted = redact_texts(spark, [*keyword_texts, phone_text, non_phone_text])
    assert (redacted[phone_text], redacted[non_phone_text]) == (
        "unter [LOCAL_PHONE]",
        non_phone_text,
    )


def test_redacts_all_spans_in_long_text(spark):
    assert list(redact_texts(spark, ["é a@b.cd " * 20_000]).values()) == [
        "é [EMAIL] " * 20_000
    ]


def test_handles_edge_cases_and_empty_input(spark):
    pathological_texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "1." * 2 + "9" * 9000 + ".1",
        "Ab" * 9999,
    ]
    pathological_texts += [
        "token=" + "a" * 100_000,
        "A" + "b" * 100_000 + " C" + "d" * 100_000,
        "(at)",
    ]
    docs = create_edge_case_documents(
        spark, "Spans", long_text="; ".join([*pathological_texts, "x@y.z"])
    )
    spans_df = pii.find_personal_data(docs, pii.fit_span_model(docs))
    rows = index_by_id(collect_and_check_columns(pii.redact_spans(spans_df)))
    assert rows.pop(50)["redacted_text"].endswith("(at); [EMAIL]")
    assert all(row["spans"] == [] for row in rows.values())
    assert all(row["redacted_text"] == (row["text"] or "") for row in rows.values())
    assert redact_texts(spark, []) == {}
