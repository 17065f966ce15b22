"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from retailcast.llm.pii import detect_and_redact_pii, fit_span_model
from retailcast.llm.queries import personal_data
from retailcast.llm.tables import read_documents
from retailcast.llm.weak_supervision import estimate_accuracies, fit_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

REDACTION_CASES = {
    "Write to ann.lee@mail.example.com today.": "Write to [EMAIL] today.",
    "é\U0001f600 from 192.0.2.44, card 4111 1111 1111 1111": "é\U0001f600 from [IP], card [CARD]",
    "Ring +1 (202) 555-0143 or (202) 555-0188.": "Ring [PHONE] or [NUMBER].",
    "Her SSN is 000-12-3456, born on 12/03/1980": "Her SSN is [NUMBER], born on [NUMBER]",
    "Charge account no. 20481234 soon": "Charge account no. [NUMBER] soon",
    "Send it to GB82 WEST 1234 5698 7654 32 now": "Send it to [IBAN] now",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "We met Mary Johnson and Dr. Ilse Varga there.": "We met [NAME] and Dr. [NAME] there.",
    "He lives at 12 Maple Street, alone.": "He lives at [ADDRESS], alone.",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0, or the General Public License.",
    "From 1990-1995 it sold 12000000 units at 999.1.1.1 each, see order 48213377.",
    "The commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 is in docs/user-guide/chapter-12/index.",
    "She left Saint Louis University for Blue Harbour on 12/03/2020.",
    "Parcel 4111111111111112 is on its way.",
    generate_random_text(0, 300).title(),
]


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def search(spark, texts) -> list:
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "spans", "bits")
    return detect_and_redact_pii(docs, fit_span_model(docs)).collect()


def test_em_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_accuracies(patterns, counts, np.full(4, 0.8))
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_classifier_recovers_weights_from_probabilistic_labels():
    features = np.random.default_rng(0).integers(2, size=(50, 3)).astype(float)
    weights = np.array([2.0, -3.0, 0.5])
    fitted_weights = fit_logistic(
        features, sigmoid(features @ weights), np.full(50, 1e9), np.full(3, 9.0)
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-4)


def test_redacts_pii_without_false_positives(spark):
    results = search(spark, [*REDACTION_CASES, *NON_PII_TEXTS] * 20)
    assert {row.text: row.redacted_text for row in results} == REDACTION_CASES | {
        t: t for t in NON_PII_TEXTS
    }


def test_labeler_is_downweighted_when_others_disagree(spark):
    conflicting_text = "invoice 202-555-0143"
    single_vote_text = "see 202-555-0188"
    assert search(spark, [single_vote_text] * 100)[0].redacted_text == "see [NUMBER]"
    assert (
        search(spark, [single_vote_text, conflicting_text] * 100)[0].redacted_text
        == single_vote_text
    )


def test_high_confidence_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        *"@.. -+()_aé\n10",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "+49 30 ",
        "4111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 50)) for n in range(2000)]
    texts += [text for _, text, _ in EDGE_CASE_ROWS]
    results = search(spark, texts)
    assert [row.text for row in results] == texts
    for row in results:
        spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.is_certain
        ]
        assert spans == find_high_confidence_spans(row.text) and row.bits == "mine"
        assert row.spans or row.redacted_text == row.text


def test_long_texts_are_scanned_without_truncation(spark):
    fragments = [
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "a1",
        "Ab ",
        "+1",
        "a@b" + ".c" * 10,
        "AB12 ",
    ]
    texts = [fragment * 50_000 + "; z@example.org" for fragment in fragments] + [
        "é 10.0.0.1, " * 20_000
    ]
    *sparse_rows, dense_row = search(spark, texts)
    assert all(row.redacted_text.endswith("; [EMAIL]") for row in sparse_rows)
    assert dense_row.redacted_text == "é [IP], " * 20_000


def test_report_counts_and_hashes_high_confidence_spans(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    for row in personal_data(spark, sample_dir).collect():
        spans = find_high_confidence_spans(text := texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in HIGH_CONFIDENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == text.lower().count('token = "')
        assert re.search("[0-9]{2}|[0-9][.@][0-9].[0-9]", text) or not row.spans
