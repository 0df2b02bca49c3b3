"""Test PII detection and redaction. All names, addresses and numbers are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import collect_tuples
from trackflow.llm.pii import (
    BASE_KINDS,
    find_pii,
    fit_span_classifier,
    redact_pii,
)
from trackflow.llm.spans import span_report
from trackflow.llm.weak_labels import estimate_reliabilities, fit_logistic

REDACTIONS = {
    "😀 write to a.b@mail.example.com\ufeff!": "😀 write to [EMAIL]\ufeff!",
    "from 203.0.113.9 and 4111 1111 1111 1111.": "from [IP] and [CARD].",
    "+1 (202) 555-0143 or call 202-555-0144": "[PHONE] or call [LOCALPHONE]",
    "4111111111111111@203.0.113.9 overlaps": "[EMAIL] overlaps",
    "my credit card 4111 1111 1111 1112": "my credit card [CARDLIKE]",
    "ssn: 219-09-9999 of Maria Garcia": "ssn: [SSN] of [PERSON]",
    "Dear John Quillby, who lives at 12 Elm Street": "Dear [PERSON], who lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "version 300.1.2.3 of the Apache License came out in 2024 with 15 New Features",
    "order number 1234 5678 9012 3456, part 000-12-3456 and New York",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


def expected_base_report(text: str) -> tuple:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda v, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v, d: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v, d: 12 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    matches = {
        kind: [
            m
            for m in re.finditer(pattern, text)
            if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        for kind, (pattern, is_valid) in rules.items()
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        documents(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS] * 5))
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65])
    true_labels = np.where(rng.random(40_000) < 0.4, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 3)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = estimate_reliabilities(np.zeros(len(counts), int), patterns, counts, 1)
    assert np.allclose(model.reliability[0], accuracies[:, None], atol=0.04)
    weights = fit_logistic(
        np.c_[patterns, np.ones(len(counts))], model.posterior, counts
    )
    assert weights[0] > weights[1] + weights[2] > weights[2] > 0


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "😀",
        "255.",
        "0256",
        "7",
        "1.2.3.4",
        "\n",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices([*fragments, "4111111111111111"], k=50)))
        for n in range(400)
    ]
    rows += edge_case_rows(generate_text(1, 60_000) + " a@b.c_d@e.f")
    detections = find_pii(documents(spark, rows))
    report = detections.select("doc_id", *span_report(F.col("spans"), BASE_KINDS)).drop(
        "spans"
    )
    assert sorted_rows(collect_tuples(report)) == sorted_rows(
        (i, *expected_base_report(text or "")) for i, text in rows
    )


def test_redacts_likely_pii_and_preserves_other_text(spark, classifier):
    texts = [*REDACTIONS, *NON_PII_TEXTS, None, ""]
    docs = documents(spark, enumerate(texts))
    redacted = redact_pii(docs, classifier)
    assert redacted.columns == docs.columns
    expected = [REDACTIONS.get(text, text) for text in texts]
    assert [
        text for _, text in sorted(collect_tuples(redacted, "doc_id", "text"))
    ] == expected


def test_redaction_handles_long_runs_and_many_spans(spark, classifier):
    texts = [
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 10_000,
    ]
    redacted = redact_pii(documents(spark, enumerate(texts)), classifier)
    expected = [*texts[:2], "[EMAIL]", "é [EMAIL] " * 10_000]
    assert [
        text for _, text in sorted(collect_tuples(redacted, "doc_id", "text"))
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).collect() == []
