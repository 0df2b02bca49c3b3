"""Test secret scanning. All credentials are fake, randomly generated test values."""

import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import records, collect_tuples
from trackflow.llm.automata import infer_automaton
from trackflow.llm.secret_scan import BASE_PATTERNS, scan_secrets
from trackflow.llm.spans import span_report
from trackflow.session import create_local_dataframe


def made_up(
    seed: int, prefix: str = "zk_live_", alphabet: str = string.ascii_uppercase
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=24))


def expected_base_report(text: str) -> tuple:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m for m in re.finditer(assign_regex, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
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


def test_state_merging_preserves_prefix_and_collapses_random_suffix():
    automaton = infer_automaton(made_up(n).encode() for n in range(300))
    assert len("zk_live_") < len(automaton.next_state) <= len("zk_live_") + 4
    assert np.allclose(np.exp(automaton.log_probability).sum(axis=1), 1)

    def score_samples(**kwargs) -> np.ndarray:
        return automaton.log_likelihood(
            [made_up(n, **kwargs).encode() for n in range(300, 400)]
        )

    negative_scores = [
        score_samples(prefix="kz_evil_"),
        score_samples(alphabet=string.ascii_lowercase),
    ]
    assert score_samples().min() > np.max(negative_scores) + 20


def test_base_spans_match_reference_regexes(spark):
    fragments = ["Token", "api_key", "ſecret", "=", " : ", '"', "abcde", "f", "😀", " "]
    fragments += ["AKIA", "Q" * 15]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices([*fragments, "0" * 23], k=40))) for n in range(300)]
    rows += edge_case_rows("😀" * 300_000 + " PASSWD='hunter22' " + "a" * 20_000)
    detections = scan_secrets(documents(spark, rows))
    report = detections.select(
        "doc_id", *span_report(F.col("spans"), BASE_PATTERNS)
    ).drop("spans")
    assert sorted_rows(collect_tuples(report)) == sorted_rows(
        (i, *expected_base_report(text or "")) for i, text in rows
    )


def test_format_learned_from_assignments_detects_standalone_secret(spark):
    rows = [(n, f"{generate_text(n, 9)} token={made_up(n)}") for n in range(80)]
    benign_text = "internationalisation 4000123412341234 some/long/path/to/a/file THE_QUICK_BROWN_FOX"
    rows += [(100, f"é {made_up(100)}."), (101, benign_text)]
    spans_by_doc = dict(collect_tuples(scan_secrets(documents(spark, rows))))
    assert [tuple(span.values())[:4] for span in spans_by_doc[100]] == [
        ("inferred", 2, 34, "assign")
    ]
    assert spans_by_doc[101] == [] and [span["kind"] for span in spans_by_doc[0]] == [
        "assign"
    ]


def test_labeled_credentials_determine_format_name(spark):
    labeled_rows = [("live", made_up(n)) for n in range(50)] + [
        (None, "x"),
        ("live", None),
    ]
    labeled_rows += [("pin", made_up(n, "pin-", "qxz")) for n in range(50)]
    docs = documents(spark, [(1, f"{made_up(99, 'pin-', 'qxz')} and {made_up(99)}")])
    credentials = create_local_dataframe(
        spark, labeled_rows, "format string, value string"
    )
    (row,) = records(scan_secrets(docs, credentials))
    assert [span["format"] for span in row["spans"]] == ["pin", "live"]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
