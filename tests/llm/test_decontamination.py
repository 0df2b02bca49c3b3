"""Test benchmark leak detection against brute-force sliding-window fingerprints and similarity."""

import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings, collect_tuples
from trackflow.llm.decontamination import drop_contaminated, find_leaks
from trackflow.session import BROADCAST_BYTES, create_local_dataframe

TEMPLATE = "which of the following statements is true"
BENCHMARK_ITEMS = [
    *[(n, f"{TEMPLATE} {generate_text(n, 8 + 20 * n)}") for n in range(4)],
    (4, "la la la la la la la la di da"),
    (5, "too short"),
    (6, None),
    (None, generate_text(7, 12)),
    *[(8, generate_text(7, 12))] * 2,
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


DOCS = [
    (
        0,
        f"{generate_text(20, 40)} {BENCHMARK_ITEMS[0][1]} {generate_text(21, 9)} {BENCHMARK_ITEMS[0][1]}",
    ),
    (1, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
    (2, f"{replace_words(BENCHMARK_ITEMS[3][1], 40)} {generate_text(22, 30)}"),
    (3, f"{generate_text(23, 30)} {replace_words(BENCHMARK_ITEMS[3][1], 20, 40, 60)}"),
    (4, f"{TEMPLATE} {generate_text(24, 8)} too short"),
    (5, " ".join(BENCHMARK_ITEMS[2][1].split()[3:])),
    (6, "la " * 30 + "di da"),
    (7, "la " * 30),
    (8, f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"),
    *[(None, f"{generate_text(25, 3)} {generate_text(7, 12)}")] * 2,
    (0, generate_text(26, 50)),
]


def benchmark(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_leaks(radius: int) -> list[tuple]:
    unique_items = {tuple(shingles(text)) for _, text in BENCHMARK_ITEMS} - {()}
    doc_freq = Counter(shingle for item in unique_items for shingle in set(item))

    def idf_weight(counts: Counter) -> int:
        inverse_freqs = (
            len(unique_items) / (doc_freq[shingle] or 1)
            for shingle in counts.elements()
        )
        return sum(
            math.ceil(100 * math.log1p(inverse_freq)) for inverse_freq in inverse_freqs
        )

    def fingerprint(counts: Counter) -> np.ndarray:
        votes = np.zeros(64)
        for shingle in counts.keys() & doc_freq.keys():
            digest = reduce(
                lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42
            )
            signs = np.array([2 * (digest >> bit & 1) - 1 for bit in range(64)])
            votes += idf_weight(Counter({shingle: counts[shingle]})) * signs
        return votes > 0

    leaks = []
    for doc_id, doc_shingles in {
        (doc_id, tuple(shingles(text))) for doc_id, text in DOCS
    }:
        for item_id, text in set(BENCHMARK_ITEMS):
            item, size, matches = Counter(shingles(text)), len(shingles(text)), []
            for start in range(max(1, len(doc_shingles) - size + 1) if size else 0):
                window = Counter(doc_shingles[start : start + size])
                similarity = idf_weight(window & item) / idf_weight(window | item)
                if similarity >= 0.8:
                    distance = int((fingerprint(window) != fingerprint(item)).sum())
                    matches += [(start, size + 4, distance, similarity)] * (
                        distance <= radius
                    )
            if matches:
                leaks.append(
                    (doc_id, item_id, *max(matches, key=lambda match: match[-1]))
                )
    return leaks


@pytest.mark.parametrize(
    ("radius", "blocks", "broadcast_bytes"), [(15, 8, 10**6), (3, 4, 0)]
)
def test_leaks_match_brute_force(spark, radius, blocks, broadcast_bytes):
    with settings(spark, {BROADCAST_BYTES.setting: broadcast_bytes}):
        leaks = find_leaks(
            documents(spark, DOCS),
            benchmark(spark, BENCHMARK_ITEMS),
            5,
            0.8,
            radius,
            blocks,
        )
        assert_same_rows(collect_tuples(leaks), brute_force_leaks(radius))


def test_default_radius_has_no_false_negatives():
    assert (
        sorted_rows(brute_force_leaks(15))
        == sorted_rows(brute_force_leaks(64))
        != sorted_rows(brute_force_leaks(3))
    )


def test_drops_only_contaminated_rows(spark):
    edge_cases = edge_case_rows(f"{generate_text(1, 100_000)} {BENCHMARK_ITEMS[1][1]}")
    docs = documents(spark, DOCS + edge_cases)
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [DOCS[3], DOCS[4], DOCS[7], DOCS[-1], *edge_cases[:-1]]
    assert clean_docs.columns == docs.columns
    assert sorted_rows(collect_tuples(clean_docs, "doc_id", "text")) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], BENCHMARK_ITEMS), (DOCS, [])], ids=["documents", "items"]
)
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert find_leaks(documents(spark, docs), benchmark(spark, items)).collect() == []
