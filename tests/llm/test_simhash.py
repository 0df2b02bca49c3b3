"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import collect_tuples
from trackflow.llm import simhash
from trackflow.session import create_local_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def brute_force_groups(fingerprints, radius: int) -> set[frozenset]:
    pairs = product(fingerprints, repeat=2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def skewed_fingerprints() -> list[int]:
    """Generate random walks of 1-5 bit flips per step, plus a cluster sharing its top 50 bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints | {rng.getrandbits(14) for _ in range(150)})


@pytest.mark.parametrize(("radius", "parts"), [(3, 4), (3, 3), (4, 2)])
def test_connected_components_match_brute_force(spark, monkeypatch, radius, parts):
    monkeypatch.setattr(simhash, "_partition_count", lambda count, radius: parts)
    fingerprints = skewed_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = collect_tuples(
        simhash.find_hamming_edges(
            fingerprints_df, len(fingerprints), radius, tile_rows=128
        )
    )
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, radius
    )


def test_larger_corpora_use_wider_bit_partitions():
    assert [simhash._partition_count(10**power, 3) for power in (5, 8, 11)] == [4, 3, 2]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    actual = simhash.allocate_thresholds(costs)
    feasible = [ts for ts in product(range(-1, 4), repeat=4) if sum(ts) == 3 - 4 + 1]
    for n in range(50):
        expected = min(
            feasible, key=lambda ts: sum(costs[p, t + 1, n] for p, t in enumerate(ts))
        )
        assert tuple(actual[:, n]) == expected


def test_probes_skip_partition_with_hot_key():
    histograms = np.ones((4, 1 << 16), np.float32)
    histograms[0, 0] = 10**6
    generator = simhash.ProbeGenerator(
        [list(range(start, start + 16)) for start in range(0, 64, 16)], histograms, 3
    )
    for fingerprint, expected in [(0, {1, 2, 3}), (1, {0, 1, 2, 3})]:
        probes = [
            keys
            for is_probe, keys, _ in generator.keys(np.array([fingerprint]))
            if is_probe
        ]
        assert set(np.concatenate(probes) >> 32) == expected


def test_correlated_bits_share_a_partition():
    correlation = (np.arange(64)[:, None] % 4 == np.arange(64) % 4).astype(float)
    partitions = simhash.group_correlated_bits(correlation, 4)
    assert sorted(map(sorted, partitions)) == [list(range(n, 64, 4)) for n in range(4)]


@pytest.fixture(scope="module")
def corpus():
    base_text = generate_text(1, 600)
    rows = [(n, f"{base_text} {generate_text(n, n % 7)}") for n in range(10, 30)]
    rows += [
        (5, base_text.upper()),
        (None, base_text),
        (31, "É b"),
        (32, "é b"),
        (33, "a b c d"),
    ]
    rows += [(34, "a\xa0b\x1cc\x0bd"), *edge_case_rows(generate_text(2, 34_000))]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        [
            (*row, fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        for group in brute_force_groups(set(fingerprints), 3)
    ]


def min_doc_id(group) -> int | None:
    return min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None)


def test_assigns_components_to_edge_case_rows(spark, corpus, split_plans):
    actual = simhash.near_duplicates(
        documents(spark, [row[:2] for row in sum(corpus, [])])
    )
    expected = [
        (i, fingerprint, min_doc_id(group))
        for group in corpus
        for i, _, fingerprint in group
    ]
    assert sorted_rows(
        (i, fingerprint % 2**64, c) for i, fingerprint, c in collect_tuples(actual)
    ) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = documents(spark, [row[:2] for row in sum(corpus, [])])
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(collect_tuples(deduplicated, "doc_id")) == sorted_rows(
        (min_doc_id(group),) for group in corpus
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
