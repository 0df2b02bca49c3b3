"""Test token IDs, counts and packing against ``tokenizers`` and a reference best-two-fit."""

import json
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import records, collect_tuples
from trackflow.llm.packing import assemble_sequences, best_two_fit, pack_documents
from trackflow.llm.tasks import KeyIndex, chunk_texts
from trackflow.llm.token_counts import count_tokens
from trackflow.llm.word_bpe import DEFAULT_FILE, Encoder, build_whole_token_lookup

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / DEFAULT_FILE).read_text("utf-8")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "re",
    "!",
    " ",
    "\n",
    "\x85",
    "\x1c",
    "Σ",
    "İ",
    "é",
    "½",
    "7",
    "中",
]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(TOKENIZER_JSON, build_whole_token_lookup(TOKENIZER_JSON))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *SPECIAL_TOKENS]) | st.text()
        ).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference(encoder, texts):
    assert [ids.tolist() for ids in encoder.token_ids(texts)] == list(
        map(library_ids, texts)
    )


def test_characters_bypassing_normalizer_match_reference(encoder):
    texts = [
        f"a{chr(code)}b {chr(code)}" for code in [*range(256), *range(0x2010, 0x2028)]
    ]
    assert [ids.tolist() for ids in encoder.token_ids(texts)] == list(
        map(library_ids, texts)
    )


def test_whole_token_lookup_excludes_entries_that_merge_differently():
    config = json.loads(TOKENIZER_JSON)
    config["added_tokens"] = []
    tokens = ["a", "b", "c</w>", "ab", "bc</w>", "abc</w>"]
    config["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(tokens)
    }
    config["model"]["merges"] = [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]]
    assert build_whole_token_lookup(json.dumps(config)) == {b"c": 2, b"bc": 4}


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), str(TOKENIZER_DIR / "byte_bpe_50k.json"))


@given(st.lists(st.text("ab \n"), max_size=5), st.integers(1, 6))
def test_chunking_preserves_text_and_word_boundaries(texts, size):
    indexed_chunks = [
        pair
        for indices, batch in chunk_texts(texts, size)
        for pair in zip(indices, batch)
    ]
    for text_index, text in enumerate(texts):
        chunks = [chunk for index, chunk in indexed_chunks if index == text_index]
        assert "".join(chunks) == text and " ".join(chunks).split() == text.split()


def test_key_index_handles_hash_collisions():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    assert KeyIndex(keys[:10_000]).find(keys).tolist() == [
        *range(10_000),
        *[10_000] * 10_000,
    ]


def test_counts_tokens_in_edge_case_rows(spark):
    rows = [
        (1, "The cat's <|endoftext|> zugumi"),
        *edge_case_rows(generate_text(1, 200_000) + "x" * 50_000),
    ]
    counts = count_tokens(documents(spark, rows))
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert sorted_rows(
        collect_tuples(counts, "doc_id", "n_bytes", "n_tokens")
    ) == sorted_rows(expected)
    assert collect_tuples(counts.filter("doc_id = 1"), "n_whole_tokens") == [(4,)]


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(remaining.pop(remaining.index(length)))
            remaining.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    layouts = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pieces.elements()) for pieces, repeats in layouts for _ in range(repeats)
    ]


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@given(st.lists(st.integers(1, 60), unique=True))
def test_layouts_match_reference_packing(lengths):
    assert pack_bins(lengths, 60) == reference_best_two_fit(lengths, 60)


@given(st.lists(st.integers(1, 20), max_size=200))
def test_layouts_contain_each_piece_exactly_once(lengths):
    bins = pack_bins(lengths, 20)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(sum(b) <= 20 for b in bins)


def test_layout_count_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) // length for length in range(1, 257)}
    layouts = best_two_fit(histogram, 256)
    num_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(layouts) < 1_000
        and sum(layout.repeats for layout in layouts) < 1.01 * num_tokens / 256
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n % 23)) for n in range(150)] + [
        (150, "a " * 63),
        (151, "a " * 64),
    ]
    rows += edge_case_rows(generate_text(0, 3_000))
    packed = pack_documents(documents(spark, rows), capacity=64, with_ids=True)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }
    actual = [
        (p["doc_id"], p["piece"], p["start"], p["ids_crc32"], ids)
        for p in records(packed)
        for ids in [sequences[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]]]
    ]
    expected = [
        (doc_id, start // 64, start, crc32(ids), ids)
        for doc_id, tokens in (
            (i, np.array([*library_ids(text), 1], "<u4")) for i, text in rows
        )
        for start in range(0, len(tokens), 64)
        for ids in [tokens[start : start + 64].tobytes()]
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 * 1.02 + 1


@pytest.mark.parametrize("operator", [count_tokens, pack_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
