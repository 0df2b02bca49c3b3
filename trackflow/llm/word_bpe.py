"""Batched byte-pair encoding that produces the same token ids as the tokenizers library.

The library takes a few microseconds per word. This module encodes each distinct pre-token in a
chunk only once: by lookup if it is verified to be a single token, and otherwise by vectorized NumPy
merges over all pre-tokens of the same length.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackflow.llm.tasks import (
    KeyIndex,
    chunk_texts,
    code_points,
    broadcast_model,
    ranges,
)

DEFAULT_FILE = "word_bpe_49k.json"
# Larger chunks have a higher share of repeated words, which are encoded only once.
ENCODED_CHARS = 1 << 19

_CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_UNSEEN, _SPACE, _LETTER, _DIGIT, _SIGN = range(5)
# Outside Latin-1, dashes and quotes, Python and the library may normalise differently.
_NEEDS_LIBRARY = re.compile(r"[^\x00-\xff\u2010-\u2027]")
# Longer pre-tokens fall back to the library, whose cost is not quadratic in their length.
_MATRIX_WIDTH = 32

# Byte-level alphabet: printable bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_SYMBOL = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}


def build_whole_token_lookup(tokenizer_json: str) -> dict[bytes, int]:
    """Build a word-to-id lookup of the vocabulary entries that encode to exactly their own id.

    Vocabulary membership is not enough: a higher-priority merge may block the merges that would
    produce the entry.
    """
    model = Tokenizer.from_str(tokenizer_json).model
    suffix = _end_of_word_suffix(json.loads(tokenizer_json))
    lookup = {}
    for entry, token_id in json.loads(tokenizer_json)["model"]["vocab"].items():
        word = entry.removesuffix(suffix)
        if entry.endswith(suffix) and [token.id for token in model.tokenize(word)] == [
            token_id
        ]:
            lookup[word.translate(_SYMBOL_TO_BYTE).encode("latin-1")] = token_id
    return lookup


def broadcast_encoder(spark: SparkSession, path: str | None) -> Callable[[], "Encoder"]:
    """Load a tokenizer file, build its whole-token lookup once and broadcast both.

    The file must define a lowercasing byte-level BPE with an end-of-word suffix, like the default:
    ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text("utf-8")
    return broadcast_model(
        spark,
        partial(Encoder, tokenizer_json, build_whole_token_lookup(tokenizer_json)),
    )


def _end_of_word_suffix(config: dict) -> str:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    has_split_pattern = json.dumps(_SPLIT_PATTERN) in json.dumps(
        config["pre_tokenizer"]
    )
    if (
        normalizers != ["NFC", "Replace", "Lowercase"]
        or not has_split_pattern
        or len(config["added_tokens"]) > 26
    ):
        raise ValueError(
            "Expected a lower-casing byte-level BPE that splits at white space"
        )
    return config["model"]["end_of_word_suffix"] or ""


class EncodedBatch(NamedTuple):
    """Dictionary-encoded pre-tokens of a batch of texts, with token ids per distinct pre-token."""

    bounds: np.ndarray
    words: np.ndarray
    is_whole: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct pre-token, over the pre-tokens of each text."""
        return np.diff(np.append(0, np.cumsum(values[self.words]))[self.bounds])


class Encoder:
    """Vectorized BPE encoder that runs inside a Spark task."""

    def __init__(self, tokenizer_json: str, whole_tokens: dict[bytes, int]):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._library = Tokenizer.from_str(tokenizer_json)
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

        # Normalised text is lowercase, so uppercase letters are safe special-token placeholders.
        special_tokens = {
            chr(ord("A") + i): token for i, token in enumerate(config["added_tokens"])
        }
        self._stand_ins = {
            token["content"]: placeholder
            for placeholder, token in special_tokens.items()
        }
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        lookup = whole_tokens | {
            placeholder.encode(): token["id"]
            for placeholder, token in special_tokens.items()
        }
        self._whole_words = pa.array(list(lookup), pa.large_binary())
        self._whole_ids = np.array(list(lookup.values()), np.uint32)

        symbols = [chr(_BYTE_TO_SYMBOL.get(byte, byte)) for byte in range(256)]
        self._inner_ids = np.array([vocabulary[s] for s in symbols], np.uint32)
        suffix = _end_of_word_suffix(config)
        self._final_ids = np.array([vocabulary[s + suffix] for s in symbols], np.uint32)
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = KeyIndex(
            np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in pairs], np.uint32)

    def token_ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""

        def encode_chunks() -> Iterator[tuple[int, np.ndarray]]:
            for text_idx, segments in chunk_texts(texts, ENCODED_CHARS):
                encoded = self.encode(segments)
                ids = encoded.ids[
                    ranges(
                        encoded.starts[encoded.words], encoded.lengths[encoded.words]
                    )
                ]
                yield from zip(
                    text_idx,
                    np.split(ids, np.cumsum(encoded.per_text(encoded.lengths))),
                )

        for _, segments in groupby(encode_chunks(), itemgetter(0)):
            yield np.concatenate([ids for _, ids in segments])

    def encode(self, texts: list[str]) -> EncodedBatch:
        pre_tokens, bounds = self._split([self._normalize(text) for text in texts])
        dict_array = pre_tokens.dictionary_encode()
        lookup_idx = (
            pc.index_in(dict_array.dictionary, self._whole_words)
            .fill_null(-1)
            .to_numpy()
        )
        starts = lookup_idx.astype(np.int64)
        lengths = np.ones(len(lookup_idx), np.int64)
        ids = [self._whole_ids]
        offset = len(self._whole_ids)
        unmatched = np.flatnonzero(lookup_idx < 0)
        for rows, tokens in self._merge(dict_array.dictionary.take(unmatched)):
            starts[unmatched[rows]] = offset + tokens.shape[1] * np.arange(len(rows))
            lengths[unmatched[rows]] = tokens.shape[1]
            ids.append(tokens.ravel())
            offset += tokens.size
        word_idx = dict_array.indices.to_numpy()
        return EncodedBatch(
            bounds, word_idx, lookup_idx >= 0, starts, lengths, np.concatenate(ids)
        )

    def _normalize(self, text: str) -> str:
        def normalize(segment: str) -> str:
            if segment.isascii() or not _NEEDS_LIBRARY.search(segment):
                return segment.lower()
            return self._library.normalizer.normalize_str(segment)

        segments = self._specials.split(text)
        segments[::2] = map(normalize, segments[::2])
        segments[1::2] = [self._stand_ins[segment] for segment in segments[1::2]]
        return " ".join(segments)

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens in order, and each text's offset into it."""
        codes = code_points(f" {' '.join(texts)}   ")
        classes = self._classify(codes)
        is_start = np.append(False, classes[1:] != classes[:-1]) | (classes == _DIGIT)
        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        for contraction in _CONTRACTIONS:
            candidates = codes[apostrophes[:, None] + np.arange(len(contraction))]
            matches = apostrophes[(candidates == code_points(contraction)).all(axis=1)]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        non_space = classes != _SPACE
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(np.flatnonzero(is_start & non_space), text_starts)
        non_space = np.flatnonzero(non_space)
        data = codes[non_space].tobytes().decode("utf-32-le").encode()
        char_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(char_starts[np.flatnonzero(is_start[non_space])], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
            bounds,
        )

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points, calling the library on cache misses to match its Unicode tables."""
        classes = self._classes.take(codes)
        if classes.all():
            return classes
        class_by_token_count = {1: _LETTER, 2: _SPACE, 3: _SIGN, 4: _DIGIT}
        for code in np.unique(codes[classes == _UNSEEN]):
            pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
                f"x{2 * chr(code)}x"
            )
            self._classes[code] = class_by_token_count[len(pre_tokens)]
        return self._classes.take(codes)

    def _merge(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges and yield word indices and token ids, in groups of equal token count.

        Words of equal length form a matrix. Each row applies its highest-priority merge and moves
        to the matrix that is one column narrower, until no merge applies.
        """
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], np.uint8)
        offsets = np.cumsum(sizes) - sizes
        for row in np.flatnonzero(sizes > _MATRIX_WIDTH):
            symbols = words[row].as_py().decode("latin-1").translate(_BYTE_TO_SYMBOL)
            ids = [token.id for token in self._library.model.tokenize(symbols)]
            yield np.array([row]), np.array([ids], np.uint32)

        max_width = min(sizes.max(initial=1), _MATRIX_WIDTH)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.uint32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            word_bytes = data[offsets[new_rows, None] + np.arange(width)]
            new_ids = np.hstack(
                [
                    self._inner_ids[word_bytes[:, :-1]],
                    self._final_ids[word_bytes[:, -1:]],
                ]
            )
            new_ranks = np.full(new_ids.shape, self._merges.absent, np.int32)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            merge_cols = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), merge_cols] == self._merges.absent
            yield rows[done], ids[done]
            rows = rows[~done]
            ids, ranks = self._apply(ids[~done], ranks[~done], merge_cols[~done])

    def _apply(
        self, ids: np.ndarray, ranks: np.ndarray, merge_cols: np.ndarray
    ) -> tuple:
        """Merge each row's pair at ``merge_cols`` and update the ranks of the two adjacent pairs."""
        count, width = ids.shape
        ids, ranks, merge_idx = (
            ids.ravel(),
            ranks.ravel(),
            np.arange(count) * width + merge_cols,
        )
        ids[merge_idx], ranks[merge_idx] = (
            self._merged_ids[ranks[merge_idx]],
            self._merges.absent,
        )
        with_prev = merge_idx[merge_cols > 0]
        with_next = merge_idx[merge_cols + 2 < width]
        ranks[with_prev - 1] = self._rank(ids[with_prev - 1], ids[with_prev])
        ranks[with_next] = self._rank(ids[with_next], ids[with_next + 2])
        return tuple(
            np.delete(flat, merge_idx + 1).reshape(count, width - 1)
            for flat in (ids, ranks)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.uint64) << np.uint64(32) | right
        return self._merges.find(pair_keys.ravel()).reshape(pair_keys.shape)
