"""Extract word-stem features (cues) from deobfuscated text.

A stem is a word prefix. The end of a word counts as a character, so short words are stems too.
A cue packs a stem's 62-bit hash with a frequency level: present, repeated or dense. Density
distinguishes frequent use of an ambiguous word from two incidental uses in a long text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackflow.llm.deobfuscation import Deobfuscator
from trackflow.llm.tasks import KeyIndex, chunk_texts, code_points, decode_texts

_STEM_LENGTHS = range(3, 13)
_LEVELS, _LEVEL_BITS = 3, 2
# A repeated stem is dense if the text has at most this many bytes per occurrence.
_DENSE_BYTES = 1000
# The multiplier of Knuth's 64-bit linear congruential generator.
_HASH_MULTIPLIER = np.uint64(6364136223846793005)


def extract_cues(texts: pa.Array, deobfuscator: Deobfuscator) -> list[np.ndarray]:
    """Return the distinct cues of each text."""
    rows, stems = map(np.concatenate, zip(*_stems(texts, deobfuscator)))
    ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
    stems_by_text = np.split(stems[np.argsort(rows, kind="stable")], ends[:-1])
    cues = []
    for text_stems, text_bytes in zip(
        stems_by_text, pc.binary_length(texts).to_numpy()
    ):
        distinct, counts = np.unique(text_stems, return_counts=True)
        level_masks = enumerate(_levels(counts, text_bytes))
        cues.append(
            np.concatenate([distinct[mask] | level for level, mask in level_masks])
        )
    return cues


class CueFinder:
    """Match texts against a fixed list of cues, identifying each cue by its index."""

    def __init__(self, cues: np.ndarray, ngram_costs: np.ndarray):
        stems, stem_ids = np.unique(
            cues >> _LEVEL_BITS << _LEVEL_BITS, return_inverse=True
        )
        self._restorer = Deobfuscator(ngram_costs)
        self._stems = KeyIndex(stems)
        self._cue_numbers = np.full((len(stems), _LEVELS), -1)
        self._cue_numbers[stem_ids, cues % (1 << _LEVEL_BITS)] = np.arange(len(cues))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, cue index) matches as two parallel arrays."""
        pairs = [np.empty(0, np.int64)]
        stride = self._stems.absent + 1
        for rows, stems in _stems(texts, self._restorer):
            stem_ids = self._stems.find(stems)
            pairs.append((rows * stride + stem_ids)[stem_ids != self._stems.absent])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        rows = pairs // stride
        cue_ids = self._cue_numbers[pairs % stride]
        present = (cue_ids >= 0) & _levels(
            counts, pc.binary_length(texts).to_numpy()[rows]
        ).T
        return rows[np.nonzero(present)[0]], cue_ids[present]


def _levels(counts: np.ndarray, text_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask over the stems for each level: present, repeated and dense."""
    is_repeated = counts > 1
    return np.array(
        [counts > 0, is_repeated, is_repeated & (counts * _DENSE_BYTES >= text_bytes)]
    )


def _stems(
    texts: pa.Array, deobfuscator: Deobfuscator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, stem hashes), with the level bits of each hash cleared."""
    for text_ids, chunks in chunk_texts(decode_texts(texts)):
        chunks = deobfuscator.restore(chunks)
        codes = code_points(f" {' '.join(chunks)} ")
        is_letter = deobfuscator.symbols.take(codes, mode="clip") > 0
        codes = codes * is_letter
        pos = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
        ends = np.searchsorted(pos, np.cumsum([len(chunk) + 1 for chunk in chunks]))
        rows = np.repeat(text_ids, np.diff(ends, prepend=0))
        hashes = np.zeros(len(pos), np.uint64)
        for length in range(1, _STEM_LENGTHS.stop):
            current = codes[pos]
            hashes = (hashes + current) * _HASH_MULTIPLIER
            if length in _STEM_LENGTHS:
                yield rows, hashes << _LEVEL_BITS
            active = np.flatnonzero(current)
            rows = rows[active]
            hashes = hashes[active]
            pos = pos[active] + 1
