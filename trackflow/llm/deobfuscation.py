"""Noisy-channel decoding of leetspeak, spaced-out or split words and elongated letters.

Each run of identical characters in an obfuscated word is one position in a lattice, holding the
candidate replacements and their channel costs. The Viterbi algorithm finds the path that minimises
the sum of the channel cost and the character language model cost.
"""

import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby

import numpy as np

from trackflow.llm.tasks import chunk_texts, code_points

# Language model alphabet: 0 for word boundaries, 1-26 for a-z, and 27 for all other letters.
ALPHABET_SIZE = 28
NGRAM_ORDER = 4
NUM_NGRAMS = ALPHABET_SIZE**NGRAM_ORDER
_NUM_CONTEXTS = NUM_NGRAMS // ALPHABET_SIZE

# Maps digits and special characters to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between letters, including the soft hyphen and zero-width characters.
SEPARATORS = "._-*~\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log probabilities.
_SUBSTITUTION_COST = 2.0
_REPETITION_COST = 6.0
_ELONGATION_COST = 1.0
_INSERTED_SEPARATOR_COST = 1.0
_LITERAL_SEPARATOR_COST = 3.0
_INSERTED_SPACE_COST = 8.0
_SYMBOL_IN_WORD_COST = 7.0
_BOUNDARY_DIGIT_COST = 4.0
# Double letters with a language model cost below this are assumed to be spelled correctly.
_DOUBLE_LETTER_THRESHOLD = 6.0

_SPACED_LETTERS_PATTERN = re.compile(r"\s\S(?: \S){2,}(?![^\W_])")


def symbol_table() -> np.ndarray:
    """Map code points below U+10000 to symbols, ignoring accents. Index with ``mode="clip"``."""
    table = np.array(
        [(ALPHABET_SIZE - 1) * chr(code).isalpha() for code in range(0x10000)], np.uint8
    )
    for code in np.flatnonzero(table[:0x250]):
        base_char = unicodedata.normalize("NFD", chr(code))[0].lower()
        table[code] = (
            ord(base_char) - ord("a") + 1
            if "a" <= base_char <= "z"
            else ALPHABET_SIZE - 1
        )
    return table


def count_ngrams(texts: Iterable[str], symbols: np.ndarray) -> np.ndarray:
    """Count character n-grams, resetting the context at each word boundary."""
    counts = np.zeros(NUM_NGRAMS, np.int64)
    for _, parts in chunk_texts(texts):
        symbol_ids = symbols.take(
            code_points(f" {' '.join(parts)} ".lower()), mode="clip"
        )
        ngrams = symbol_ids.astype(np.int32)
        shifted = symbol_ids
        in_word = True
        for lag in range(1, NGRAM_ORDER):
            shifted = np.roll(shifted, 1)
            in_word = in_word & (shifted > 0)
            ngrams += (shifted * in_word) * np.int32(ALPHABET_SIZE**lag)
        counts += np.bincount(ngrams, minlength=len(counts))
    counts[0] = 0
    return counts


def gram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram negative log probabilities with interpolated Witten-Bell smoothing."""
    counts = counts.reshape([ALPHABET_SIZE] * NGRAM_ORDER)
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        num_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using a character n-gram language model."""

    def __init__(self, costs: np.ndarray):
        self.symbols = symbol_table()
        self._costs = costs
        self._guesses = self.symbols.copy()
        for char, letters in LEETSPEAK.items():
            self._guesses[ord(char)] = self.symbols[ord(letters[0])]
        self._is_leet, self._is_spacer, self._is_blank = (
            np.isin(np.arange(0x10000), code_points(chars))
            for chars in ("".join(LEETSPEAK), SEPARATORS, "\0\t\n\v\f\r ")
        )
        self._decode = lru_cache(1 << 15)(self.decode)
        self._readings = lru_cache(1 << 11)(self.readings)

    def restore(self, texts: list[str]) -> list[str]:
        """Lowercase the texts and replace each word that looks obfuscated with its best decoding."""
        joined = "\n\0\n".join(text.replace("\0", " ") for text in texts)
        text = f"\n{joined.lower()}\n"
        text = _SPACED_LETTERS_PATTERN.sub(
            lambda match: match[0][0] + "_".join(match[0][1::2]), text
        )
        parts, prev_end = [], 1
        for start, end in self._suspect_words(code_points(text)):
            decode = self._decode if end - start < 64 else self.decode
            parts += text[prev_end:start], decode(text[start:end])
            prev_end = end
        return "".join([*parts, text[prev_end:-1]]).split("\n\0\n")

    def _suspect_words(self, codes: np.ndarray) -> Iterable[tuple[int, int]]:
        """Find spans of words with leetspeak, inner separators, or unlikely repeats or spaces."""
        symbol_ids = self.symbols.take(codes, mode="clip")
        is_letter = symbol_ids > 0
        is_leet = self._is_leet.take(codes, mode="clip")
        is_word_char = is_letter | is_leet
        is_suspect = (
            self._is_spacer.take(codes[1:-1], mode="clip")
            & is_word_char[:-2]
            & is_word_char[2:]
        )
        is_suspect = (is_suspect | is_leet[1:-1]) & (is_letter[:-2] | is_letter[2:])

        repeats = np.flatnonzero((codes[1:] == codes[:-1]) & is_letter[1:]) + 1
        surprisal = np.maximum(
            self._cost_at(symbol_ids, repeats), self._cost_at(symbol_ids, repeats + 1)
        )
        is_unlikely = (surprisal > _DOUBLE_LETTER_THRESHOLD) | (
            codes[repeats + 1] == codes[repeats]
        )

        # Letters from other scripts all share one symbol, so never merge their words.
        breaks = self._breaks(codes, is_letter & (symbol_ids < ALPHABET_SIZE - 1))
        is_boundary = self._is_blank.take(codes, mode="clip")
        is_boundary[breaks] = False
        boundaries = np.flatnonzero(is_boundary)
        positions = np.concatenate(
            [np.flatnonzero(is_suspect) + 1, repeats[is_unlikely], breaks]
        )
        word_indices = np.unique(np.searchsorted(boundaries, positions))
        return zip(
            (boundaries[word_indices - 1] + 1).tolist(),
            boundaries[word_indices].tolist(),
        )

    def _breaks(self, codes: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
        """Return the positions of spaces that were probably inserted inside a word.

        A space qualifies if removing it lowers the language model cost by more than its channel
        cost, and it then becomes part of the word's lattice. This estimate maps each leetspeak
        character to its first candidate letter.
        """
        spaces = (
            np.flatnonzero((codes[1:-1] == ord(" ")) & is_letter[:-2] & is_letter[2:])
            + 1
        )
        symbol_ids = self._guesses.take(codes, mode="clip")
        window = [
            symbol_ids.take(spaces + offset, mode="clip")
            for offset in range(1 - NGRAM_ORDER, NGRAM_ORDER)
        ]
        _, context = self._read_on(
            np.zeros(len(spaces), np.int32), window[: NGRAM_ORDER - 1]
        )
        split_cost, merged_cost = (
            self._read_on(context, window[start:])[0]
            for start in (NGRAM_ORDER - 1, NGRAM_ORDER)
        )
        return spaces[split_cost > merged_cost + _INSERTED_SPACE_COST]

    def _read_on(self, states: np.ndarray, steps: list[np.ndarray]) -> tuple:
        """Advance each state by one symbol per step and return the total costs and final states."""
        total_costs = np.zeros(len(states), np.float32)
        for symbols in steps:
            ngrams = states * ALPHABET_SIZE + symbols
            total_costs += self._costs.take(ngrams) * (ngrams > 0)
            states = ngrams % _NUM_CONTEXTS * (symbols > 0)
        return total_costs, states

    def _cost_at(self, symbol_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ngrams = symbol_ids[positions].astype(np.int64)
        in_word = True
        for lag in range(1, NGRAM_ORDER):
            in_word = in_word & (symbol_ids[positions - lag] > 0)
            ngrams += (symbol_ids[positions - lag] * in_word) * np.int64(
                ALPHABET_SIZE**lag
            )
        return self._costs[ngrams]

    def decode(self, word: str) -> str:
        """Return the word's lowest-cost Viterbi decoding, using n-gram contexts as states."""
        runs = [(char, len(list(run))) for char, run in groupby(word)]
        costs, paths = memoryview(self._costs), {0: (0.0, None)}
        for position, (char, run_length) in enumerate(runs):
            next_paths = {}
            candidates = self._readings(char, run_length, 0 < position < len(runs) - 1)
            for context, (path_cost, backpointer) in paths.items():
                for text, symbols, cost in candidates:
                    state = context
                    cost += path_cost
                    for symbol in symbols:
                        ngram = state * ALPHABET_SIZE + symbol
                        cost += costs[ngram] if ngram else 0
                        state = ngram % _NUM_CONTEXTS if symbol else 0
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, text)
            paths = next_paths

        best_state = min(
            paths,
            key=lambda state: paths[state][0]
            + bool(state) * costs[state * ALPHABET_SIZE],
        )
        backpointer, parts = paths[best_state][1], []
        while backpointer:
            backpointer, text = backpointer
            parts.append(text)
        return "".join(reversed(parts))

    def readings(
        self, char: str, run_length: int, is_interior: bool
    ) -> list[tuple[str, list[int], float]]:
        """Return candidate replacements for a character run as (text, symbols, channel cost)."""
        if char.isalpha():
            collapse_cost = _REPETITION_COST if run_length == 2 else _ELONGATION_COST
            candidates = {char * n: collapse_cost for n in (1, 2) if n < run_length} | {
                char * run_length: 0.0
            }
        elif char == " ":
            candidates = {char * run_length: 0.0, "": _INSERTED_SPACE_COST}
        elif is_interior and char in SEPARATORS:
            candidates = {
                char * run_length: _LITERAL_SEPARATOR_COST,
                "": _INSERTED_SEPARATOR_COST,
            }
        elif char in LEETSPEAK:
            literal_cost = (
                _SYMBOL_IN_WORD_COST
                if is_interior
                else _BOUNDARY_DIGIT_COST * char.isdigit()
            )
            candidates = {char * run_length: literal_cost}
        else:
            candidates = {char * run_length: 0.0}
        for letter in LEETSPEAK.get(char, ""):
            for n in range(1, min(run_length, 2) + 1):
                candidates[letter * n] = _SUBSTITUTION_COST + _ELONGATION_COST * (
                    run_length - n
                )
        return [
            (text, self.symbols.take(code_points(text), mode="clip").tolist(), cost)
            for text, cost in candidates.items()
        ]
