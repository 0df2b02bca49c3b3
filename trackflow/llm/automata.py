"""Probabilistic automata over ASCII strings, inferred by merging prefix-tree states.

Inference uses the red-blue variant of ALERGIA (Carrasco and Oncina, 1994).
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

ALPHABET_SIZE = 128
# Terminator appended to every string.
END_SYMBOL = 0


class Automaton(NamedTuple):
    """Log-probability and transition tables, indexed by (state, symbol). The initial state is 0."""

    log_probability: np.ndarray
    next_state: np.ndarray

    def log_likelihood(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's log-likelihood, vectorized across strings at each position."""
        symbols = np.frombuffer(
            b"".join(string + bytes([END_SYMBOL]) for string in strings), np.uint8
        )
        pos = np.append(0, np.flatnonzero(symbols == END_SYMBOL) + 1)[:-1]
        rows = np.arange(len(pos))
        states = np.zeros(len(pos), np.int64)
        total = np.zeros(len(pos))
        while len(rows):
            current = symbols[pos]
            total[rows] += self.log_probability[states, current]
            active = current != END_SYMBOL
            rows = rows[active]
            pos = pos[active] + 1
            states = self.next_state[states, current][active]
        return total


def bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build a smoothed first-order Markov chain from the bigram ``counts[previous, next]``."""
    smoothed = counts + 0.5
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    return Automaton(
        np.log(probabilities), np.tile(np.arange(ALPHABET_SIZE), (ALPHABET_SIZE, 1))
    )


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[bytes], significance: float = 0.001
) -> Automaton:
    """Infer an automaton by merging prefix-tree states with similar suffix distributions.

    The most visited blue (candidate) state is merged into the compatible red (final) state with the
    highest likelihood, or promoted to red if there is none. Merging propagates its counts to the
    descendant states, so rare branches are only tested once they have accumulated observations.
    """
    red_states = [_build_prefix_tree(examples)]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, blue = max(frontier, key=lambda edge: edge[2].visits)
        compatible = [red for red in red_states if _are_compatible(red, blue, margin)]
        if compatible:
            parent.children[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, blue)
            )
            _merge_states(parent.children[symbol], blue)
        else:
            red_states.append(blue)
    return _compile_automaton(red_states)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END_SYMBOL):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(symbol, _State())
    return root


def _are_compatible(red: _State, blue: _State, margin: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, including in descendants."""
    pairs = [(red, blue)]
    while pairs:
        a, b = pairs.pop()
        bound = margin * (a.visits**-0.5 + b.visits**-0.5)
        if bound < 1:
            diffs = (
                a.counts[s] / a.visits - b.counts[s] / b.visits
                for s in a.counts | b.counts
            )
            if max(map(abs, diffs)) > bound:
                return False
            pairs += [
                (a.children[s], b.children[s]) for s in b.children if s in a.children
            ]
    return True


def _log_likelihood(red: _State, blue: _State) -> float:
    total = red.visits + 0.05 * ALPHABET_SIZE
    return sum(
        n * math.log((red.counts[s] + 0.05) / total) for s, n in blue.counts.items()
    )


def _merge_states(red: _State, blue: _State) -> None:
    pairs = [(red, blue)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _compile_automaton(states: list[_State]) -> Automaton:
    """Compile states to tables. Unseen symbols lead to a sink state with a uniform distribution."""
    counts = np.full((len(states) + 1, ALPHABET_SIZE), 0.01)
    next_state = np.full(counts.shape, len(states))
    for index, state in enumerate(states):
        counts[index, list(state.counts)] += list(state.counts.values())
        next_state[index, list(state.children)] = list(
            map(states.index, state.children.values())
        )
    return Automaton(np.log(counts / counts.sum(axis=1, keepdims=True)), next_state)
