"""Fuzzy-match words against a lexicon using a Levenshtein automaton over the lexicon's trie."""

from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import lengths_to_offsets, bytes_and_offsets

NO_TERM = -1

# Allow one edit per this many characters of a term. Shorter terms would produce too many false positives.
CHARACTERS_PER_EDIT = 4

_DEAD, _START, _UNEXPLORED = 0, 1, -1


class FuzzyLexicon:
    """A DFA for the intersection of a term trie and a Levenshtein automaton allowing up to ``max_edits`` edits.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States and
    transitions are built lazily and cached; after that, matching costs one table lookup per character, regardless
    of the number of terms.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1) -> None:
        self.terms = pa.array(terms, pa.string())
        self.max_edits = max_edits
        # Symbol 0 represents any character that does not occur in the lexicon.
        self.alphabet = np.array([-1, *sorted(set(map(ord, "".join(terms))))])
        self.children: list[dict[int, int]] = [{}]
        self.ends: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for symbol in self._symbols(term).tolist():
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends.setdefault(node, (term_id, len(term) // CHARACTERS_PER_EDIT))

        # Allowing two edits produces many states, so each is packed into bytes as (node, edits) pairs.
        self.states: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self.accepted: list[tuple[int, int]] = []
        self.transitions = np.full((1, len(self.alphabet)), _UNEXPLORED, np.int32)
        self._state([])
        self._state([(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term ID (or ``NO_TERM``) and edit distance. Ties resolve to the first term."""
        symbols = self._symbols(bytes_and_offsets(words)[0].tobytes().decode())
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            transition_ids = (
                states[active] * len(self.alphabet) + symbols[positions[active]]
            )
            for transition_id in np.unique(
                transition_ids[self.transitions.take(transition_ids) == _UNEXPLORED]
            ).tolist():
                next_state = self._follow(*divmod(transition_id, len(self.alphabet)))
                self.transitions.put(transition_id, next_state)
            states[active] = self.transitions.take(transition_ids)
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        edits, term_ids = np.array(self.accepted)[states].T
        return term_ids, edits

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        symbol_lookup = np.zeros(self.alphabet[-1] + 2, np.int32)
        symbol_lookup[self.alphabet[1:]] = np.arange(1, len(self.alphabet))
        return symbol_lookup.take(code_points, mode="clip")

    def _follow(self, state_id: int, symbol: int) -> int:
        reachable = []
        packed = array("i", self.states[state_id])
        for node, edits in zip(packed[::2], packed[1::2]):
            if edits < self.max_edits:
                reachable += [
                    (node, edits + 1),
                    *((child, edits + 1) for child in self.children[node].values()),
                ]
            if symbol in self.children[node]:
                reachable.append((self.children[node][symbol], edits))
        return self._state(reachable)

    def _state(self, reachable: list[tuple[int, int]]) -> int:
        """Get or create the state ID for these nodes and those reachable by deletions (their epsilon closure)."""
        min_edits: dict[int, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, self.max_edits + 1):
                min_edits[node] = edits
                if edits < self.max_edits:
                    reachable += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]

        packed = array("i", chain.from_iterable(sorted(min_edits.items()))).tobytes()
        state_id = self.numbers.setdefault(packed, len(self.states))
        if state_id == len(self.states):
            candidates = [
                (edits, *self.ends[node])
                for node, edits in min_edits.items()
                if node in self.ends
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, tolerance in candidates
                if edits <= tolerance
            ]
            self.states.append(packed)
            self.accepted.append(min(matches, default=(0, NO_TERM)))
            if state_id == len(self.transitions):
                self.transitions = np.vstack(
                    [self.transitions, np.full_like(self.transitions, _UNEXPLORED)]
                )
        return state_id
