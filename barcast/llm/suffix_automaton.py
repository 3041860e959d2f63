"""Suffix automaton for vectorised parsing of many texts into substrings of a reference sample."""

from dataclasses import dataclass
from typing import Self

import numpy as np

PADDING = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of the minimal automaton that recognises exactly the substrings of a sample.

    It has fewer than two states and three edges per sample byte. State 0 is the initial state.
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    n_states: int

    @classmethod
    def of(cls, sample: bytes) -> Self:
        """Build the automaton online (Blumer et al., 1985) from a sample without ``PADDING``."""
        edges = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in sample:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_list = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
        return cls(sources.copy(), symbols.astype(np.uint8), targets.copy(), len(edges))

    def count_phrases(self, columns: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of bytes.

        A byte missing from the sample counts as one phrase. Shorter columns end with ``PADDING``.
        """
        symbol_codes, transitions, dead_state = self._moves()
        states = np.full(columns.shape[1], dead_state, np.int32)
        phrase_counts = np.zeros_like(states)
        for row in columns:
            transition = transitions.take(states + symbol_codes.take(row))
            phrase_counts += transition & 1
            states = transition >> 1
        return phrase_counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each byte's column index, a dense transition table and the dead state's offset.

        Each entry is twice the next state's offset in the table, plus 1 if a new phrase starts.
        The dead state is an extra state from which no byte can extend the current match.
        """
        alphabet = np.unique(self.symbols)
        symbol_codes = np.ones(256, np.int32)
        symbol_codes[PADDING], symbol_codes[alphabet] = 0, 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        from_root = self.sources == 0
        dead_state = self.n_states * width
        fallback_row = np.full(width, 2 * dead_state + 1, np.int32)
        fallback_row[symbol_codes[self.symbols[from_root]]] = (
            2 * width * self.targets[from_root] + 1
        )
        fallback_row[symbol_codes[PADDING]] = 2 * dead_state
        transitions = np.tile(fallback_row, self.n_states + 1)
        transitions[self.sources * width + symbol_codes[self.symbols]] = (
            2 * width * self.targets
        )
        return symbol_codes, transitions, dead_state
