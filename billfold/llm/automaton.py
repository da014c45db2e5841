"""An Aho-Corasick automaton over word IDs, stored in three flat arrays.

Each state uses 16 bytes and represents a whole word, so millions of overlapping patterns fit on one worker.
"""

from itertools import pairwise

import numpy as np

# ID for words that do not appear in any pattern.
UNKNOWN_WORD = 0

_ROOT = 0
_WORD_BITS = 32
# Text is split into lanes of this many words, which are scanned together in one vectorized pass.
_LANE_WORDS = 48


def _edge_key(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _WORD_BITS | words


class WordAutomaton:
    """Matcher for the patterns `words[start : start + length]`. `accepting` holds each pattern's accepting state.

    States are numbered by depth and then by incoming edge, so a single sorted edge array represents the trie.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._depth = int(lengths.max(initial=1))
        self.accepting = np.full(len(starts), _ROOT, np.int32)
        self._edges, self._level_ends = self._grow_trie(words, starts, lengths)
        self._fallback, self._longest_match = np.full(
            (2, len(self._edges)), _ROOT, np.int32
        )
        self._longest_match[self.accepting] = self.accepting
        for start, end in pairwise(self._level_ends[1:]):
            parents, last_words = np.divmod(self._edges[start:end], 2**_WORD_BITS)
            self._fallback[start:end] = failure_links = self._step(
                self._fallback[parents], last_words
            )
            self._longest_match[start:end] = np.maximum(
                self._longest_match[start:end], self._longest_match[failure_links]
            )

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, exclusive end offset and accepting state of every match, sorted by end."""
        longest = self._longest_match[self._walk(words)]
        last_indices = [np.flatnonzero(longest)]
        states = [longest[longest != _ROOT]]
        while len(states[-1]):
            suffix_matches = self._longest_match[self._fallback[states[-1]]]
            last_indices.append(last_indices[-1][suffix_matches != _ROOT])
            states.append(suffix_matches[suffix_matches != _ROOT])
        order = np.concatenate(last_indices).argsort()
        ends = np.concatenate(last_indices)[order] + 1
        accepting = np.concatenate(states)[order]
        return ends - self._level_ends.searchsorted(accepting, "right"), ends, accepting

    def _grow_trie(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie and update `accepting`. Return each state's incoming edge and each level's end offset."""
        levels = [np.array([-1])]
        for depth in range(self._depth):
            active = np.flatnonzero(lengths > depth)
            edges, inverse = np.unique(
                _edge_key(self.accepting[active], words[starts[active] + depth]),
                return_inverse=True,
            )
            self.accepting[active] = sum(map(len, levels)) + inverse
            levels.append(edges)
        return np.concatenate(levels), np.cumsum([len(edges) for edges in levels])

    def _walk(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word. Lanes overlap by `_depth - 1` words to catch matches across boundaries."""
        overlap = self._depth - 1
        n_lanes = -(-len(words) // _LANE_WORDS)
        padded = np.pad(words, (overlap, _LANE_WORDS), constant_values=UNKNOWN_WORD)
        states = [np.full(n_lanes, _ROOT, np.int32)]
        for offset in range(overlap + _LANE_WORDS):
            states.append(self._step(states[-1], padded[offset::_LANE_WORDS][:n_lanes]))
        return np.column_stack(states[-_LANE_WORDS:]).ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until a matching edge is found."""
        next_states = np.full(len(states), _ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN_WORD)
        states = states[pending]
        while len(pending):
            edges = _edge_key(states, words[pending])
            targets = self._edges.searchsorted(edges, "right") - 1
            has_edge = self._edges[targets] == edges
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states
