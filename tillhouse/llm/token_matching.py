"""Find the longest token at each position of a text with an Aho-Corasick automaton vectorized over text segments."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

NO_TOKEN = -1
# The first value outside the byte range, so it cannot occur in any token.
WORD_SEPARATOR = 0x100

_CACHE_SLOTS = 1_048_573
_LANE = 512


def longest_prefix(text: str, candidates: Mapping[str, int]) -> int:
    while text and text not in candidates:
        text = text[:-1]
    return candidates.get(text, NO_TOKEN)


class PairCache:
    """Memoizes a function of two integers >= -1. Filled lazily, as few of the billions of possible pairs occur."""

    def __init__(self, function: Callable[[int, int], int], dtype: type):
        self._function = function
        self._pairs = np.full(_CACHE_SLOTS, -1)
        self._values = np.zeros(_CACHE_SLOTS, dtype)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) + 1) << 31 | right
        slots = keys % _CACHE_SLOTS
        values = self._values[slots]
        misses = np.flatnonzero(self._pairs[slots] != keys)
        if len(misses):
            _, unique_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new = misses[unique_indices]
            computed = np.array(
                [*map(self._function, left[new].tolist(), right[new].tolist())]
            )
            self._pairs[slots[new]], self._values[slots[new]], values[misses] = (
                keys[new],
                computed,
                computed[inverse],
            )
        return values


class TokenMatcher:
    """An Aho-Corasick automaton over a vocabulary that must include every single-byte token.

    It scans from right to left, so the longest match completed at a position is the longest token starting there.
    Each state is a token suffix; its failure link points to its longest proper prefix that is also a state.
    """

    def __init__(self, tokens: Mapping[str, int]):
        self._endings = [
            "",
            *{token[start:] for token in tokens for start in range(len(token))},
        ]
        self._states = {suffix: state for state, suffix in enumerate(self._endings)}
        self._failures = [
            longest_prefix(suffix[:-1], self._states) for suffix in self._endings
        ]
        self._outputs = np.array(
            [longest_prefix(suffix, tokens) for suffix in self._endings], np.int32
        )
        self._transitions = PairCache(self._next_state, np.int32)
        self._longest_token = max(map(len, tokens))

    def longest_matches(self, text: np.ndarray) -> np.ndarray:
        """Return the id of the longest token starting at each position.

        The text is scanned in parallel lanes that overlap by the maximum token length, the most context a state needs.
        """
        width = min(len(text), _LANE + self._longest_token)
        padded = np.pad(text, (0, width), constant_values=WORD_SEPARATOR)
        lanes = np.lib.stride_tricks.sliding_window_view(padded, width)[
            : len(text) : _LANE
        ].T.copy()
        states = np.zeros((width + 1, lanes.shape[1]), np.int32)
        for step in reversed(range(width)):
            states[step] = self._transitions.look_up(states[step + 1], lanes[step])
        return self._outputs[states[:_LANE].T.ravel()[: len(text)]]

    def _next_state(self, state: int, byte: int) -> int:
        while state and chr(byte) + self._endings[state] not in self._states:
            state = self._failures[state]
        return self._states.get(chr(byte) + self._endings[state], 0)
