"""Backtracking BPE encoder that tokenizes words without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that BPE
encodes their concatenation as those two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder takes the longest match at each position, found by an Aho-Corasick automaton, falls back to shorter tokens
until one is compatible with the previous token, and backtracks if none is. Failed positions are never revisited,
which keeps the running time linear in the word length.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from tillhouse.llm.token_matching import (
    WORD_SEPARATOR,
    NO_TOKEN,
    PairCache,
    TokenMatcher,
    longest_prefix,
)

_DEAD_END = -2
_NEVER = 1 << 40
# Below this many words, a vectorized step is slower than processing each word individually.
_MIN_VECTORIZED_WORDS = 16


class TokenCompatibility:
    """Checks whether two tokens can be adjacent, using the rank and input pair of the merge that produces each."""

    def __init__(self, ids: Mapping[str, int], merges: Iterable[Sequence[str]]):
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token: (-1, token, token)
            for token_text, token in ids.items()
            if len(token_text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            if self.can_make(pair[0]) and self.can_make(pair[1]) and self.holds(*pair):
                self._origins[ids[left + right]] = (rank, *pair)
            self._ranks.setdefault(pair, rank)

    def can_make(self, token: int) -> bool:
        return token in self._origins

    def holds(self, left: int, right: int) -> bool:
        """Check compatibility by undoing both tokens' merges in reverse, looking for an earlier cross-boundary merge.

        Ties in rank go to the leftmost merge. Any token may follow ``NO_TOKEN``.
        """
        rank_limit = _NEVER
        while left != NO_TOKEN:
            if self._ranks.get((left, right), _NEVER) < rank_limit:
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                break
        return True


class BacktrackingEncoder:
    """BPE encoder built from token ``ids`` and ``merges``, in which each character's code point is a byte value."""

    def __init__(self, ids: Mapping[str, int], merges: Iterable[Sequence[str]]):
        self._compatibility = TokenCompatibility(ids, merges)
        reachable_vocab = {
            token_text: token
            for token_text, token in ids.items()
            if self._compatibility.can_make(token)
        }
        self._compatible = PairCache(self._compatibility.holds, bool)
        self._matcher = TokenMatcher(reachable_vocab)
        self._size, self._shorter = np.zeros((2, max(ids.values()) + 1), np.int32)
        for token_text, token in reachable_vocab.items():
            self._size[token], self._shorter[token] = len(token_text), longest_prefix(
                token_text[:-1], reachable_vocab
            )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` in a byte array. Return flat token ids and per-word offsets."""
        text = np.insert(data.astype("<u2"), offsets[1:], WORD_SEPARATOR)
        word_starts = offsets + np.arange(len(offsets))
        longest_matches = self._matcher.longest_matches(text)
        # The selected token ending at each position. Read backwards, this is each word's backtracking stack.
        token_by_end = np.full(len(text), NO_TOKEN, np.int32)
        positions = word_starts[:-1][np.diff(offsets) > 0]
        tokens = longest_matches[positions]
        while len(positions) >= _MIN_VECTORIZED_WORDS:
            positions, tokens = self._step_all(
                longest_matches, token_by_end, positions, tokens
            )
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._finish_one(
                memoryview(longest_matches), memoryview(token_by_end), position, token
            )
        ends = np.flatnonzero(token_by_end >= 0)
        return token_by_end[ends], np.searchsorted(ends, word_starts)

    def _finish_one(
        self,
        longest_matches: memoryview,
        token_by_end: memoryview,
        position: int,
        token: int,
    ) -> None:
        """Encode the rest of one word, trying ``token`` at ``position`` first."""
        token_lengths = memoryview(self._size)
        prefix_tokens = memoryview(self._shorter)
        while longest_matches[position] != NO_TOKEN:
            if token == NO_TOKEN:
                token, token_by_end[position] = token_by_end[position], _DEAD_END
                position -= token_lengths[token]
            end = position + token_lengths[token]
            if token_by_end[end] != _DEAD_END and self._compatibility.holds(
                token_by_end[position], token
            ):
                token_by_end[end], position, token = token, end, longest_matches[end]
            else:
                token = prefix_tokens[token]

    def _step_all(
        self,
        longest_matches: np.ndarray,
        token_by_end: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one vectorized step of ``_finish_one``. Return the positions and candidate tokens of unfinished words."""
        to_backtrack = np.flatnonzero(tokens == NO_TOKEN)
        tokens[to_backtrack], token_by_end[positions[to_backtrack]] = (
            token_by_end[positions[to_backtrack]],
            _DEAD_END,
        )
        positions[to_backtrack] -= self._size[tokens[to_backtrack]]
        ends = positions + self._size[tokens]
        is_valid = (token_by_end[ends] != _DEAD_END) & self._compatible.look_up(
            token_by_end[positions], tokens
        )
        token_by_end[ends[is_valid]] = tokens[is_valid]
        positions = np.where(is_valid, ends, positions)
        tokens = np.where(is_valid, longest_matches[ends], self._shorter[tokens])
        is_unfinished = longest_matches[positions] != NO_TOKEN
        return positions[is_unfinished], tokens[is_unfinished]
