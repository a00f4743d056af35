"""Vectorized feature hashing of word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges

# Word offsets for each n-gram type: unigrams, bigrams, and skip-grams that skip one or two words.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these lengths are also features, so that inflected forms share learned weights.
_STEM_LENGTHS = (4, 6)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def extract_hashed_features(
    texts: pa.Array, bits: int, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as a flat array with offsets, optionally filtered by ``feature_mask``.

    Each n-gram type gets a quarter of the ``2**bits`` ids, so the many word pairs never collide with unigrams or stems.
    """
    keys = []
    for ngram_type, hashes, text_indices in _WordHasher(texts).grams():
        features = (hashes >> np.uint64(66 - bits)).astype(np.int64) << 2 | ngram_type
        selected = slice(None) if feature_mask is None else feature_mask[features]
        keys.append(text_indices[selected] << bits | features[selected])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return (keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(
        keys >> bits, np.arange(len(texts) + 1)
    )


class _WordHasher:
    """Tokenize a batch of texts into lowercase alphanumeric words and hash them.

    A word's hash is a weighted sum of its bytes, so one prefix sum gives the hashes of all words and their stems.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
        )
        data = np.insert(data, offsets, ord(" "))
        in_word = _IS_WORD_BYTE[data]
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        word_bytes, sizes = data[in_word], ends - starts
        words_per_text = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        self._owners = np.repeat(np.arange(len(texts)), words_per_text)

        prefix_sums = _splitmix64_finalize(
            np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64)
        )[concat_ranges(np.zeros_like(sizes), sizes)]
        prefix_sums *= word_bytes
        prefix_sums = np.insert(prefix_sums.cumsum(out=prefix_sums), 0, 0)
        is_char_start = word_bytes >> 6 != 0b10
        self._totals = prefix_sums[np.append(is_char_start, True)]
        self._lengths = np.add.reduceat(
            is_char_start, sizes_to_offsets(sizes)[:-1], dtype=np.int32
        )
        self._starts = sizes_to_offsets(self._lengths)[:-1]

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the n-gram type, the hashes and the text index of each hash, for each kind of feature."""
        word_hashes = self._hashes(self._starts, self._lengths)
        text_indices = self._owners
        for ngram_type, offsets in enumerate(_NGRAM_OFFSETS):
            count = max(0, len(word_hashes) - offsets[-1])
            hashes = np.zeros(count, np.uint64)
            for offset in offsets:
                hashes = _splitmix64_finalize(
                    hashes + word_hashes[offset : offset + count]
                )
            in_same_text = text_indices[:count] == text_indices[offsets[-1] :]
            yield ngram_type, hashes[in_same_text], text_indices[:count][in_same_text]
        for length in _STEM_LENGTHS:
            has_stem = self._lengths >= length
            yield 0, _splitmix64_finalize(
                ~self._hashes(self._starts[has_stem], length)
            ), text_indices[has_stem]

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._totals[starts + lengths] - self._totals[starts]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
