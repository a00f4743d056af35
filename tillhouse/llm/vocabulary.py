"""A byte-level BPE vocabulary that pre-tokenizes text for the encoder and decodes token ids back to text."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    sizes_to_offsets,
)
from tillhouse.llm.backtracking import BacktrackingEncoder

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 48
_SINGLE_WORD_PATTERN = r"\A ?(?:\pL+|[0-9]+)\z"
_NEVER_MATCH_PATTERN = r"[^\s\S]"

# Vocabulary files represent these bytes as their Latin-1 characters, and all others as characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _VISIBLE_BYTES), start=0x100)
)


def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by byte pair, marking a guaranteed word start at the first or second byte."""

    def byte_mask(pattern: bytes) -> np.ndarray:
        return np.array(
            [re.match(pattern, bytes([byte])) is not None for byte in range(256)]
        )

    # The four high bytes are the UTF-8 lead bytes of all non-ASCII whitespace.
    last_space = np.outer(byte_mask(rb"\s"), byte_mask(rb"[^\s\xc2\xe1\xe2\xe3]"))
    after_line_break = last_space & byte_mask(rb"[^ ]")[:, None]
    after_word = np.outer(
        byte_mask(rb"[A-Za-z0-9]"), byte_mask(rb"[^A-Za-z0-9\x80-\xff]")
    )
    return last_space.ravel(), (after_line_break | after_word).ravel()


_STARTS_AT_FIRST, _STARTS_AT_SECOND = _build_word_boundary_tables()


def find_unsupported_settings(config: dict) -> list[str]:
    """What a ``tokenizer.json`` asks for beyond plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    pre_tokenizer_settings = [
        pre_tokenizer.get(option)
        for option in ("type", "add_prefix_space", "use_regex")
    ]
    unsupported_by_section = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer_settings != ["ByteLevel", False, True],
        "added_tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    return [
        name
        for name, is_unsupported in unsupported_by_section.items()
        if is_unsupported
    ]


class Vocabulary:
    """Lookup tables for encoding and decoding, built from the contents of a ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        token_to_id = {
            _to_latin_1(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._encoder = BacktrackingEncoder(
            token_to_id, ([*map(_to_latin_1, merge)] for merge in merges)
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN})"
        )
        # Which characters are letters depends on the Unicode version, so use the library's own pre-tokenizer.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._remembered: dict[bytes, bytes] = {}

        id_to_bytes = {
            token_id: token.encode("latin-1") for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._specials.items()
        }
        table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._offset_table = to_binary_array(
            np.frombuffer(b"".join(table), np.uint8),
            sizes_to_offsets([*map(len, table)]),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, plus per-text offsets.

        Texts are split into roughly word-sized chunks. Each distinct chunk is encoded once, and cached if it repeats.
        """
        data, offsets = flatten_bytes(texts)
        chunk_offsets = self._chunk_offsets(texts, data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cached = pa.array(
            [*map(self._remembered.get, _to_object_array(chunks.dictionary))],
            pa.large_binary(),
        )
        misses = chunks.dictionary.filter(cached.is_null())
        encoded = self._encode_chunks(misses)
        self._remember(
            misses,
            encoded,
            np.bincount(chunks.indices)[_to_object_array(cached.is_null())] > 1,
        )
        ids, id_offsets = flatten_bytes(
            pc.replace_with_mask(cached, cached.is_null(), encoded).take(chunks.indices)
        )
        return ids.view("<i4"), id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._offset_table)))
        data, token_offsets = flatten_bytes(self._offset_table.take(valid_ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk. Most chunks are a single word and skip pre-tokenization."""
        texts = chunks.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, _SINGLE_WORD_PATTERN)
        needs_split = pc.or_(
            pc.invert(is_word), pc.match_substring_regex(texts, self._special.pattern)
        )
        split_chunks = [
            self._words(text) for text in _to_object_array(texts.filter(needs_split))
        ]
        words = [word for chunk in split_chunks for word in chunk]
        ids, offsets = self._encoder.encode(
            *flatten_bytes(
                pa.array([word_bytes for word_bytes, _ in words], pa.binary())
            )
        )
        special_indices = [
            index
            for index, (_, special_id) in enumerate(words)
            if special_id is not None
        ]
        ids[offsets[special_indices]] = [words[index][1] for index in special_indices]
        split_chunk_ids = to_binary_array(
            ids, offsets[sizes_to_offsets([*map(len, split_chunks)])]
        )
        single_word_ids = to_binary_array(
            *self._encoder.encode(*flatten_bytes(pc.if_else(needs_split, b"", chunks)))
        )
        return pc.replace_with_mask(single_word_ids, needs_split, split_chunk_ids)

    def _words(self, text: str) -> list[tuple[bytes, int | None]]:
        """Pre-tokenize text into (bytes, None) for each word and (placeholder byte, id) for each special token."""
        words = []
        for part in self._special.split(text):
            if part in self._specials:
                words.append((b" ", self._specials[part]))
            else:
                words.extend(
                    (_to_latin_1(word).encode("latin-1"), None)
                    for word, _ in self._split_words(part)
                )
        return words

    def _remember(
        self, chunks: pa.Array, encoded: pa.Array, is_repeated: np.ndarray
    ) -> None:
        if len(self._remembered) >= _MAX_CACHED_CHUNKS:
            self._remembered.clear()
        cacheable = is_repeated & (byte_sizes(chunks) <= _MAX_CACHED_CHUNK_LENGTH)
        self._remembered.update(
            zip(
                _to_object_array(chunks.filter(cacheable)),
                _to_object_array(encoded.filter(cacheable)),
            )
        )

    def _chunk_offsets(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets that preserve tokenization. Special tokens stay intact, with preceding whitespace."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pairs)] = _STARTS_AT_FIRST.take(pairs)
        is_boundary[1 : len(pairs) + 1] |= _STARTS_AT_SECOND.take(pairs)
        # A text's last byte is paired with the first byte of the next text, so that pair cannot indicate a boundary.
        is_boundary[offsets[1:] - 1] = False
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._special.pattern)
        ).to_pylist():
            for match in re.compile(self._special.pattern.encode()).finditer(
                data, offsets[row], offsets[row + 1]
            ):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _to_latin_1(spelling: str) -> str:
    return spelling.translate(_CHAR_TO_BYTE)


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
