"""Tokenize batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import get_bytes_and_offsets

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables for tokenization. Each lowercases A-Z and maps every delimiter to a space.
LOWERCASE_WHITESPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
LOWERCASE_PUNCTUATION_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)
# Splits on whitespace but preserves case.
CASE_PRESERVING_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``joined`` holds each word followed by one space, and ``starts`` their offsets in it. ``firsts``
    holds the index of each text's first word. Both arrays have an extra entry marking the end.
    ``origins`` holds each word's byte offset in the input, with one separator byte after each text.
    """

    joined: bytes
    starts: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        data, offsets = get_bytes_and_offsets(texts)
        normalized = (
            np.insert(data, offsets[1:], _SPACE).tobytes().translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != _SPACE
        follows_word = np.roll(in_word, 1)
        source_offsets = np.flatnonzero(in_word > follows_word)
        joined = data[in_word | follows_word]
        starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        first_word_indices = np.searchsorted(
            source_offsets, offsets + np.arange(len(offsets))
        )
        return cls(joined.tobytes(), starts, first_word_indices, source_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def phrase(self, start: int, end: int) -> str:
        """Return the words from ``start`` (inclusive) to ``end`` (exclusive), joined by spaces."""
        return self.joined[self.starts[start] : self.starts[end] - 1].decode()

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes."""
        windows = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = _mix_bits(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tails = windows[starts[long_idx] + lengths[long_idx] - 8]
        hashes[long_idx] = _mix_bits(
            hashes[long_idx] + lengths[long_idx].astype(np.uint64) + tails
        )
        return hashes


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` consecutive words, indexed by its first word."""
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    hashes = np.full(num_shingles, shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    return _mix_bits(hashes).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
