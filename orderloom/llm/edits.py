"""Hash words and their single-character edits without materializing the edited strings.

The hash is a polynomial over code points, so the hash of each edit can be computed from prefix
sums in constant time, regardless of word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import get_bytes_and_offsets

# The SplitMix64 increment and its two multipliers. All are odd, so they are invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_INVERSE_BASE = np.uint64(pow(_BASE, -1, 2**64))


class Edits(NamedTuple):
    """A batch of edits that substitute ``letter`` at positions ``places`` in the words at ``rows``.

    An empty letter means deletion. ``keys`` holds the hashes of the edited words, which all have
    the same ``length``.
    """

    letter: str
    length: int
    rows: np.ndarray
    places: np.ndarray
    keys: np.ndarray


class EqualLengthWords:
    """A batch of non-empty words of equal length, stored as a matrix of code points."""

    def __init__(self, words: pa.Array) -> None:
        utf32_bytes = (
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le")
        )
        self._letters = np.frombuffer(utf32_bytes, "<u4").reshape(len(words), -1)
        self._length = self._letters.shape[1]
        self._powers = np.cumprod(np.full(self._length, _BASE, np.uint64))
        terms = self._letters * self._powers
        sums = np.cumsum(terms, axis=1)
        self._whole = sums[:, -1]
        self._before = sums - terms
        self._after = sums[:, -1:] - sums

    def keys(self) -> np.ndarray:
        """Return the hash of each word."""
        return _finalize_hash(self._whole, self._length)

    def edits(self, alphabet: Sequence[str]) -> Iterator[Edits]:
        """Yield all distinct deletions and all substitutions with a smaller ``alphabet`` letter.

        Insertions and substitutions with a larger letter are the inverses of these edits. For any
        two words at edit distance 1, exactly one therefore generates the other, exactly once.
        """
        is_first_of_run = np.ones(self._letters.shape, bool)
        is_first_of_run[:, 1:] = self._letters[:, 1:] != self._letters[:, :-1]
        indices = np.nonzero(is_first_of_run)
        new_length = self._length - 1
        deletion_sums = self._before[indices] + self._after[indices] * _INVERSE_BASE
        yield Edits("", new_length, *indices, _finalize_hash(deletion_sums, new_length))

        context_sums = self._before + self._after
        for letter in alphabet:
            rows, positions = indices = np.nonzero(self._letters > ord(letter))
            substitution_sums = context_sums[indices] + self._powers[
                positions
            ] * np.uint64(ord(letter))
            yield Edits(
                letter,
                self._length,
                rows,
                positions,
                _finalize_hash(substitution_sums, self._length),
            )


def _finalize_hash(sums: np.ndarray, length: int) -> np.ndarray:
    keys = sums + np.uint64(length)
    for multiplier in _MIXERS:
        keys ^= keys >> 30
        keys *= multiplier
    return keys ^ keys >> 31
