"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A word and its 23 neighbours decode to at most six codewords. Two words that differ in at
most two bits have a neighbour in common, so they share one of those codewords.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0xC75
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NEARBY_CODEWORD_COUNT = 6

# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word. The nearest comes first and is also used as padding."""
    check_bits, corrections = _tables()
    data_bits = words >> _CHECK_BITS
    syndromes = words & ((1 << _CHECK_BITS) - 1) ^ check_bits[data_bits]
    return data_bits[:, None] ^ corrections[syndromes]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that fingerprints within ``max_distance`` bits share a key.

    A key concatenates the codeword indices of several segments, at most one of which comes from a
    neighbour. This tolerates two differing bits across those segments. Up to distance 2, all three
    segments are concatenated, giving at most 16 keys of 36 bits. Up to distance 4, the pigeonhole
    principle guarantees that some pair of segments differs in at most two bits, so keys are
    generated for each pair.
    """
    indices = [
        nearby_codewords(
            (fingerprints >> offset & ((1 << width) - 1)) << (_WORD_BITS - width)
        )
        for offset, width in _SEGMENTS
    ]
    rows, keys = [], []
    for table, segments in enumerate(
        combinations(range(3), 3 if max_distance <= 2 else 2)
    ):
        base_keys = (
            sum(indices[s][:, 0] << s * _INDEX_BITS for s in segments)
            | table << 3 * _INDEX_BITS
        )
        rows.append(np.arange(len(base_keys)))
        keys.append(base_keys)
        for segment in segments:
            xor_masks = indices[segment] ^ indices[segment][:, :1]
            row, column = np.nonzero(xor_masks)
            rows.append(row)
            keys.append(
                base_keys[row] ^ xor_masks[row, column] << segment * _INDEX_BITS
            )
    return np.concatenate(rows), np.concatenate(keys)


def bit_patterns(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``max_set_bits`` bits set."""
    position_sets = (
        p
        for count in range(max_set_bits + 1)
        for p in combinations(range(width), count)
    )
    return [sum(1 << position for position in positions) for positions in position_sets]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build per-index check bits and per-syndrome XOR masks mapping data bits to nearby indices."""
    errors = {_syndrome(error): error for error in bit_patterns(_WORD_BITS, 3)}
    flips = [(flip, _syndrome(flip)) for flip in bit_patterns(_WORD_BITS, 1)]
    corrections = []
    for syndrome in range(1 << _CHECK_BITS):
        masks = [
            (flip ^ errors[syndrome ^ flip_syndrome]) >> _CHECK_BITS
            for flip, flip_syndrome in flips
        ]
        corrections.append(
            [*dict.fromkeys(masks), *masks[:1] * _NEARBY_CODEWORD_COUNT][
                :_NEARBY_CODEWORD_COUNT
            ]
        )
    check_bits = [_syndrome(index << _CHECK_BITS) for index in range(1 << _INDEX_BITS)]
    return np.array(check_bits), np.array(corrections)


def _syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _GENERATOR.bit_length())
    return word
