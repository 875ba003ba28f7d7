"""Detect periodic runs in text tiles, one octave (power-of-two range) of periods at a time.

Word ``i`` *matches* under period ``q`` if it equals word ``i + q``. A run is a contiguous sequence
of matches whose minimum length grows with its period. Each octave can therefore space its
*boundaries* further apart than the previous one and still have one in every run. Z-functions at a
boundary give the surrounding matches for all periods at once (Main and Lorentz, 1984).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.batches import index_ranges

_SPOT_CHECKS = 8


class Fragment(NamedTuple):
    """A word range ``[start, end)`` in which every word matches under ``period``."""

    period: int
    start: int
    end: int


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` repeats of the period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2.")

    def octave(self, min_period: int) -> PeriodOctave:
        """Return the octave that starts at ``min_period``."""
        min_matches = max(
            (self.min_repeats - 1) * min_period, self.min_words - (2 * min_period - 1)
        )
        return PeriodOctave(min_period, min_matches)

    def octaves(self, num_words: int) -> list[PeriodOctave]:
        """Return all octaves in which a text of ``num_words`` words can contain a run."""
        return [
            self.octave(1 << bit)
            for bit in range((num_words // self.min_repeats).bit_length())
        ]


@dataclass(frozen=True)
class PeriodOctave:
    """The periods in ``[lowest, 2 * lowest)``, whose runs have at least ``matches`` matches.

    Every run contains a boundary (a multiple of ``stride``) that starts ``lead`` or more matches.
    """

    lowest: int
    matches: int

    @property
    def lead(self) -> int:
        return (self.matches + 1) // 2

    @property
    def stride(self) -> int:
        return self.matches - self.lead + 1

    @property
    def reach(self) -> int:
        """Number of words in a tile after its last boundary. One stride precedes the first."""
        return self.matches + 2 * self.lowest

    def promising(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of each candidate boundary, in order.

        A boundary is a candidate if its lead passes a few spot checks. ``word_ids`` holds the
        concatenated word ids of several texts, and ``offsets`` the start of each text.
        """
        counts = np.maximum(
            (np.diff(offsets) - self.lowest - self.lead) // self.stride + 1, 0
        )
        counts[np.diff(offsets) < self.lowest + self.matches] = 0
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = self.stride * index_ranges(np.zeros_like(counts), counts)
        starts = offsets[text_indices] + positions

        windows = sliding_window_view(np.pad(word_ids, (0, self.lowest)), self.lowest)
        candidates, period_offsets = np.nonzero(
            windows[starts + self.lowest] == word_ids[starts, None]
        )
        repeat_starts = starts[candidates] + self.lowest + period_offsets
        is_valid = repeat_starts + self.lead <= offsets[text_indices[candidates] + 1]
        for step in range(self.lead - 1, 0, -max(1, self.lead // _SPOT_CHECKS)):
            candidates = candidates[is_valid]
            repeat_starts = repeat_starts[is_valid]
            is_valid = (
                word_ids[starts[candidates] + step] == word_ids[repeat_starts + step]
            )
        candidates = np.unique(candidates[is_valid])
        return text_indices[candidates], positions[candidates]

    def solve(
        self, tile: Sequence[int], boundaries: Sequence[int]
    ) -> Iterator[Fragment]:
        """Yield the fragments around ascending ``boundaries``, in time linear in the tile size."""
        open_fragments: dict[int, Fragment] = {}
        for boundary in boundaries:
            for fragment in self._around(tile, boundary):
                previous = open_fragments.get(fragment.period, fragment)
                if previous.end < fragment.start:
                    yield previous
                    previous = fragment
                open_fragments[fragment.period] = previous._replace(end=fragment.end)
        yield from open_fragments.values()

    def _around(self, tile: Sequence[int], boundary: int) -> Iterator[Fragment]:
        forward_z = z_function(tile[boundary : boundary + self.reach], 2 * self.lowest)
        # Match backwards from the boundary against the words one period later.
        low = max(0, boundary - self.stride)
        high = boundary + len(forward_z)
        reversed_words = [*tile[low:boundary][::-1], None, *tile[low:high][::-1]]
        boundary_index = high - low + 1
        backward_z = z_function(reversed_words, boundary_index - self.lowest + 1)
        shortest_period = 1
        for period in range(self.lowest, len(forward_z)):
            if forward_z[period] < self.lead:
                continue
            while shortest_period + forward_z[shortest_period] < period:
                shortest_period += 1
            # Skip multiples of a shorter period, since those words belong to that period's run.
            if shortest_period == period or period % shortest_period:
                start = boundary - backward_z[boundary_index - period]
                yield Fragment(period, start, boundary + forward_z[period])


def z_function(values: Sequence, count: int) -> list[int]:
    """Return the common prefix length of ``values`` and each of its first ``count`` suffixes."""
    size = len(values)
    lengths, left, right = [size] * min(1, size), 0, 0
    for i in range(1, min(count, size)):
        length = min(right - i, lengths[i - left]) if i < right else 0
        while i + length < size and values[length] == values[i + length]:
            length += 1
        if i + length > right:
            left, right = i, i + length
        lengths.append(length)
    return lengths
