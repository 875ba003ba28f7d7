"""Fuzzy matching of short license notices, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. The edits cannot affect all of them, so
every match contains at least one exact seed. A single Aho-Corasick pass finds the seeds, and only
the few words around each hit are verified with the regex library's fuzzy matching.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderloom.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    find_segment_indices,
    get_bytes_and_offsets,
)
from orderloom.llm.words import LOWERCASE_PUNCTUATION_TABLE, TokenizedTexts

_MAX_BYTES_PER_CHAR = 4

_NOTICES_SCHEMA = """
    doc_id long, n_words long,
    notices array<struct<
        word: long, start: long, end: long, label: string, phrase: string, edits: int, text: string
    >>
"""


@dataclass(frozen=True)
class Notice:
    """A lowercase, single-spaced ``phrase`` with its label and maximum edit distance."""

    phrase: str
    label: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        encoded = self.phrase.encode()
        if encoded.translate(LOWERCASE_PUNCTUATION_TABLE).split() != encoded.split(
            b" "
        ):
            raise ValueError(
                f"Not lower-case words with single spaces: {self.phrase!r}"
            )
        if not 0 <= self.max_edits < len(self.phrase) // 2:
            raise ValueError(
                f"{self.phrase!r} is too short for {self.max_edits} edits."
            )


# Common license phrases. Short ones must match exactly, since one edit could give another license.
NOTICES = (
    Notice("cc by", "cc-by"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("general public license", "gpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("apache license", "apache", 1),
    Notice("bsd license", "bsd", 1),
    Notice("mit license", "mit", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("public domain", "public-domain", 1),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words`` and all matched ``notices``, in text order.

    A match is a span of whole words, compared ignoring ASCII case and punctuation. It includes the
    index of its first ``word``, its ``start`` and ``end`` offsets in code points, the matched
    ``text``, and the ``label``, ``phrase`` and ``edits``. Every exact match is reported. Fuzzy
    matches that overlap another match of the same notice are resolved by lowest edit distance,
    then by earliest position.

    Produces one output row per input row, with no shuffle. Null and empty texts have no words and
    no notices. Null ids pass through, other columns are ignored, and empty input returns no rows.
    """
    return map_batches(
        select_id_and_text(docs), partial(_scan_batch, tuple(notices)), _NOTICES_SCHEMA
    )


def _scan_batch(notices: tuple[Notice, ...], batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"], LOWERCASE_PUNCTUATION_TABLE)
    matches_by_row = defaultdict(list)
    for first, end, edits, notice_idx in sorted(_find_best_matches(words, notices)):
        matches_by_row[find_segment_indices(words.firsts, first)].append(
            (first, end, edits, notices[notice_idx])
        )

    data, offsets = get_bytes_and_offsets(batch["text"])
    results: list[list[tuple]] = [[] for _ in range(len(batch))]
    for row, matches in matches_by_row.items():
        text = data[offsets[row] : offsets[row + 1]].tobytes()
        row_offset = offsets[row] + row
        byte_cursor, char_start = 0, 0
        for first, end, edits, notice in matches:
            byte_start = words.origins[first] - row_offset
            byte_end = (
                words.origins[end - 1]
                - row_offset
                + words.starts[end]
                - words.starts[end - 1]
                - 1
            )
            byte_cursor, char_start = byte_start, char_start + len(
                text[byte_cursor:byte_start].decode()
            )
            matched_text = text[byte_start:byte_end].decode()
            word_idx = first - words.firsts[row]
            location = (word_idx, char_start, char_start + len(matched_text))
            results[row].append(
                (*location, notice.label, notice.phrase, edits, matched_text)
            )
    return {"doc_id": batch["doc_id"], "n_words": words.counts, "notices": results}


def _find_best_matches(
    words: TokenizedTexts, notices: tuple[Notice, ...]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (first word index, end word index, edit distance, notice index) for each match."""
    verified = []
    for first, end, notice_idx in set(_find_candidates(words, notices)):
        edits = _bounded_edit_distance(notices[notice_idx], words.phrase(first, end))
        if edits is not None:
            verified.append((edits, first, end, notice_idx))
    covered_words: dict[int, set[int]] = defaultdict(set)
    for edits, first, end, notice_idx in sorted(verified):
        if edits == 0 or covered_words[notice_idx].isdisjoint(range(first, end)):
            covered_words[notice_idx].update(range(first, end))
            yield first, end, edits, notice_idx


def _find_candidates(
    words: TokenizedTexts, notices: tuple[Notice, ...]
) -> Iterator[tuple[int, int, int]]:
    """Yield word spans that start and end near the notice boundaries implied by a seed hit."""
    seed_hits = (
        _build_seed_automaton(notices).iter(words.joined.decode("latin-1"))
        if notices
        else ()
    )
    for last_byte, entries in seed_hits:
        row = find_segment_indices(
            words.firsts, find_segment_indices(words.starts, last_byte)
        )
        word_offset = int(words.firsts[row])
        starts = words.starts[word_offset : words.firsts[row + 1] + 1]
        for notice_idx, prefix_bytes, suffix_bytes, tolerance in entries:
            start = last_byte + 1 - prefix_bytes
            end = last_byte + 2 + suffix_bytes
            bounds = (
                start - tolerance,
                start + tolerance + 1,
                end - tolerance,
                end + tolerance + 1,
            )
            first_lo, first_hi, end_lo, end_hi = starts.searchsorted(bounds).tolist()
            for first in range(first_lo, first_hi):
                for stop in range(max(first + 1, end_lo), end_hi):
                    yield word_offset + first, word_offset + stop, notice_idx


@cache
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build a byte-level Aho-Corasick automaton over the seeds.

    Each seed maps to entries of (notice index, phrase bytes up to the end of the seed, phrase bytes
    after it, tolerance in bytes).
    """
    entries_by_seed = defaultdict(list)
    for notice_idx, notice in enumerate(notices):
        phrase, seed_count = notice.phrase, notice.max_edits + 1
        tolerance = notice.max_edits * _MAX_BYTES_PER_CHAR
        for start, end in pairwise(
            len(phrase) * i // seed_count for i in range(seed_count + 1)
        ):
            entry = (
                notice_idx,
                len(phrase[:end].encode()),
                len(phrase[end:].encode()),
                tolerance,
            )
            entries_by_seed[phrase[start:end].encode().decode("latin-1")].append(entry)
    automaton = ahocorasick.Automaton()
    for seed, entries in entries_by_seed.items():
        automaton.add_word(seed, entries)
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=65_536)
def _bounded_edit_distance(notice: Notice, candidate: str) -> int | None:
    """Return the edit distance from the phrase to ``candidate``, or None if above ``max_edits``."""
    for edits in range(abs(len(candidate) - len(notice.phrase)), notice.max_edits + 1):
        if regex.fullmatch(
            f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}", candidate
        ):
            return edits
    return None
