"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

A *probe* is a window of an item's words, represented as a set of shingles. It matches a document
span of the same length if the span meets the containment threshold. A matching span can miss only
a few shingles, so it must contain one of the rarest few, the *prefix* (Chaudhuri et al., 2006).
Joining only on prefixes keeps high-frequency phrases out of the join.

The corpus is scanned once. A Bloom filter reduces it to short excerpts around shingles that may be
in the benchmark, so full documents are not shuffled and the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    find_segment_indices,
    sanitize_text,
)
from orderloom.llm.bloom import BloomFilter
from orderloom.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    TokenizedTexts,
    hash_shingles,
)
from orderloom.operators.frames import attach
from orderloom.operators.skew import NO_HOT_GROUPS, detect_hot_groups, salted_join
from orderloom.scratch import materialize

# Each excerpt covers the hits within this many probe lengths, regardless of document length.
_EXCERPT_PROBES = 8

_SCAN_SCHEMA = """
    doc_id long, n_words long,
    excerpts array<struct<
        excerpt_id: long, start: long, words: string, length: int,
        hits: array<struct<place: int, shingle: long, hits_nearby: int>>
    >>
"""


@dataclass(frozen=True)
class Overlaps:
    """The three DataFrames returned by ``find_overlaps``.

    ``matches`` has ``doc_id``, ``probe_id``, the span's ``start`` and ``end`` word offsets, its
    ``containment`` and a ``verbatim`` flag. ``items`` maps ``probe_id`` to ``item_id``.
    ``lengths`` has ``doc_id`` and ``n_words`` for every document row.
    """

    matches: DataFrame
    items: DataFrame
    lengths: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int | None = 13,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> Overlaps:
    """Find all spans in ``docs`` that match a probe from ``benchmark`` (``item_id``, ``text``).

    Probes are sliding windows of ``window_words`` words. An item is a single probe if it is shorter
    than that or if ``window_words`` is None. Words are sequences of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased.

    Set ``min_containment`` to 1 if only verbatim matches matter. The prefix is then just the
    probe's rarest shingle. At lower thresholds, a document that quotes an opening shared by many
    items gets a near match with each of them.

    Null and empty texts have no words and never match. Texts are never truncated.
    Duplicate items count once. Rows with the same ``doc_id``, including null, share their matches.
    Other columns are ignored, and there are no matches if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    item_probes = _build_item_probes(benchmark, window_words, shingle_words)
    min_overlap = F.ceil(F.size("shingles") * min_containment - 1e-9).cast("int")
    probes = materialize(
        item_probes.drop("item_id").distinct().withColumn("needed", min_overlap)
    )
    scanned_docs = materialize(
        _scan_documents(select_id_and_text(docs), probes, shingle_words)
    )
    excerpts = scanned_docs.select("doc_id", F.inline("excerpts"))

    candidates = _find_candidates(excerpts, probes, shingle_words)
    candidates = attach(
        candidates, probes.select("probe_id", "probe", "needed"), "probe_id"
    )
    candidates = attach(
        candidates, excerpts.drop("hits", "length"), ["doc_id", "excerpt_id"]
    )
    verified = map_batches(
        candidates,
        partial(_verify_candidates, shingle_words),
        "doc_id long, probe_id binary, "
        "found array<struct<start: long, end: long, containment: double, verbatim: boolean>>",
    )
    matches = materialize(
        verified.select("doc_id", "probe_id", F.inline("found")).distinct()
    )
    return Overlaps(
        matches,
        item_probes.select("probe_id", "item_id"),
        scanned_docs.drop("excerpts"),
    )


def contamination(overlaps: Overlaps, max_words_per_hit: int = 20) -> DataFrame:
    """Compute benchmark contamination metrics for each document row.

    ``n_hit`` counts the words covered by a verbatim match, and ``n_near`` those by any match.
    ``item_ids`` lists the ``n_items`` verbatim-matched IDs as sorted strings, excluding nulls, and
    ``items_sha256`` hashes the comma-joined list. A document is ``contaminated`` if it has hits
    and they make up at least ``1 / max_words_per_hit`` of its words.
    """
    is_verbatim = F.col("verbatim")
    span = F.struct("start", "end")
    coverage = overlaps.matches.groupBy("doc_id").agg(
        _count_covered_words(F.collect_set(F.when(is_verbatim, span))).alias("n_hit"),
        _count_covered_words(F.collect_set(span)).alias("n_near"),
    )
    n_hit = F.zeroifnull("n_hit")
    match_stats = attach(coverage, _collect_matched_items(overlaps), "doc_id", "left")
    return attach(overlaps.lengths, match_stats, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.zeroifnull("n_near").alias("n_near"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (max_words_per_hit * n_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
        F.zeroifnull("n_items").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
    )


def _collect_matched_items(overlaps: Overlaps) -> DataFrame:
    """Return each document's verbatim-matched items, aggregating once per distinct probe set."""
    probe_ids = F.sort_array(F.collect_set("probe_id")).alias("probes")
    doc_probes = overlaps.matches.where("verbatim").groupBy("doc_id").agg(probe_ids)
    doc_probes = materialize(
        doc_probes.withColumn("passage", F.sha2(F.to_json("probes"), 256))
    )
    passage_probes = doc_probes.select(
        "passage", F.explode("probes").alias("probe_id")
    ).distinct()
    item_ids = F.sort_array(F.collect_set("item_id"))
    by_passage = attach(passage_probes, overlaps.items.distinct(), "probe_id").groupBy(
        "passage"
    )
    passage_items = by_passage.agg(
        item_ids.alias("item_ids"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
    )
    return attach(doc_probes.drop("probes"), passage_items, "passage")


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        added_words = max_end - F.greatest(acc.reached, span.start)
        return F.struct(
            max_end.alias("reached"), (acc.words + added_words).alias("words")
        )

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("reached"), zero.alias("words"))
    return F.aggregate(F.sort_array(spans), initial, merge_span, lambda acc: acc.words)


def _build_item_probes(
    benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    probe_arrays = map_batches(
        items,
        partial(_split_items_into_probes, window_words, shingle_words),
        "item_id string, probes array<struct<probe: string, length: int, shingles: array<long>>>",
    )
    probes = probe_arrays.select("item_id", F.inline("probes"))
    return materialize(probes.withColumn("probe_id", F.unhex(F.sha2("probe", 256))))


def _split_items_into_probes(
    window_words: int | None, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    words = TokenizedTexts.of(batch["text"], LOWERCASE_PUNCTUATION_TABLE)
    word_hashes = words.hashes()

    def iter_probes(start: int, end: int) -> Iterator[tuple[str, int, list[int]]]:
        length = min(end - start, window_words or end - start)
        width = min(length, shingle_words)
        item_words = words.phrase(start, end).split(" ")
        hashes = hash_shingles(word_hashes[start:end], width).tolist()
        for offset in range(len(item_words) - length + 1):
            probe = item_words[offset : offset + length]
            hash_by_shingle = dict(
                zip(_shingles(probe, width), hashes[offset : offset + length])
            )
            yield " ".join(probe), length, list(hash_by_shingle.values())

    bounds = zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist())
    probes = [
        list(iter_probes(start, end)) if end > start else [] for start, end in bounds
    ]
    return {"item_id": batch["item_id"], "probes": probes}


def _scan_documents(
    docs: DataFrame, probes: DataFrame, shingle_words: int
) -> DataFrame:
    shingles = probes.select("length", F.explode("shingles").alias("shingle"))
    count, max_length, widths = shingles.agg(
        F.approx_count_distinct("shingle"),
        F.max("length"),
        F.collect_set(F.least("length", F.lit(shingle_words))),
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shingles, "shingle", count)
    )
    return map_batches(
        docs, partial(_extract_excerpts, bloom, widths, max_length or 1), _SCAN_SCHEMA
    )


def _extract_excerpts(
    known: Broadcast[BloomFilter],
    widths: Sequence[int],
    longest: int,
    batch: pa.RecordBatch,
) -> Columns:
    words = TokenizedTexts.of(batch["text"], LOWERCASE_PUNCTUATION_TABLE)
    word_hashes = words.hashes()
    offsets = words.firsts
    hits = []
    for width in widths:
        hashes = hash_shingles(word_hashes, width)
        positions = known.value.likely_members(hashes)
        positions = positions[
            positions + width <= offsets[find_segment_indices(offsets, positions) + 1]
        ]
        rows = find_segment_indices(offsets, positions)
        radius = longest - width
        nearby_counts = positions.searchsorted(
            positions + radius, "right"
        ) - positions.searchsorted(positions - radius)
        excerpt_ids = (positions - offsets[rows]) // (_EXCERPT_PROBES * longest)
        hits += np.column_stack(
            [rows, excerpt_ids, positions, hashes[positions], nearby_counts]
        ).tolist()

    excerpts: list[list[tuple]] = [[] for _ in range(len(batch))]
    for (row, excerpt_id), group in groupby(sorted(hits), key=lambda hit: hit[:2]):
        excerpt_hits = [hit[2:] for hit in group]
        start = max(offsets[row], excerpt_hits[0][0] - longest + 1)
        end = min(offsets[row + 1], excerpt_hits[-1][0] + longest)
        relative_hits = [
            (pos - start, shingle, count) for pos, shingle, count in excerpt_hits
        ]
        excerpts[row].append(
            (
                excerpt_id,
                start - offsets[row],
                words.phrase(start, end),
                end - start,
                relative_hits,
            )
        )
    return {"doc_id": batch["doc_id"], "n_words": words.counts, "excerpts": excerpts}


def _find_candidates(
    excerpts: DataFrame, probes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return prefix hit positions per excerpt and probe, after length and positional filtering."""
    hits = excerpts.select("doc_id", "excerpt_id", "length", F.inline("hits"))
    min_words = F.col("needed") + F.least("length", F.lit(shingle_words)) - 1
    probe_shingles = probes.select(
        "probe_id",
        "needed",
        min_words.alias("least_words"),
        (F.size("shingles") - F.col("needed") + 1).alias("prefix_size"),
        F.explode("shingles").alias("shingle"),
    )
    frequency_window = Window.partitionBy("probe_id").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    prefixes = (
        attach(probe_shingles, hits.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rarity", F.row_number().over(frequency_window))
        .where((F.col("rarity") <= F.col("prefix_size")) & F.col("count").isNotNull())
    )
    is_long_enough = F.col("length") >= F.col("least_words")
    # A span covering this position can only include hits within one probe length of it.
    has_enough_hits = F.col("hits_nearby") >= F.col("needed")
    joined = salted_join(
        hits, prefixes, "shingle", detect_hot_groups(hits, "shingle"), NO_HOT_GROUPS
    )
    candidates = joined.where(is_long_enough & has_enough_hits)
    positions = F.collect_set("place").alias("places")
    return candidates.groupBy("doc_id", "excerpt_id", "probe_id").agg(positions)


def _verify_candidates(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    column_names = ("start", "words", "probe", "needed", "places")
    candidates = zip(*(batch[name].to_pylist() for name in column_names))
    matches = [
        list(_find_matching_spans(shingle_words, *candidate))
        for candidate in candidates
    ]
    return {"doc_id": batch["doc_id"], "probe_id": batch["probe_id"], "found": matches}


def _find_matching_spans(
    shingle_words: int,
    offset: int,
    excerpt: str,
    probe_text: str,
    min_overlap: int,
    positions: list[int],
) -> Iterator[tuple[int, int, float, bool]]:
    """Slide a probe-sized window over ``positions``, matching on actual words instead of hashes."""
    words = excerpt.split(" ")
    probe = probe_text.split(" ")
    width = min(len(probe), shingle_words)
    probe_shingles = set(_shingles(probe, width))
    window_size = len(probe) - width + 1
    low = max(0, min(positions) - window_size + 1)
    high = min(max(positions), max(0, len(words) - len(probe)))
    doc_shingles = _shingles(words[low : high + len(probe)], width)
    for start in range(low, high + 1):
        overlap = len(
            probe_shingles.intersection(
                doc_shingles[start - low : start - low + window_size]
            )
        )
        if overlap >= min_overlap:
            span = words[start : start + len(probe)]
            span_start = offset + start
            yield span_start, span_start + len(span), overlap / len(
                probe_shingles
            ), span == probe


def _shingles(words: list[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*[words[offset:] for offset in range(width)]))
