"""Detect and collapse periodic runs, such as repetition loops in generated text.

Each document is exploded into overlapping tiles for each octave of periods. Tiles are distributed
across tasks and processed independently, so a very large document does not create a straggler. The
resulting fragments are shuffled by document and period, then merged into maximal runs.

A cheap prefilter skips tiles that cannot contain a run. Most documents produce no tiles and are
processed within their input partition, so only candidate texts are materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Columns,
    binary_array,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
)
from orderloom.llm.run_tiles import PeriodOctave, RunRule
from orderloom.llm.words import CASE_PRESERVING_TABLE, TokenizedTexts
from orderloom.operators.frames import get_shuffle_partitions, estimate_task_count
from orderloom.scratch import materialize_with_metrics

_RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
_COLLAPSED_SCHEMA = f"doc_id long, n_words long, runs {_RUNS_TYPE}, collapsed string"
# A tile's words are stored as 32-bit ids. They are likely to be periodic, so they compress well.
_CANDIDATE_SCHEMA = """
    doc_id long, text string,
    tiles array<struct<lowest: int, origin: int, size: int, words: binary, boundaries: array<int>>>
"""
_CODEC = "zstd"
_TASK_WORDS = 2_000_000
_TASKS_PER_PARTITION = 8


def collapse_runs(
    docs: DataFrame, rule: RunRule = RunRule(), *, tile_words: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row of ``docs``.

    Words are split on ASCII whitespace and compared exactly. A run is a periodic span that
    satisfies ``rule`` and cannot be extended in either direction; ``period`` is its smallest period.
    Runs may overlap and are sorted by ``start``, then period. The collapsed text drops every word
    after the first period of any run and joins the remaining words with single spaces.

    A tile spans about ``tile_words`` words, or a few times its period if that is larger. Tile size
    does not affect the result. Processing n words takes O(n log n) time.

    Null and empty texts have no words or runs, and long texts are not truncated. Rows are processed
    independently, so null ids and duplicate rows are preserved. Other columns are ignored, and empty
    input produces no rows.
    """
    texts = select_id_and_text(docs)
    tiled = map_batches(
        texts, partial(_tile_candidates, rule, tile_words), _CANDIDATE_SCHEMA
    )
    # Once materialized, this surrogate key is stable and unique even for duplicate and null ids.
    keyed = tiled.withColumn("suspect", F.monotonically_increasing_id())
    tiled_words = F.aggregate(
        "tiles.size", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    candidates, metrics = materialize_with_metrics(keyed, words=F.sum(tiled_words))

    # Tiles are small in bytes but expensive to process, so scale the task count by their word count.
    max_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    num_tasks = max(
        estimate_task_count(candidates),
        min(max_tasks, (metrics["words"] or 0) // _TASK_WORDS),
    )
    tiles = candidates.select("suspect", F.inline("tiles"))
    tile_fragments = map_batches(
        tiles.repartition(num_tasks, "suspect", "lowest", "origin"),
        partial(_find_tile_fragments, rule),
        "suspect long, fragments array<struct<period: long, start: long, end: long>>",
    )
    runs = _merge_fragments(
        tile_fragments.select("suspect", F.inline("fragments")), rule
    )

    empty_runs = F.array().cast(_RUNS_TYPE)
    with_runs = candidates.join(runs, "suspect", "left").withColumn(
        "runs", F.coalesce("runs", empty_runs)
    )
    collapsed = map_batches(
        with_runs.select("doc_id", "text", "runs"), _collapse_batch, _COLLAPSED_SCHEMA
    )
    return map_batches(
        texts, partial(_process_non_candidates, rule), _COLLAPSED_SCHEMA
    ).union(collapsed)


def _merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Merge overlapping or adjacent fragments into ``runs``, omitting candidates with no runs."""
    window = Window.partitionBy("suspect", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    start, period = F.min("start"), F.col("period")
    return (
        fragments.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("suspect", "period", "run")
        .agg(start.alias("start"), (F.max("end") - start + period).alias("length"))
        .where(
            F.col("length")
            >= F.greatest(F.lit(rule.min_words), rule.min_repeats * period)
        )
        .groupBy("suspect")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias(
                "runs"
            )
        )
    )


def _word_ids(words: TokenizedTexts) -> np.ndarray:
    """Dictionary-encode the words. Unlike hashes, these ids cannot collide and create false runs."""
    word_array = binary_array(pa.py_buffer(words.joined), words.starts)
    return word_array.dictionary_encode().indices.to_numpy()


def _find_candidates_by_octave(
    rule: RunRule, words: TokenizedTexts, word_ids: np.ndarray
) -> Iterator[tuple[PeriodOctave, np.ndarray, np.ndarray]]:
    for octave in rule.octaves(int(words.counts.max())):
        yield octave, *octave.promising(word_ids, words.firsts)


def _tile_candidates(rule: RunRule, tile_words: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    word_ids, tiles = _word_ids(words), {}
    for octave, rows, positions in _find_candidates_by_octave(rule, words, word_ids):
        matches = zip(rows.tolist(), positions.tolist())
        for (row, _), tile_matches in groupby(
            matches, lambda pair: (pair[0], pair[1] // tile_words)
        ):
            boundaries = np.array([position for _, position in tile_matches])
            origin = max(0, boundaries[0] - octave.stride)
            doc_word_ids = word_ids[words.firsts[row] : words.firsts[row + 1]]
            tile_word_ids = doc_word_ids[origin : boundaries[-1] + octave.reach]
            compressed = pa.compress(tile_word_ids, _CODEC, asbytes=True)
            tile = (
                octave.lowest,
                origin,
                len(tile_word_ids),
                compressed,
                (boundaries - origin).tolist(),
            )
            tiles.setdefault(row, []).append(tile)
    candidates = batch.take(pa.array(list(tiles), pa.int64()))
    return {
        "doc_id": candidates["doc_id"],
        "text": candidates["text"],
        "tiles": list(tiles.values()),
    }


def _find_tile_fragments(rule: RunRule, batch: pa.RecordBatch) -> Columns:
    def find_fragments(
        lowest: int, origin: int, size: int, words: bytes, boundaries: list[int]
    ) -> list:
        word_ids = np.frombuffer(
            pa.decompress(words, 4 * size, _CODEC), np.int32
        ).tolist()
        fragments = rule.octave(lowest).solve(word_ids, boundaries)
        return [
            (period, origin + start, origin + end) for period, start, end in fragments
        ]

    tiles = batch.drop_columns("suspect").to_pylist()
    return {
        "suspect": batch["suspect"],
        "fragments": [find_fragments(**tile) for tile in tiles],
    }


def _process_non_candidates(rule: RunRule, batch: pa.RecordBatch) -> Columns:
    """Build the output for rows that ``_tile_candidates`` skips.

    Both functions classify a text using only its own words, so they agree regardless of batching.
    """
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    is_non_candidate = np.ones(len(batch), bool)
    for _, rows, _ in _find_candidates_by_octave(rule, words, _word_ids(words)):
        is_non_candidate[rows] = False
    texts = _to_trimmed_strings(pa.py_buffer(words.joined), words.starts[words.firsts])
    return {
        "doc_id": batch["doc_id"].filter(is_non_candidate),
        "n_words": words.counts[is_non_candidate],
        "runs": [[]] * is_non_candidate.sum(),
        "collapsed": texts.filter(is_non_candidate),
    }


def _collapse_batch(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"], CASE_PRESERVING_TABLE)
    runs = batch["runs"]
    start, length, period = (field.to_numpy() for field in runs.flatten().flatten())
    start = start + np.repeat(words.firsts[:-1], runs.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(start + n, minlength=len(words.starts)) for n in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_sizes = np.diff(words.starts)
    collapsed_bytes = np.frombuffer(words.joined, np.uint8)[
        np.repeat(keep_mask, word_sizes)
    ]
    texts = _to_trimmed_strings(
        collapsed_bytes, lengths_to_offsets(word_sizes * keep_mask)[words.firsts]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "runs": runs,
        "collapsed": texts,
    }


def _to_trimmed_strings(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pc.ascii_rtrim(binary_array(data, offsets).view(pa.large_string()), " ")
