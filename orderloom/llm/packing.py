"""Pack documents in order into training sequences, choosing cut points by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    Columns,
    binary_array,
    select_id_and_text,
    index_ranges,
    map_stream,
    find_segment_indices,
    get_bytes_and_offsets,
    sorted_distinct,
)
from orderloom.llm.sampling import weighted_range_bounds
from orderloom.llm.tokens import EncodedBatch, encoder_for

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary,
    sequence_id long, offset long, sequence_tokens long
"""
_SEQUENCE_SCHEMA = """
    sequence_id long, sequence_tokens long, input_ids array<int>,
    pieces array<struct<doc_id: long, start: long, offset: long, length: long>>
"""


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Penalties are measured in padding tokens; cuts between documents have none.

    A sentence is split only if it exceeds ``long_sentence`` tokens, and then at multiples of that
    length. Documents are range-partitioned into shards of about ``shard_bytes``. Each shard is
    optimized independently, which adds at most one partially filled sequence per shard.
    ``stretch_bytes`` is the size of each chunk of text to encode. It bounds memory use and does not
    affect the cuts.
    """

    end_id: int
    window: int = 2048
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    long_sentence: int = 128
    shard_bytes: int = 2 * 1024 * 1024
    stretch_bytes: int = 6 * 1024 * 1024


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig
) -> DataFrame:
    """Pack documents into sequences in ``doc_id`` order, appending the end token to each document.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its token ``ids`` as little-endian 32-bit integers, and its ``offset``
    within the ``sequence_tokens`` of its ``sequence_id``. Sequence ids increase in document order
    but are not consecutive. The result does not depend on how the input is partitioned.

    A null or empty text yields only the end token, and a long text spans multiple sequences.
    Duplicate rows are all packed. Equal ids are ordered by text, and null ids come first. Other
    columns are ignored, and empty input produces no rows.
    """
    return _run_packing(docs, tokenizer_file, config, dict, _PIECE_SCHEMA)


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig, pad_id: int
) -> DataFrame:
    """Pack as in ``pack_documents``, but return one padded, training-ready row per sequence.

    ``input_ids`` holds ``sequence_tokens`` token ids, padded to the window length with ``pad_id``.
    ``pieces`` gives each document's span, so that cross-document attention can be masked. Each
    sequence is assembled by the task that cuts it, so no tokens are shuffled. Null, empty, long and
    duplicate documents are handled as in ``pack_documents``.
    """
    pad_output = partial(_pad_sequences, config.window, pad_id)
    return _run_packing(docs, tokenizer_file, config, pad_output, _SEQUENCE_SCHEMA)


class CutPlanner:
    """Choose the cuts that minimize padding plus penalties from a stream of candidate positions.

    Total padding is ``window`` per sequence minus a constant, so the optimal plan up to a position
    extends the cheapest plan ending at most one window earlier. A monotonic queue ordered by cost
    gives that sliding-window minimum in amortized constant time.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        # Each plan is [cost, last cut position, parent plan].
        self._queue: deque[list] = deque([[0, 0, None]])

    def extend(self, positions: list[int], penalties: list[int]) -> None:
        """Add candidate cuts. Positions must be positive, increasing and at most a window apart."""
        queue, window = self._queue, self._window
        for position, penalty in zip(positions, penalties):
            while queue[0][1] < position - window:
                queue.popleft()
            cost = queue[0][0] + window + penalty
            while queue[-1][0] >= cost:
                queue.pop()
            queue.append([cost, position, queue[0]])

    def settled(self, is_done: bool) -> list[int]:
        """Return the last cut previously returned, followed by any newly finalized cuts.

        A cut is final once all active plans share it, since no later candidate can change it.
        If ``is_done`` is true, the last position also becomes a cut.
        """
        plans = {
            plan[1]: plan for plan in ([self._queue[-1]] if is_done else self._queue)
        }
        while len(plans) > 1:
            parent = plans.pop(max(plans))[2]
            plans[parent[1]] = parent
        [plan], cuts = plans.values(), []
        while plan:
            cuts.append(plan[1])
            plan[2], plan = None, plan[2]
        return cuts[::-1]


def _run_packing(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    format_output: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Pack the documents and convert each batch of pieces to ``schema`` with ``format_output``."""
    tokenizer_spec = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec)
    sharded = _with_shards(select_id_and_text(docs), config.shard_bytes)
    return map_stream(
        sharded.repartition("shard").sortWithinPartitions("doc_id", "text"),
        lambda batches: map(
            format_output, _pack_shards(broadcast_spec, config, batches)
        ),
        schema,
    )


def _with_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column that numbers ``doc_id`` ranges in ascending order."""
    size = F.octet_length("text") + 1
    bounds = sorted(
        set(map(float, weighted_range_bounds(docs, "doc_id", size, shard_bytes)))
    )
    if not bounds:
        return docs.withColumn("shard", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol="place", outputCol="shard"
    )
    keyed_docs = docs.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-np.inf))
    )
    return bucketizer.transform(keyed_docs).select(
        "doc_id", "text", F.col("shard").cast("int")
    )


def _pack_shards(
    broadcast_spec: Broadcast[str], config: PackingConfig, batches: Batches
) -> Iterator[Columns]:
    chunks = groupby(_iter_shard_chunks(batches, config.stretch_bytes), itemgetter(0))
    for shard_id, shard_chunks in groupby(chunks, lambda chunk: chunk[0][0]):
        buffer = _ShardBuffer(config, first_id=shard_id << 40)
        for _, slices in shard_chunks:
            yield from buffer.release(is_done=False)
            docs = pa.concat_batches([rows for _, rows in slices])
            buffer.add(
                docs["doc_id"], encoder_for(broadcast_spec.value).encode(docs["text"])
            )
        yield from buffer.release(is_done=True)


def _iter_shard_chunks(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield batch slices keyed by shard id and chunk index within the shard."""
    current_shard, byte_offset = None, 0
    for batch in batches:
        keys, row_offset = [], 0
        sizes = pc.binary_length(batch["text"]).to_pylist()
        for shard, size in zip(batch["shard"].to_pylist(), sizes):
            if shard != current_shard:
                current_shard, byte_offset = shard, 0
            keys.append((shard, byte_offset // chunk_bytes))
            byte_offset += size + 1
        for key, rows in groupby(keys):
            count = len(list(rows))
            yield key, batch.slice(row_offset, count)
            row_offset += count


class _ShardBuffer:
    """Buffer a shard's tokens until their cuts are final. Positions are relative to the shard."""

    def __init__(self, config: PackingConfig, first_id: int) -> None:
        self._settings, self._next_id = config, first_id
        self._planner = CutPlanner(config.window)
        self._ids = np.zeros(0, "<u4")
        self._doc_ids = pa.array([], pa.int64())
        # Start offset of each buffered document, followed by the end offset of the last one.
        self._documents = np.zeros(1, np.int64)

    def add(self, doc_ids: pa.Array, encoded: EncodedBatch) -> None:
        text_offsets = encoded.text_offsets
        end = self._documents[-1]
        doc_offsets = end + text_offsets + np.arange(len(text_offsets))
        sentence_offsets = (
            end
            + encoded.sentence_starts
            + find_segment_indices(text_offsets, encoded.sentence_starts)
        )
        positions, penalties = _find_allowed_cuts(
            doc_offsets, sentence_offsets, self._settings
        )
        self._planner.extend(positions[1:], penalties[1:])
        self._ids = np.append(
            self._ids, np.insert(encoded.ids, text_offsets[1:], self._settings.end_id)
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._documents = np.append(self._documents, doc_offsets[1:])

    def release(self, is_done: bool) -> Iterator[Columns]:
        """Yield the pieces of any finalized sequences and remove them from the buffer."""
        cuts = np.array(self._planner.settled(is_done))
        doc_offsets = self._documents
        if len(cuts) == 1:
            return
        boundaries = sorted_distinct(
            np.concatenate([doc_offsets.clip(cuts[0], cuts[-1]), cuts])
        )
        starts = boundaries[:-1]
        doc_index = find_segment_indices(doc_offsets, starts)
        sequence_index = find_segment_indices(cuts, starts)
        yield {
            "doc_id": self._doc_ids.take(doc_index),
            "start": starts - doc_offsets[doc_index],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "ids": binary_array(self._ids, 4 * (boundaries - cuts[0])),
            "sequence_id": self._next_id + sequence_index,
            "offset": starts - cuts[sequence_index],
            "sequence_tokens": np.diff(cuts)[sequence_index],
        }
        num_finished = find_segment_indices(doc_offsets, cuts[-1])
        self._doc_ids, self._documents = (
            self._doc_ids[num_finished:],
            doc_offsets[num_finished:],
        )
        self._ids, self._next_id = (
            self._ids[cuts[-1] - cuts[0] :],
            self._next_id + len(cuts) - 1,
        )


def _pad_sequences(window: int, pad_id: int, pieces: Columns) -> Columns:
    first_pieces = np.flatnonzero(pieces["offset"] == 0)
    lengths = pieces["sequence_tokens"][first_pieces]
    input_ids = np.full((len(first_pieces), window), pad_id, np.int32)
    input_ids[np.arange(window) < lengths[:, None]] = get_bytes_and_offsets(
        pieces["ids"]
    )[0].view("<u4")
    field_names = ["doc_id", "start", "offset", "length"]
    spans = pa.StructArray.from_arrays(
        [pieces[name] for name in field_names], field_names
    )
    return {
        "sequence_id": pieces["sequence_id"][first_pieces],
        "sequence_tokens": lengths,
        "input_ids": pa.ListArray.from_arrays(
            np.arange(len(first_pieces) + 1) * window, input_ids.ravel()
        ),
        "pieces": pa.ListArray.from_arrays(np.append(first_pieces, len(spans)), spans),
    }


def _find_allowed_cuts(
    doc_offsets: np.ndarray, sentence_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    boundaries = sorted_distinct(np.concatenate([doc_offsets, sentence_offsets]))
    step = min(config.long_sentence, config.window)
    counts = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = np.repeat(boundaries[:-1], counts) + step * index_ranges(
        np.ones_like(counts), counts
    )
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = (
        config.mid_sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()
