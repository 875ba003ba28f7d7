"""Formatting conversations for training by columnar byte assembly.

No string is built for any turn. The lengths of all segments give their offsets, the offsets give
scatter indices, and each column's bytes are copied at once into one Arrow buffer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    Columns,
    as_columns,
    binary_array,
    iter_rows,
    index_ranges,
    map_batches,
    map_stream,
    lengths_to_offsets,
    find_segment_indices,
    get_bytes_and_offsets,
    sanitize_text,
)
from orderloom.llm.chat_template import ChatTemplate
from orderloom.operators.frames import attach
from orderloom.scratch import materialize

_FORMATTED_SCHEMA = """
    conv_id long, section long, part long, is_whole boolean, formatted string,
    loss_spans array<struct<start: long, end: long>>
"""
_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 4096,
    part_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), shuffling each text once.

    A conversation becomes one row, with its ``formatted`` text and the ``loss_spans``: the code
    point ranges of the texts to train on. Only an outsize one does not have ``is_whole``. With more
    than ``section_turns`` it is spread over tasks in sections of so many turn numbers, and it is
    cut between turns each time it passes another ``part_bytes``. Its rows join up in the order of
    ``section`` and ``part``, and depend on nothing but the conversation. Nothing is dropped.

    Null roles and texts are empty. Turns without a number come last, equal numbers are ordered by
    role and text, and repeated rows all stay. Null ids form one conversation. Other columns are
    ignored, and no turns give no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # As a table the long conversations have a known size, so joining them moves no text.
    long = materialize(
        rows.groupBy("conv_id").count().where(F.col("count") > section_turns)
    )
    is_spread = F.col("count").isNotNull()
    turn = F.coalesce("turn", F.lit(np.iinfo(np.int64).max))
    section = F.when(is_spread, F.floor(turn / section_turns)).otherwise(0)
    ordered = (
        attach(rows, long, "conv_id", "left")
        .select(*rows.columns, is_spread.alias("is_spread"), section.alias("section"))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    )
    return map_stream(
        ordered, partial(_format_stream, template, part_bytes), _FORMATTED_SCHEMA
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations again, and digest them for comparison with their source.

    ``turns_sha256`` covers role, newline, text and newline of each of the ``n_turns``.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss spans. A digest is
    sequential, so the rows of an outsize conversation stream through one task. No other text moves.
    """
    schema = f"{_FORMATTED_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
    digested = map_batches(formatted, partial(_digest_whole_rows, template), schema)
    rejoined = digested.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_stream(
        rejoined,
        partial(_digest_split_conversations, template),
        f"conv_id long, {_DIGEST_SCHEMA}",
    )


def _format_stream(
    template: ChatTemplate, part_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for rows, bounds, is_cut in _rebatch_by_part(_with_parts(batches, part_bytes)):
        firsts = rows.select(["conv_id", "section", "part", "is_spread"]).take(
            bounds[:-1]
        )
        formatted, loss_spans = _render_turns(
            template, rows["role"], rows["text"], bounds
        )
        yield {
            "conv_id": firsts["conv_id"],
            "section": firsts["section"],
            "part": firsts["part"],
            "is_whole": ~(is_cut | firsts["is_spread"].to_numpy(zero_copy_only=False)),
            "formatted": formatted,
            "loss_spans": loss_spans,
        }


def _with_parts(batches: Batches, part_bytes: int) -> Batches:
    """Add each turn's ``part``, by the bytes before it in its section, and if it ``opens`` one."""
    section, filled, last = None, 0, -1
    for batch in batches:
        parts, opens = [], []
        sizes = pc.add(
            pc.binary_length(batch["role"]), pc.binary_length(batch["text"])
        ).to_pylist()
        for *key, size in zip(
            batch["conv_id"].to_pylist(), batch["section"].to_pylist(), sizes
        ):
            if key != section:
                section, filled, last = key, 0, -1
            parts.append(filled // part_bytes)
            opens.append(parts[-1] != last)
            filled, last = filled + size + 1, parts[-1]
        yield batch.append_column("part", parts).append_column("opens", opens)


def _rebatch_by_part(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches that end with a part, the bounds of their parts, and which of those have siblings.

    The last part of a batch may go on in the next, so it waits.
    """
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        bounds = np.flatnonzero(rows["opens"])
        waiting = rows[bounds[-1] :]
        follows = rows["part"].to_numpy()[bounds] > 0
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds, follows[:-1] | follows[1:]
    if waiting is not None:
        yield waiting, np.array([0, len(waiting)]), waiting["part"][:1].to_numpy() > 0


def _render_turns(
    template: ChatTemplate, roles: pa.Array, texts: pa.Array, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """The formatted text and the loss spans of the turns between each two bounds."""
    markers = template.start, template.separator, template.end
    start, separator, end = (pa.repeat(marker, len(texts)) for marker in markers)
    segments = [start, template.escaped(roles), separator, template.escaped(texts), end]
    sources = [get_bytes_and_offsets(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    stride = len(segments)

    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(sources):
        target[index_ranges(byte_offsets[column:-1:stride], lengths[:, column])] = data
    formatted = binary_array(buffer, byte_offsets[bounds * stride]).view(
        pa.large_string()
    )

    places = lengths_to_offsets(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )
    trained = np.flatnonzero(pc.is_in(roles, pa.array(template.loss_roles, roles.type)))
    origins = places[bounds[find_segment_indices(bounds, trained)] * stride]
    text_ends = (trained + 1) * stride - 1
    edges = [places[text_ends - 1] - origins, places[text_ends] - origins]
    spans = pa.StructArray.from_arrays(edges, ["start", "end"])
    return formatted, pa.ListArray.from_arrays(np.searchsorted(trained, bounds), spans)


def _digest_whole_rows(template: ChatTemplate, batch: pa.RecordBatch) -> Columns:
    rows = [row | {"digest": None} for row in batch.to_pylist()]
    for row in filter(itemgetter("is_whole"), rows):
        row.update(
            digest=_digest_conversation(template, [row]),
            formatted=None,
            loss_spans=None,
        )
    return as_columns(rows)


def _digest_split_conversations(
    template: ChatTemplate, batches: Batches
) -> Iterator[Columns]:
    def finished(key: int | None, parts: Iterator[dict[str, Any]]) -> dict[str, Any]:
        first = next(parts)
        return {"conv_id": key} | (
            first["digest"] or _digest_conversation(template, chain([first], parts))
        )

    digests = starmap(finished, groupby(iter_rows(batches), itemgetter("conv_id")))
    while some := list(islice(digests, 1024)):
        yield as_columns(some)


def _digest_conversation(
    template: ChatTemplate, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in template.turns(formatted):
            turns.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescaped(formatted[span["start"] : span["end"]])
            loss.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
