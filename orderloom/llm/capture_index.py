"""Index web captures into per-URL histories with an external merge sort.

Each entry is a CDXJ line: URL key, timestamp and a JSON object. Lines sort lexicographically.

1. Each task sorts its captures into bounded runs and splits them at shared range boundaries.
   A boundary is a full line, so even a single URL's captures can span many ranges.
2. Runs are shuffled in small blocks, ordered by when the merge will exhaust the preceding block
   of the same run, so a task buffers only about one block per run.
3. A loser tree merges the runs in each range, using multiple passes if they exceed the fan-in.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import Batches, Columns, as_columns, iter_rows, map_stream
from orderloom.llm.loser_tree import merge_runs
from orderloom.llm.sampling import range_bounds
from orderloom.scratch import materialize

Block = dict[str, Any]
Value = TypeVar("Value")

_BLOCK_LINES = 256
_BLOCK_SCHEMA = "part int, run long, block long, follows string, is_last boolean, lines array<string>"
_ADDED_COLUMNS = ("url_key", "position", "capture_no")
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Captures host, port, path and query. Skips scheme, user info, leading "www" and fragment.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
)


def capture_histories(
    captures: DataFrame,
    *,
    run_rows: int = 100_000,
    range_rows: int = 10_000,
    fan_in: int = 512,
) -> DataFrame:
    """Rank ``captures``, which must have ``url`` and ``captured_at``, by URL key and timestamp.

    Adds ``url_key``, ``position`` (0-based, across the whole index) and ``capture_no`` (1-based,
    within each URL key). These overwrite input columns with the same names; all other columns are
    preserved. Ties are broken by the rest of the row, and duplicate rows are kept. Null URLs are
    treated as empty, null timestamps sort first, and empty input returns no rows.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    timestamp = F.translate(F.col("captured_at").cast("string"), "-: ", "")
    fields = [
        url_key(F.col("url")),
        F.coalesce(timestamp, F.lit("-")),
        F.to_json(F.struct("*"), _JSON_OPTIONS),
    ]
    lines = materialize(captures.select(F.concat_ws(" ", *fields).alias("line")))

    bounds = range_bounds(lines, "line", range_rows)
    blocks = map_stream(
        lines, partial(_generate_sorted_runs, bounds, run_rows), _BLOCK_SCHEMA
    )
    partition_sizes = lines.groupBy(F.spark_partition_id()).count()
    num_runs = (
        partition_sizes.agg(F.sum(F.ceil(F.col("count") / run_rows))).first()[0] or 0
    )
    while (num_runs := -(-num_runs // fan_in)) > 1:
        blocks = map_stream(
            _partition_for_merge(blocks, num_runs), _merge_to_blocks, _BLOCK_SCHEMA
        )
    schema = "part int, rank long, url_key string, capture_no long, json string"
    index = materialize(
        map_stream(_partition_for_merge(blocks, 1), _merge_to_ranked_entries, schema)
    )

    is_prev_key = F.col("url_key") == F.col("open_key")
    return (
        index.join(F.broadcast(_compute_range_offsets(index)), "part")
        .select(
            "url_key",
            (F.col("first_position") + F.col("rank")).alias("position"),
            (
                F.col("capture_no")
                + F.when(is_prev_key, F.col("open_count")).otherwise(0)
            ).alias("capture_no"),
            F.from_json("json", captures.schema, _JSON_OPTIONS).alias("capture"),
        )
        .select(*_ADDED_COLUMNS, "capture.*")
    )


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example)/page?a=1&b=2``.

    Ignores case, scheme, ``www``, default ports, query parameter order and the fragment.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def _generate_sorted_runs(
    bounds: list[str], run_rows: int, batches: Batches
) -> Iterator[Columns]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    for run_id, chunk in enumerate(
        _chunks(lines, run_rows), TaskContext.get().partitionId() << 32
    ):
        parts = groupby(sorted(chunk), partial(bisect_right, bounds))
        yield as_columns(
            [
                block
                for part, group in parts
                for block in _split_into_blocks(part, run_id, group)
            ]
        )


def _split_into_blocks(part: int, run_id: int, lines: Iterable[str]) -> Iterator[Block]:
    chunks = _chunks(lines, _BLOCK_LINES)
    prev_line = None
    chunk = next(chunks)
    for block_index, next_chunk in enumerate(chain(chunks, [None])):
        block_key = {"part": part, "run": run_id, "block": block_index}
        yield block_key | {
            "follows": prev_line,
            "is_last": next_chunk is None,
            "lines": chunk,
        }
        prev_line, chunk = chunk[-1], next_chunk


def _partition_for_merge(blocks: DataFrame, num_groups: int) -> DataFrame:
    """Hash-partition each range's runs into merge groups and sort blocks in consumption order."""
    bucketed = blocks.withColumn("merge", F.pmod(F.xxhash64("run"), F.lit(num_groups)))
    return bucketed.repartition("part", "merge").sortWithinPartitions(
        "part", "merge", F.asc_nulls_first("follows"), "run", "block"
    )


def _iter_merged_runs(batches: Batches) -> Iterator[tuple[int, int, Iterator[str]]]:
    for (part, merge_id), blocks in groupby(
        iter_rows(batches), itemgetter("part", "merge")
    ):
        yield part, merge_id, merge_runs(_demultiplex_runs(blocks))


def _demultiplex_runs(blocks: Iterator[Block]) -> list[Iterator[str]]:
    """Return one line iterator per run. The stream must start with every run's first block."""
    buffers: dict[int, deque[Block]] = defaultdict(deque)
    for block in blocks:
        buffers[block["run"]].append(block)
        if block["block"] > 0:
            break

    def read_run(run_id: int) -> Iterator[str]:
        while True:
            while not buffers[run_id]:
                next_block = next(blocks)
                buffers[next_block["run"]].append(next_block)
            current_block = buffers[run_id].popleft()
            yield from current_block["lines"]
            if current_block["is_last"]:
                return

    return [read_run(run_id) for run_id in buffers]


def _merge_to_blocks(batches: Batches) -> Iterator[Columns]:
    for part, run_id, lines in _iter_merged_runs(batches):
        yield from map(as_columns, _chunks(_split_into_blocks(part, run_id, lines), 16))


def _merge_to_ranked_entries(batches: Batches) -> Iterator[Columns]:
    for part, _, lines in _iter_merged_runs(batches):
        ranks, histories = count(), groupby(
            (line.split(" ", 2) for line in lines), itemgetter(0)
        )
        entries = (
            {
                "part": part,
                "rank": next(ranks),
                "url_key": key,
                "capture_no": capture_no,
                "json": json,
            }
            for key, history in histories
            for capture_no, (_, _, json) in enumerate(history, 1)
        )
        yield from map(as_columns, _chunks(entries, 16 * _BLOCK_LINES))


def _compute_range_offsets(index: DataFrame) -> DataFrame:
    """Return each range's start position, plus the preceding URL key and its running count.

    The number of ranges is bounded, so their summaries are safe to collect on the driver.
    """
    last_entry = F.max_by(F.struct("url_key", "capture_no"), "rank")
    offsets = []
    position = 0
    prev_key = ""
    prev_count = 0
    range_stats = index.groupBy("part").agg(F.count("*"), last_entry).collect()
    for part, size, (key, capture_no) in sorted(range_stats):
        offsets.append((part, position, prev_key, prev_count))
        position += size
        prev_key, prev_count = key, capture_no + (prev_count if key == prev_key else 0)
    names = ["part", "first_position", "open_key", "open_count"]
    schema = pa.schema(zip(names, [pa.int32(), pa.int64(), pa.string(), pa.int64()]))
    table = pa.Table.from_pylist([dict(zip(names, row)) for row in offsets], schema)
    return index.sparkSession.createDataFrame(table)


def _chunks(values: Iterable[Value], size: int) -> Iterator[list[Value]]:
    values = iter(values)
    return iter(lambda: list(islice(values, size)), [])
