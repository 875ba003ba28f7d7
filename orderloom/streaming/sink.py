"""Streaming sinks that apply each micro-batch to a set of tables exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.locations import Location
from orderloom.scratch import workspace
from orderloom.store.table_set import Snapshot, TableSet

Trigger = Mapping[str, bool | str]
AVAILABLE_NOW: Trigger = {"availableNow": True}


class CheckpointMismatch(RuntimeError):
    """The tables and the checkpoint are out of sync, so input would be lost or duplicated."""

    @classmethod
    def at(cls, location: Location) -> CheckpointMismatch:
        return cls(
            f"The tables at {location.path} do not match their checkpoint. "
            "Restore both together, or replay the input into a new location."
        )


def for_each_batch(
    stream_df: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed next to its tables so the two stay together.

    The query runs in update mode, so aggregations emit only updated rows. Scratch tables are
    cleaned up after each micro-batch.
    """

    def run_in_workspace(batch: DataFrame, batch_id: int) -> None:
        with workspace(stream_df.sparkSession):
            process_batch(batch, batch_id)

    checkpoint = _get_checkpoint_location(
        Location(stream_df.sparkSession, location), name
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_in_workspace)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()


def append_once(
    stream_df: DataFrame,
    location: Location,
    name: str,
    trigger: Trigger,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Append each transformed micro-batch to the folder ``name``, atomically and exactly once."""
    query_id_file = location / f"{name}-query"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = get_query_id(location, name)
        target_dir = location / name / f"{batch_id:012d}"
        if not query_id_file.exists():
            query_id_file.write_text(query_id)
        if query_id_file.read_text() != query_id:
            raise CheckpointMismatch.at(location)
        if target_dir.exists():
            _drain_batch(batch)
            return
        staging_dir = location / "pending" / uuid.uuid4().hex
        transform_fn(batch).write.parquet(staging_dir.path)
        if not staging_dir.rename_to(target_dir):
            raise OSError(f"Could not move {staging_dir.path} to {target_dir.path}")

    (location / name).make_folder()
    return for_each_batch(stream_df, location.path, name, append_batch, trigger)


def start_upsert_query(
    stream_df: DataFrame,
    tables: TableSet,
    update_fn: Callable[[DataFrame, Snapshot], Mapping[str, DataFrame]],
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert the rows that ``update_fn`` computes from each micro-batch and the latest snapshot.

    Each commit records the query id and batch id, so a micro-batch that Spark replays is skipped.
    If the checkpoint was lost, or it or the tables were restored to an earlier state, the query
    fails with ``CheckpointMismatch`` before writing anything.
    """
    name = "stream"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = get_query_id(tables.location, name)

        def stage_batch(base: Snapshot) -> Snapshot | None:
            last_batch_ids = base.manifest.progress or {query_id: -1}
            if last_batch_ids.get(query_id) not in (batch_id - 1, batch_id):
                raise CheckpointMismatch.at(tables.location)
            if last_batch_ids[query_id] == batch_id:
                _drain_batch(batch)
                return None
            return tables.stage(base, update_fn(batch, base), {query_id: batch_id})

        tables.transact(stage_batch)

    return for_each_batch(stream_df, tables.location.path, name, commit_batch, trigger)


def get_query_id(location: Location, name: str) -> str:
    """Return the id of a started query. The id has the same lifetime as the checkpoint."""
    return json.loads(
        (_get_checkpoint_location(location, name) / "metadata").read_text()
    )["id"]


def _drain_batch(batch: DataFrame) -> None:
    """Write to the no-op sink, since a stateful query only saves state if the micro-batch runs."""
    batch.write.format("noop").mode("append").save()


def _get_checkpoint_location(location: Location, name: str) -> Location:
    return location / "checkpoints" / name
