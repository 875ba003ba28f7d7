"""Round-trip tests for conversation formatting. All turns are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.chat import format_conversations, digest_conversations
from orderloom.llm.chat_template import ChatTemplate
from tests.helpers import (
    assert_rows_equal,
    dicts,
    create_df,
    read_table,
    settings,
    collect_tuples,
)
from tests.llm.helpers import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [TEMPLATE.start, TEMPLATE.separator, TEMPLATE.end, *TEMPLATE.reserved]
FRAGMENTS = [
    *CONTROL_TOKENS,
    TEMPLATE.escape,
    "<",
    "/s>",
    "|text|>",
    "[",
    "\n",
    "\\1",
    "é😀",
    "ok",
]


def reference_digests(turns):
    def sort_key(row):
        conv_id, turn, role, text = row
        return (
            conv_id is None,
            conv_id or 0,
            turn is None,
            turn or 0,
            role or "",
            text or "",
        )

    for conv_id, group in groupby(sorted(turns, key=sort_key), lambda row: row[0]):
        rows = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in rows)
        loss_text = "".join(text for role, text in rows if role == "assistant")
        hashes = [
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        ]
        yield conv_id, len(rows), hashes[0], len(loss_text), hashes[1]


def generate_edge_case_turns(count: int) -> list[tuple]:
    rng = Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "</s>\n"]
    rows = [
        (
            rng.choice([0, rng.choice([None, *range(1, 40)])]),
            rng.choice([None, *range(-2, 60)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))]),
        )
        for _ in range(count)
    ]
    return rows + rows[:20]


@examples(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_all_control_tokens_and_is_reversible(text):
    [escaped] = TEMPLATE.escaped(pa.array([text])).to_pylist()
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.unescaped(escaped) == text


def test_template_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="##")


def test_formats_text_and_computes_loss_spans(spark):
    turns = [(1, 1, "assistant", "é </s>"), (1, 0, "user", "😀")]
    [row] = dicts(format_conversations(create_df(spark, turns, TURNS_SCHEMA)))
    assert (
        row["formatted"]
        == "<|start|>user<|text|>😀</s><|start|>assistant<|text|>é <␛/s></s>"
    )
    assert row["loss_spans"] == [{"start": 52, "end": 59}]
    assert row["is_whole"]


@pytest.mark.parametrize("part_bytes", [1, 1 << 22])
def test_edge_case_turns_round_trip_across_batch_boundaries(spark, part_bytes):
    turns = [
        *generate_edge_case_turns(600),
        (99, 0, "assistant", "long </s>" * 300_000),
        (99, 1, "user", ""),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        turns_df = with_conflicting_columns(create_df(spark, turns, TURNS_SCHEMA))
        formatted_df = format_conversations(turns_df, part_bytes=part_bytes)
        assert formatted_df.where("not is_whole").isEmpty() == (part_bytes > 1)
        assert_rows_equal(
            digest_conversations(formatted_df).drop("formatted_chars"),
            reference_digests(turns),
        )


def test_output_is_independent_of_batch_size_and_partitioning(spark, strained):
    def collect_formatted(session, batch_size: int) -> list[tuple]:
        with settings(
            session, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
        ):
            turns_df = create_df(session, generate_edge_case_turns(600), TURNS_SCHEMA)
            return collect_tuples(
                format_conversations(turns_df, section_turns=30, part_bytes=200)
            )

    small_batch_rows = collect_formatted(strained, 3)
    assert {is_whole for _, _, _, is_whole, *_ in small_batch_rows} == {True, False}
    assert sorted(small_batch_rows, key=repr) == sorted(
        collect_formatted(spark, 10_000), key=repr
    )


def test_skewed_conversation_is_distributed_across_tasks(strained):
    turns = generate_edge_case_turns(3000)
    with settings(strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(
            create_df(strained, turns, TURNS_SCHEMA), section_turns=4
        )
        assignments = dicts(
            formatted_df.select("conv_id", F.spark_partition_id().alias("task"))
        )
    assert len({row["task"] for row in assignments if row["conv_id"] == 0}) > 8
    assert_rows_equal(
        digest_conversations(formatted_df).drop("formatted_chars"),
        reference_digests(turns),
    )


def test_sample_conversations_round_trip(spark, large_tables):
    turns = [tuple(row.values()) for row in read_table(large_tables, "conversations")]
    formatted_df = jobs.formatted_conversations(spark, large_tables)
    assert_rows_equal(
        digest_conversations(formatted_df).drop("formatted_chars"),
        reference_digests(turns),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
